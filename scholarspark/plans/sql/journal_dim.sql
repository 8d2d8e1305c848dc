-- Per journal, each attribute from its earliest year.
with journal as (
  select sourceid,
    arg_min(title, "year") filter (where title is not null) as title,
    arg_min(type, "year") filter (where type is not null) as type,
    arg_min(issn, "year") filter (where issn is not null) as issn,
    arg_min(country, "year") filter (where country is not null) as country,
    arg_min(region, "year") filter (where region is not null) as region,
    arg_min(publisher, "year") filter (where publisher is not null) as publisher,
    arg_min(coverage, "year") filter (where coverage is not null) as coverage
  from ranking_rows group by sourceid
)
select * from journal
