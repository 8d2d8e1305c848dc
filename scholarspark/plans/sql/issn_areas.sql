-- Areas reachable from each ISSN.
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
),
issns as (
  select sourceid, substr(p, 1, 4) || '-' || substr(p, 5) as issn
  from (select sourceid, unnest(string_split(issn, ', ')) as p from journal where issn is not null) where p <> '-'
),
areas as (
  select distinct sourceid, trim(a, ' 	
') as area
  from (select sourceid, unnest(case when areas is null then [null::varchar] else string_split(areas, '; ') end) as a from ranking_rows)
),
issn_areas as (
  select issn, area from (
    select distinct i.issn, a.area, i.sourceid from issns i join areas a using (sourceid)
    where a.area is not null and a.area <> 'nan'
  )
)
select issn, area from issn_areas
