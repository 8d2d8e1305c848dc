-- Best quartile of each ISSN for 1950..2024, gaps filled.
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
real_q as (
  select sourceid, "year", sjr_best_quartile as q from ranking_rows where sjr_best_quartile is not null and sjr_best_quartile <> '-'
), panel as (
  select j.sourceid, y.y as "year", r.q from (select distinct sourceid from real_q) j
  cross join (select unnest(range(1950, 2024 + 1)) as y) y
  left join real_q r on r.sourceid = j.sourceid and r."year" = y.y
), filled as (
  select sourceid, "year", coalesce(
      last_value(q ignore nulls) over (partition by sourceid order by "year" rows between unbounded preceding and current row),
      first_value(q ignore nulls) over (partition by sourceid order by "year" rows between unbounded preceding and unbounded following)) as best_q
  from panel
), issn_q as (
  select i.issn, f."year", f.best_q from filled f join issns i using (sourceid)
)
select issn, "year", best_q from issn_q
