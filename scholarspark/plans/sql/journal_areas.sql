-- Distinct subject areas of each journal.
with areas as (
  select distinct sourceid, trim(a, ' 	
') as area
  from (select sourceid, unnest(case when areas is null then [null::varchar] else string_split(areas, '; ') end) as a from ranking_rows)
)
select sourceid, area from areas
