-- Distinct work-source pairs on dense ids.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
sources_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from source_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
locs as (
  select work_id, loc.source.id as source_id from (
    select id as work_id, unnest(locations) as loc from work_records where id is not null and id <> ''
    union all select id, primary_location from work_records where id is not null and id <> ''
    union all select id, best_oa_location from work_records where id is not null and id <> ''
  ) where loc.source.id is not null and loc.source.id <> ''
),
work_sources as (
  select distinct w.id as work_id, s.id as source_id from locs l
  join works_map w on w.key = case when starts_with(l.work_id, 'https://scholar.test/') then try_cast(substr(l.work_id, 23) as bigint) end join sources_map s on s.key = case when starts_with(l.source_id, 'https://scholar.test/') then try_cast(substr(l.source_id, 23) as bigint) end
)
select work_id, source_id, work_id // 2097152 as id_group from work_sources
