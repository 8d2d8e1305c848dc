-- Citation edges reversed.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
refs as (
  select distinct id as work_id, unnest(referenced_works) as ref from work_records where id is not null and id <> ''
), outgoing as (
  select a.id as work_id, b.id as referenced_work_id from refs r
  join works_map a on a.key = case when starts_with(r.work_id, 'https://scholar.test/') then try_cast(substr(r.work_id, 23) as bigint) end join works_map b on b.key = case when starts_with(r.ref, 'https://scholar.test/') then try_cast(substr(r.ref, 23) as bigint) end
)
select referenced_work_id as work_id, work_id as citing_work_id, referenced_work_id // 2097152 as id_group from outgoing
