-- DOIs of every work record on dense ids.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
)
select m.id, w.ids.doi as doi, m.id // 2097152 as id_group from work_records w join works_map m on m.key = case when starts_with(w.id, 'https://scholar.test/') then try_cast(substr(w.id, 23) as bigint) end
where w.id is not null and w.id <> '' and w.ids is not null and w.ids.doi is not null
