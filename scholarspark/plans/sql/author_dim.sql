-- Author dimension: every author record with its dense id.
with authors_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from author_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
)
select m.id, a.orcid, a.display_name, m.id // 2097152 as id_group from author_records a join authors_map m on m.key = case when starts_with(a.id, 'https://scholar.test/') then try_cast(substr(a.id, 23) as bigint) end
where a.id is not null and a.id <> ''
