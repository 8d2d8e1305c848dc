-- Dense ids 1..N per kind in ascending key order.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
authors_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from author_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
sources_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from source_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
institutions_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from institution_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
concepts_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from concept_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
)
select 'works' as kind, key, id from works_map union all select 'authors', key, id from authors_map
union all select 'sources', key, id from sources_map union all select 'institutions', key, id from institutions_map
union all select 'concepts', key, id from concepts_map
