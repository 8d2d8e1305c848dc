-- All ISSNs of each source.
with sources_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from source_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
ls as (
  select * from source_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
),
source_issns as (
  select distinct m.id, x.issn from (
    select id, unnest(list_append(coalesce(issn, []::varchar[]), issn_l)) as issn from ls
  ) x join sources_map m on m.key = case when starts_with(x.id, 'https://scholar.test/') then try_cast(substr(x.id, 23) as bigint) end where x.issn is not null
)
select id, issn from source_issns
