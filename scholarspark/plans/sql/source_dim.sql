-- Source dimension from the latest source records.
with sources_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from source_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
ls as (
  select * from source_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
)
select m.id, s.display_name, s.publisher, s.is_oa, s.homepage_url from ls s join sources_map m on m.key = case when starts_with(s.id, 'https://scholar.test/') then try_cast(substr(s.id, 23) as bigint) end
