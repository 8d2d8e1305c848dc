-- Mapping outcomes of the foreign keys of work records.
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
auth as (
  select a.author.id as author_id,
    unnest(case when coalesce(len(insts), 0) = 0 then [null::varchar] else list_transform(insts, lambda i: i.id) end) as institution_id
  from (
    select a, list_filter(a.institutions, lambda i: i.id is not null and i.id <> '') as insts
    from (select unnest(authorships) as a from work_records where id is not null and id <> '')
    where a.author.id is not null and a.author.id <> ''
  )
),
locs as (
  select work_id, loc.source.id as source_id from (
    select id as work_id, unnest(locations) as loc from work_records where id is not null and id <> ''
    union all select id, primary_location from work_records where id is not null and id <> ''
    union all select id, best_oa_location from work_records where id is not null and id <> ''
  ) where loc.source.id is not null and loc.source.id <> ''
),
refs as (select unnest(referenced_works) as ref from work_records where id is not null and id <> ''),
vals as (
  select 'authorship_author' as column_name, author_id as v, m.id as hit from auth left join authors_map m on m.key = case when starts_with(author_id, 'https://scholar.test/') then try_cast(substr(author_id, 23) as bigint) end
  union all select 'authorship_institution', institution_id, m.id from auth left join institutions_map m on m.key = case when starts_with(institution_id, 'https://scholar.test/') then try_cast(substr(institution_id, 23) as bigint) end
  union all select 'location_source', source_id, m.id from locs left join sources_map m on m.key = case when starts_with(source_id, 'https://scholar.test/') then try_cast(substr(source_id, 23) as bigint) end
  union all select 'reference', ref, m.id from refs left join works_map m on m.key = case when starts_with(ref, 'https://scholar.test/') then try_cast(substr(ref, 23) as bigint) end
)
select column_name, count(*) as rows, count(hit) as mapped, count(*) filter (where v is null) as null_keys,
  count(*) filter (where v is not null and not starts_with(v, 'https://scholar.test/')) as foreign_keys,
  count(*) filter (where starts_with(v, 'https://scholar.test/') and hit is null) as unknown_keys
from vals group by column_name
