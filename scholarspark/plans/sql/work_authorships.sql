-- One row per work, author and institution; no institution id gives one NULL row.
with a as (
  select id as work_id, unnest(authorships) as a from work_records where id is not null and id <> ''
), b as (
  select work_id, a, list_filter(a.institutions, lambda i: i.id is not null and i.id <> '') as insts
  from a where a.author.id is not null and a.author.id <> ''
)
select work_id, a.author_position as author_position, a.author.id as author_id,
       unnest(case when coalesce(len(insts), 0) = 0 then [null::varchar] else list_transform(insts, lambda i: i.id) end) as institution_id,
       a.raw_affiliation_string as raw_affiliation_string
from b
