-- Ancestor edges of each concept's latest version.
with c as (
  select * from concept_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
), a as (select id as concept_id, unnest(ancestors) as a from c)
select concept_id, a.id as ancestor_id from a where a.id is not null and a.id <> ''
