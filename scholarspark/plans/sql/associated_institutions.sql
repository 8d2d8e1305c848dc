-- Typed institution links from either spelling of the association key.
with i as (
  select * from institution_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
), a as (select id as institution_id, unnest(coalesce(associated_institutions, associated_insitutions)) as a from i)
select institution_id, a.id as associated_institution_id, a.relationship as relationship from a where a.id is not null and a.id <> ''
