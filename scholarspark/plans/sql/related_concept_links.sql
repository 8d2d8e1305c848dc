-- Related-concept edges of each concept's latest version.
with c as (
  select * from concept_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
), r as (select id as concept_id, unnest(related_concepts) as r from c)
select concept_id, r.id as related_concept_id, r.score as score from r where r.id is not null and r.id <> ''
