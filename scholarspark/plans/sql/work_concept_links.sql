-- Scored concept tags of each work record.
with c as (select id as work_id, unnest(concepts) as c from work_records where id is not null and id <> '')
select work_id, c.id as concept_id, c.score as score from c where c.id is not null and c.id <> ''
