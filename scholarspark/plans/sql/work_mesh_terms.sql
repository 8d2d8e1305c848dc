-- Subject-heading terms of each work record.
with m as (select id as work_id, unnest(mesh) as m from work_records where id is not null and id <> '')
select work_id, m.descriptor_ui as descriptor_ui, m.descriptor_name as descriptor_name, m.qualifier_ui as qualifier_ui,
       m.qualifier_name as qualifier_name, m.is_major_topic as is_major_topic
from m where m is not null
