-- Raw citation edges of each work record.
select id as work_id, unnest(referenced_works) as referenced_work_id from work_records where id is not null and id <> ''
