-- Related-work edges of each work record.
select id as work_id, unnest(related_works) as related_work_id from work_records where id is not null and id <> ''
