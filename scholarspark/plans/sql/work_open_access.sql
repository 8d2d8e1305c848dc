-- Open-access status of each work record with an open_access object.
select id as work_id, open_access.is_oa as is_oa, open_access.oa_status as oa_status, open_access.oa_url as oa_url
from work_records where id is not null and id <> '' and open_access is not null
