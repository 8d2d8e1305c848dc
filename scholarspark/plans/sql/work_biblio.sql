-- Biblio fields of each work record with a biblio object.
select id as work_id, biblio.volume as volume, biblio.issue as issue, biblio.first_page as first_page, biblio.last_page as last_page
from work_records where id is not null and id <> '' and biblio is not null
