-- Work staging rows: every record with a non-empty id.
select id, doi, title, display_name, publication_year, publication_date, type, cited_by_count, is_retracted, is_paratext
from work_records where id is not null and id <> ''
