-- Author staging rows: every record with a non-empty id.
select id, orcid, display_name, display_name_alternatives, works_count, cited_by_count,
       last_known_institution.id as last_known_institution, updated_date
from author_records where id is not null and id <> ''
