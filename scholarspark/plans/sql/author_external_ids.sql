-- External identifiers of each author record.
select id as author_id, ids.openalex as openalex, ids.orcid as orcid, ids.scopus as scopus, ids.twitter as twitter,
       ids.wikipedia as wikipedia, ids.mag as mag
from author_records where id is not null and id <> '' and ids is not null
