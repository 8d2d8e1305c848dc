-- External identifiers of each work record with an ids object.
select id as work_id, ids.openalex as openalex, ids.doi as doi, ids.mag as mag, ids.pmid as pmid, ids.pmcid as pmcid
from work_records where id is not null and id <> '' and ids is not null
