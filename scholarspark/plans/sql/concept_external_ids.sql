-- External identifiers of each concept's latest version.
with c as (
  select * from concept_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
)
select id as concept_id, ids.openalex as openalex, ids.wikidata as wikidata, ids.wikipedia as wikipedia,
       ids.umls_aui as umls_aui, ids.umls_cui as umls_cui, ids.mag as mag
from c where ids is not null
