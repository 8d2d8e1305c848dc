-- External identifiers of each institution's latest version.
with i as (
  select * from institution_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
)
select id as institution_id, ids.openalex as openalex, ids.ror as ror, ids.grid as grid, ids.wikipedia as wikipedia,
       ids.wikidata as wikidata, ids.mag as mag
from i where ids is not null
