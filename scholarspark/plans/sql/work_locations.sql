-- Locations of every work record, primary and best open-access ones tagged.
with w as (select * from work_records where id is not null and id <> ''),
l as (
  select id as work_id, unnest(locations) as loc, null::varchar as tag from w
  union all select id, primary_location, 'primary_location' from w
  union all select id, best_oa_location, 'best_oa_location' from w
)
select work_id, loc.source.id as source_id, loc.landing_page_url as landing_page_url, loc.pdf_url as pdf_url,
       loc.is_oa as is_oa, loc."version" as "version", loc.license as license, tag
from l where loc.source.id is not null and loc.source.id <> ''
