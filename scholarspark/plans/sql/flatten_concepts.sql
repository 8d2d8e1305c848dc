-- Latest version of each concept.
select id, wikidata, display_name, level, description, works_count, cited_by_count, image_url, image_thumbnail_url, updated_date
from concept_records where id is not null and id <> ''
qualify row_number() over (partition by id order by snapshot_path desc) = 1
