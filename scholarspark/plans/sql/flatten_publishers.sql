-- Latest version of each publisher with its ror and wikidata ids.
select id, display_name, alternate_titles, country_codes, hierarchy_level, parent_publisher, works_count, cited_by_count,
       updated_date, ids.ror as ror, ids.wikidata as wikidata
from publisher_records where id is not null and id <> ''
qualify row_number() over (partition by id order by snapshot_path desc) = 1
