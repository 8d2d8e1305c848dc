-- Latest version of each source with its mag, wikidata and fatcat ids.
select id, issn_l, issn, display_name, publisher, works_count, cited_by_count, is_oa, is_in_doaj, homepage_url, updated_date,
       ids.mag as mag, ids.wikidata as wikidata, ids.fatcat as fatcat
from source_records where id is not null and id <> ''
qualify row_number() over (partition by id order by snapshot_path desc) = 1
