-- Latest version of each institution; acronyms from either spelling of the key.
select id, ror, display_name, country_code, type, homepage_url, image_url, image_thumbnail_url,
       coalesce(display_name_acroynyms, display_name_acronyms) as display_name_acroynyms,
       display_name_alternatives, works_count, cited_by_count, updated_date
from institution_records where id is not null and id <> ''
qualify row_number() over (partition by id order by snapshot_path desc) = 1
