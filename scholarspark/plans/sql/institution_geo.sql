-- Location of each institution's latest version.
with i as (
  select * from institution_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
)
select id as institution_id, geo.city as city, geo.geonames_city_id as geonames_city_id, geo.region as region,
       geo.country_code as country_code, geo.country as country, geo.latitude as latitude, geo.longitude as longitude
from i where geo is not null
