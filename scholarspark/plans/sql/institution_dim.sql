-- Institution dimension with country id and coded type.
with institutions_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from institution_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
li as (
  select * from institution_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
),
countries as (select row_number() over (order by code) as id, code from country_list)
select m.id, i.ror, i.display_name, i.homepage_url, i.image_url, i.geo.city as city, i.geo.region as region, c.id as country_id,
  i.geo.latitude as latitude, i.geo.longitude as longitude,
  cast(case i.type when 'government' then 1 when 'other' then 2 when 'archive' then 3 when 'nonprofit' then 4
    when 'healthcare' then 5 when 'education' then 6 when 'facility' then 7 when 'company' then 8 else 0 end as integer) as type,
  m.id // 16384 as id_group
from li i join institutions_map m on m.key = case when starts_with(i.id, 'https://scholar.test/') then try_cast(substr(i.id, 23) as bigint) end left join countries c on c.code = i.geo.country_code
