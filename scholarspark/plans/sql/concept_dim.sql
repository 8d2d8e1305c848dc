-- Top-level concepts with their hierarchy ancestors.
with concepts_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from concept_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
lc as (
  select * from concept_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
),
edges as (
  select c1.id as concept_id, c2.id as ancestor_id from (
    select id as cid, unnest(ancestors).id as aid from lc
  ) e join concepts_map c1 on c1.key = case when starts_with(e.cid, 'https://scholar.test/') then try_cast(substr(e.cid, 23) as bigint) end join concepts_map c2 on c2.key = case when starts_with(e.aid, 'https://scholar.test/') then try_cast(substr(e.aid, 23) as bigint) end
  where e.aid is not null and e.aid <> ''
), hierarchy as (
  select distinct concept_id, ancestor_id from (
    select concept_id, ancestor_id from edges
    union all select n, n from (select concept_id as n from edges union select ancestor_id from edges)
  )
)
select m.id, c.level, c.display_name, c.description, c.image_url, h.ancestor_id
from lc c join concepts_map m on m.key = case when starts_with(c.id, 'https://scholar.test/') then try_cast(substr(c.id, 23) as bigint) end left join hierarchy h on h.concept_id = m.id
where c.level is not null and c.level <= 1
