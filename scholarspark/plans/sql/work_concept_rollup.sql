-- Confident concepts of each work expanded to their listed ancestors.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
concepts_map as (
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
),
links as (
  select id as work_id, unnest(concepts) as c from work_records where id is not null and id <> ''
)
select distinct w.id, h.ancestor_id as concept_id, w.id // 2097152 as id_group
from links l join works_map w on w.key = case when starts_with(l.work_id, 'https://scholar.test/') then try_cast(substr(l.work_id, 23) as bigint) end join concepts_map c on c.key = case when starts_with(l.c.id, 'https://scholar.test/') then try_cast(substr(l.c.id, 23) as bigint) end
join hierarchy h on h.concept_id = c.id
where l.c.id is not null and l.c.id <> '' and l.c.score >= 0.65
