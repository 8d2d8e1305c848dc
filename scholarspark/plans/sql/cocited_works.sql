-- For each valid work, the ten valid works most often cited together with it.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
valid as (
  select distinct m.id from work_records w join works_map m on m.key = try_cast(substr(w.id, 23) as bigint)
  where starts_with(w.id, 'https://scholar.test/') and is_retracted = false and publication_year is not null
),
refs as (
  select id as citing, unnest(referenced_works) as cited from work_records where starts_with(id, 'https://scholar.test/')
),
edges as (
  select distinct a.id as citing, b.id as cited from refs r
  join works_map a on a.key = try_cast(substr(r.citing, 23) as bigint)
  join works_map b on b.key = try_cast(substr(r.cited, 23) as bigint)
  where starts_with(r.cited, 'https://scholar.test/') and a.id <> b.id and b.id in (select id from valid)
),
pairs as (
  select x.cited as work_id, y.cited as related_work_id, count(*) as cocitations
  from edges x join edges y on x.citing = y.citing and x.cited <> y.cited group by all
)
select work_id, cast(row_number() over (partition by work_id order by cocitations desc, related_work_id) as integer) as rank, related_work_id, cocitations
from pairs qualify rank <= 10
