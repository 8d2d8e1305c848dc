-- Distinct works per author.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
authors_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from author_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
institutions_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from institution_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
auth as (
  select work_id, a.author_position as author_position, a.author.id as author_id,
    unnest(case when coalesce(len(insts), 0) = 0 then [null::varchar] else list_transform(insts, lambda i: i.id) end) as institution_id,
    a.raw_affiliation_string as raw_affiliation_string
  from (
    select work_id, a, list_filter(a.institutions, lambda i: i.id is not null and i.id <> '') as insts
    from (select id as work_id, unnest(authorships) as a from work_records where id is not null and id <> '')
    where a.author.id is not null and a.author.id <> ''
  )
), counted as (
  select *, count(distinct author_id) over (partition by work_id) as author_count,
    count(distinct coalesce(institution_id, '(none)')) over (partition by work_id, author_id) as inst_count
  from auth
), abw as (
  select w.id as work_id, i.id as institution_id, a.id as author_id, cast(d.inst_count as integer) as inst_count,
    cast(d.author_count as integer) as author_count,
    cast(case d.author_position when 'middle' then 0 when 'first' then 1 when 'last' then 2 end as integer) as author_position,
    d.raw_affiliation_string, w.id // 2097152 as id_group
  from (select distinct work_id, institution_id, author_id, inst_count, author_count, author_position, raw_affiliation_string from counted) d
  join works_map w on w.key = case when starts_with(d.work_id, 'https://scholar.test/') then try_cast(substr(d.work_id, 23) as bigint) end
  join institutions_map i on i.key = case when starts_with(d.institution_id, 'https://scholar.test/') then try_cast(substr(d.institution_id, 23) as bigint) end
  join authors_map a on a.key = case when starts_with(d.author_id, 'https://scholar.test/') then try_cast(substr(d.author_id, 23) as bigint) end
)
select author_id, count(distinct work_id) as works from abw group by author_id
