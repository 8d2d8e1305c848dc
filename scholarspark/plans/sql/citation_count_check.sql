-- Stated citation counts next to the edges found.
with works_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from work_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
sources_map as (
  select key, dense_rank() over (order by key) as id from (
    select distinct try_cast(substr(id, 23) as bigint) as key from source_records where starts_with(id, 'https://scholar.test/')
  ) where key is not null
),
ls as (
  select * from source_records where id is not null and id <> ''
  qualify row_number() over (partition by id order by snapshot_path desc) = 1
),
source_issns as (
  select distinct m.id, x.issn from (
    select id, unnest(list_append(coalesce(issn, []::varchar[]), issn_l)) as issn from ls
  ) x join sources_map m on m.key = case when starts_with(x.id, 'https://scholar.test/') then try_cast(substr(x.id, 23) as bigint) end where x.issn is not null
),
journal as (
  select sourceid,
    arg_min(title, "year") filter (where title is not null) as title,
    arg_min(type, "year") filter (where type is not null) as type,
    arg_min(issn, "year") filter (where issn is not null) as issn,
    arg_min(country, "year") filter (where country is not null) as country,
    arg_min(region, "year") filter (where region is not null) as region,
    arg_min(publisher, "year") filter (where publisher is not null) as publisher,
    arg_min(coverage, "year") filter (where coverage is not null) as coverage
  from ranking_rows group by sourceid
),
issns as (
  select sourceid, substr(p, 1, 4) || '-' || substr(p, 5) as issn
  from (select sourceid, unnest(string_split(issn, ', ')) as p from journal where issn is not null) where p <> '-'
),
real_q as (
  select sourceid, "year", sjr_best_quartile as q from ranking_rows where sjr_best_quartile is not null and sjr_best_quartile <> '-'
), panel as (
  select j.sourceid, y.y as "year", r.q from (select distinct sourceid from real_q) j
  cross join (select unnest(range(1950, 2024 + 1)) as y) y
  left join real_q r on r.sourceid = j.sourceid and r."year" = y.y
), filled as (
  select sourceid, "year", coalesce(
      last_value(q ignore nulls) over (partition by sourceid order by "year" rows between unbounded preceding and current row),
      first_value(q ignore nulls) over (partition by sourceid order by "year" rows between unbounded preceding and unbounded following)) as best_q
  from panel
), issn_q as (
  select i.issn, f."year", f.best_q from filled f join issns i using (sourceid)
),
source_q as (
  select s.id, q."year", cast(substr(q.best_q, 2, 1) as integer) as best_q from issn_q q join source_issns s using (issn)
),
locs as (
  select work_id, loc.source.id as source_id from (
    select id as work_id, unnest(locations) as loc from work_records where id is not null and id <> ''
    union all select id, primary_location from work_records where id is not null and id <> ''
    union all select id, best_oa_location from work_records where id is not null and id <> ''
  ) where loc.source.id is not null and loc.source.id <> ''
),
work_sources as (
  select distinct w.id as work_id, s.id as source_id from locs l
  join works_map w on w.key = case when starts_with(l.work_id, 'https://scholar.test/') then try_cast(substr(l.work_id, 23) as bigint) end join sources_map s on s.key = case when starts_with(l.source_id, 'https://scholar.test/') then try_cast(substr(l.source_id, 23) as bigint) end
),
valid as (
  select m.id, v.doi, v.title, v.publication_year, v.cited_by_count, v.type from (
    select * from work_records where id is not null and id <> '' and is_retracted = false and publication_year is not null
    qualify row_number() over (partition by id order by snapshot_path desc, cited_by_count desc nulls last,
      publication_year desc nulls last, title desc nulls last, doi desc nulls last, type desc nulls last) = 1
  ) v join works_map m on m.key = case when starts_with(v.id, 'https://scholar.test/') then try_cast(substr(v.id, 23) as bigint) end
),
best as (
  select v.id as work_id, min(q.best_q) as best_q from valid v join work_sources ws on ws.work_id = v.id
  join source_q q on q.id = ws.source_id and q."year" = v.publication_year group by v.id
),
basics as (
  select v.id, v.doi, v.title, cast(v.publication_year as integer) as publication_year, cast(v.cited_by_count as integer) as cited_by_count,
    case v.type when 'journal-article' then 1 when 'book-chapter' then 2 when 'proceedings-article' then 3 when 'dissertation' then 4 when 'posted-content' then 5 when 'book' then 6 when 'dataset' then 7 when 'journal-issue' then 8 when 'report' then 9 when 'other' then 10 when 'reference-entry' then 11 when 'monograph' then 12 when 'reference-book' then 13 when 'peer-review' then 14 when 'component' then 15 when 'standard' then 16 when 'proceedings' then 17 when 'journal' then 18 when 'report-series' then 19 when 'book-part' then 20 when 'grant' then 21 when 'journal-volume' then 22 when 'book-series' then 23 when 'proceedings-series' then 24 when 'book-set' then 25 else 0 end as type,
    coalesce(b.best_q = 1, false) as "Q1", coalesce(b.best_q = 2, false) as "Q2", coalesce(b.best_q = 3, false) as "Q3", coalesce(b.best_q = 4, false) as "Q4",
    v.id // 2097152 as id_group
  from valid v left join best b on b.work_id = v.id
),
refs as (
  select distinct id as work_id, unnest(referenced_works) as ref from work_records where id is not null and id <> ''
), outgoing as (
  select a.id as work_id, b.id as referenced_work_id from refs r
  join works_map a on a.key = case when starts_with(r.work_id, 'https://scholar.test/') then try_cast(substr(r.work_id, 23) as bigint) end join works_map b on b.key = case when starts_with(r.ref, 'https://scholar.test/') then try_cast(substr(r.ref, 23) as bigint) end
)
select b.id, b.cited_by_count, coalesce(c.found, 0) as found from basics b
left join (select referenced_work_id as id, count(*) as found from outgoing group by 1) c using (id)
