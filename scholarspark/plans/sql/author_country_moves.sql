-- Authors whose country of most works differs from that of their last year before.
with home as (
  select try_cast(substr(i.id, 23) as bigint) as institution, i.geo.country_code as code from (
    select * from institution_records where starts_with(id, 'https://scholar.test/')
    qualify row_number() over (partition by id order by snapshot_path desc) = 1
  ) i join country_list c on c.code = i.geo.country_code
),
years as (
  select try_cast(substr(id, 23) as bigint) as work, cast(publication_year as integer) as year from work_records
  where starts_with(id, 'https://scholar.test/') and is_retracted = false and publication_year is not null
  qualify row_number() over (partition by id order by snapshot_path desc, cited_by_count desc nulls last, publication_year desc) = 1
),
authors as (select distinct try_cast(substr(id, 23) as bigint) as author from author_records where starts_with(id, 'https://scholar.test/')),
placed as (
  select id as work, a.author.id as author, unnest(a.institutions).id as institution
  from (select id, unnest(authorships) as a from work_records where starts_with(id, 'https://scholar.test/'))
),
rows as (
  select distinct author, work, year, code from (
    select try_cast(substr(author, 23) as bigint) as author, try_cast(substr(work, 23) as bigint) as work, try_cast(substr(institution, 23) as bigint) as institution
    from placed where starts_with(author, 'https://scholar.test/') and starts_with(institution, 'https://scholar.test/')
  ) join home using (institution) join years using (work) join authors using (author)
),
main as (
  select author, year, code from (select author, year, code, count(*) as works from rows group by all)
  qualify row_number() over (partition by author, year order by works desc, code) = 1
),
moves as (select author, year, lag(code) over (partition by author order by year) as from_country, code as to_country from main)
select year, from_country, to_country, count(*) as authors from moves where from_country <> to_country group by all
