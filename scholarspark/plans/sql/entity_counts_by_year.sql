-- Yearly counts of every author record and of the latest version of the other kinds.
with latest as (
  select 'sources' as kind, id, counts_by_year from source_records where id is not null and id <> ''
    qualify row_number() over (partition by id order by snapshot_path desc) = 1
  union all
  select 'institutions', id, counts_by_year from institution_records where id is not null and id <> ''
    qualify row_number() over (partition by id order by snapshot_path desc) = 1
  union all
  select 'concepts', id, counts_by_year from concept_records where id is not null and id <> ''
    qualify row_number() over (partition by id order by snapshot_path desc) = 1
  union all
  select 'publishers', id, counts_by_year from publisher_records where id is not null and id <> ''
    qualify row_number() over (partition by id order by snapshot_path desc) = 1
  union all
  select 'authors', id, counts_by_year from author_records where id is not null and id <> ''
), e as (select kind, id as entity_id, unnest(counts_by_year) as c from latest)
select kind, entity_id, c."year" as "year", c.works_count as works_count, c.cited_by_count as cited_by_count from e
