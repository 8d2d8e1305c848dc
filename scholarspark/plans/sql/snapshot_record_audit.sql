-- Record counts, missing ids, versioned ids and repeated rows per entity kind.
select 'works' as kind, (select count(*) from work_records) as records,
  (select count(*) from work_records where id is null or id = '') as missing_id,
  (select count(distinct id) from work_records where id is not null and id <> '') as distinct_ids,
  (select count(*) from (select id from work_records where id is not null and id <> '' group by id having count(distinct snapshot_path) >= 2)) as versioned_ids,
  (select count(*) from work_records) - (select count(*) from (select distinct * from work_records)) as repeated_rows
union all
select 'authors' as kind, (select count(*) from author_records) as records,
  (select count(*) from author_records where id is null or id = '') as missing_id,
  (select count(distinct id) from author_records where id is not null and id <> '') as distinct_ids,
  (select count(*) from (select id from author_records where id is not null and id <> '' group by id having count(distinct snapshot_path) >= 2)) as versioned_ids,
  (select count(*) from author_records) - (select count(*) from (select distinct * from author_records)) as repeated_rows
union all
select 'sources' as kind, (select count(*) from source_records) as records,
  (select count(*) from source_records where id is null or id = '') as missing_id,
  (select count(distinct id) from source_records where id is not null and id <> '') as distinct_ids,
  (select count(*) from (select id from source_records where id is not null and id <> '' group by id having count(distinct snapshot_path) >= 2)) as versioned_ids,
  (select count(*) from source_records) - (select count(*) from (select distinct * from source_records)) as repeated_rows
union all
select 'institutions' as kind, (select count(*) from institution_records) as records,
  (select count(*) from institution_records where id is null or id = '') as missing_id,
  (select count(distinct id) from institution_records where id is not null and id <> '') as distinct_ids,
  (select count(*) from (select id from institution_records where id is not null and id <> '' group by id having count(distinct snapshot_path) >= 2)) as versioned_ids,
  (select count(*) from institution_records) - (select count(*) from (select distinct * from institution_records)) as repeated_rows
union all
select 'concepts' as kind, (select count(*) from concept_records) as records,
  (select count(*) from concept_records where id is null or id = '') as missing_id,
  (select count(distinct id) from concept_records where id is not null and id <> '') as distinct_ids,
  (select count(*) from (select id from concept_records where id is not null and id <> '' group by id having count(distinct snapshot_path) >= 2)) as versioned_ids,
  (select count(*) from concept_records) - (select count(*) from (select distinct * from concept_records)) as repeated_rows
union all
select 'publishers' as kind, (select count(*) from publisher_records) as records,
  (select count(*) from publisher_records where id is null or id = '') as missing_id,
  (select count(distinct id) from publisher_records where id is not null and id <> '') as distinct_ids,
  (select count(*) from (select id from publisher_records where id is not null and id <> '' group by id having count(distinct snapshot_path) >= 2)) as versioned_ids,
  (select count(*) from publisher_records) - (select count(*) from (select distinct * from publisher_records)) as repeated_rows
