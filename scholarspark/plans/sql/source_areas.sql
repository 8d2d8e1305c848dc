-- Coded subject areas of each source.
with sources_map as (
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
areas as (
  select distinct sourceid, trim(a, ' 	
') as area
  from (select sourceid, unnest(case when areas is null then [null::varchar] else string_split(areas, '; ') end) as a from ranking_rows)
),
issn_areas as (
  select issn, area from (
    select distinct i.issn, a.area, i.sourceid from issns i join areas a using (sourceid)
    where a.area is not null and a.area <> 'nan'
  )
),
area_codes as (select * from (values ('Agricultural and Biological Sciences', 1), ('Arts and Humanities', 2), ('Biochemistry', 3), ('Business', 4), ('Chemical Engineering', 5), ('Chemistry', 6), ('Computer Science', 7), ('Decision Sciences', 8), ('Dentistry', 9), ('Earth and Planetary Sciences', 10), ('Econometrics and Finance', 11), ('Economics', 12), ('Energy', 13), ('Engineering', 14), ('Environmental Science', 15), ('Genetics and Molecular Biology', 16), ('Health Professions', 17), ('Immunology and Microbiology', 18), ('Management and Accounting', 19), ('Materials Science', 20), ('Mathematics', 21), ('Medicine', 22), ('Multidisciplinary', 23), ('Neuroscience', 24), ('Nursing', 25), ('Pharmacology', 26), ('Physics and Astronomy', 27), ('Psychology', 28), ('Social Sciences', 29), ('Toxicology and Pharmaceutics', 30), ('Veterinary', 31)) t(name, code)),
source_areas as (
  select distinct s.id, c.code as area from issn_areas a join source_issns s using (issn) left join area_codes c on c.name = a.area
)
select id, area from source_areas
