-- Categories of each journal-year with their quartile.
with pieces as (
  select sourceid, "year", unnest(string_split(categories, '; ')) as piece from ranking_rows where categories is not null
)
select sourceid, "year",
  trim(case when regexp_extract(piece, '\(Q[0-9]\)', 0) <> '' then replace(piece, regexp_extract(piece, '\(Q[0-9]\)', 0), '') else piece end, ' 	
') as category,
  case when regexp_extract(piece, '\(Q[0-9]\)', 0) <> '' then cast(substr(regexp_extract(piece, '\(Q[0-9]\)', 0), 3, 1) as double) end as q
from pieces
