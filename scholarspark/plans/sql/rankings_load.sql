-- Typed journal-year records.
with r as (select * from ranking_rows)
select sourceid, "year", categories, rank, try_cast(replace(sjr, ',', '.') as double) as journal_rating, h_index, total_docs,
  try_cast(replace(ref_per_doc, ',', '.') as double) as ref_per_doc, sjr_best_quartile, total_docs_3years, total_refs,
  total_cites_3years, citable_docs_3years from r
