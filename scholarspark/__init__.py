"""scholarspark: scholarly-metadata pipelines as Spark DataFrame jobs.

Three pipelines live here:

* the scholarly graph: nested entity snapshots (works, authors, sources,
  institutions, concepts, publishers) flattened into staging tables, then
  curated into fact and dimension tables keyed by dense integer ids;
* journal rankings: stacked yearly ranking exports turned into journal,
  journal-year, area and category tables plus ISSN-keyed views;
* working papers: already-fetched pages of a working-paper site turned
  into keyed tables by batch or by Structured Streaming upserts.

Every job is a function from DataFrames (or table paths) to DataFrames.
"""

__version__ = "0.1.0"
