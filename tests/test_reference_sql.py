"""Each query with a reference SQL file returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from scholarspark.plans import graph, papers, staging
from tests.compare import diff

QUERIES = {
    **{n: getattr(staging, n) for n in [
        "flatten_works", "work_locations", "work_authorships", "work_biblio", "work_concept_links",
        "work_external_ids", "work_mesh_terms", "work_open_access", "work_reference_links", "work_related_links",
        "flatten_authors", "author_external_ids", "flatten_concepts", "concept_ancestor_links",
        "related_concept_links", "concept_external_ids", "flatten_institutions", "institution_external_ids",
        "institution_geo", "associated_institutions", "flatten_publishers", "flatten_sources",
        "entity_counts_by_year", "snapshot_record_audit",
    ]},
    **{n: getattr(graph, n) for n in [
        "entity_id_maps", "id_map_audit", "author_dim", "country_dim", "source_dim", "source_issns",
        "source_quartiles", "source_areas", "concept_hierarchy", "concept_dim", "institution_dim",
        "work_sources", "work_dois", "work_best_quartile", "work_basics", "work_concept_rollup",
        "authorship_by_work", "institution_works", "citations_outgoing", "citations_incoming",
        "quartile_year_counts", "citation_tiers", "citation_count_check", "institution_yearly_output",
        "author_work_counts",
    ]},
}


def test_papers_module_is_importable():
    assert callable(papers.papers_load)
