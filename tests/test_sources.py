"""Landed snapshot files: JSON lines with declared schemas, and the country document."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from scholarspark.plans import staging
from scholarspark.sources import snapshot
from scholarspark.sources.files import NameTaken

P = "https://scholar.test/"


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_json_snapshot_keeps_latest_version_and_skips_blank_lines(spark, scratch):
    # Two made-up versions of one concept, a blank line and a record with an empty id.
    write_lines(f"{scratch}/data/concepts/updated_date=2023-01/part_000.gz",
                [json.dumps({"id": f"{P}C1", "display_name": "old", "level": 0}), ""])
    write_lines(f"{scratch}/data/concepts/updated_date=2023-02/part_000.gz",
                [json.dumps({"id": f"{P}C1", "display_name": "new", "level": 0, "extra": 1}), json.dumps({"id": ""})])
    records = snapshot.read_snapshot_json(spark, scratch, "concepts")
    assert records.count() == 3
    latest = staging.staged_concepts(staging.latest_concepts(records, staging.CONCEPT_SCALARS)).collect()
    assert [(r["id"], r["display_name"]) for r in latest] == [(f"{P}C1", "new")]


def test_malformed_json_fails(spark, scratch):
    write_lines(f"{scratch}/data/works/updated_date=2023-01/part_000.gz", ['{"id": "x"', json.dumps({"id": "y"})])
    with pytest.raises(Exception):
        snapshot.read_snapshot_json(spark, scratch, "works").collect()


@pytest.mark.parametrize("line", ['[{"id": "x"}]', '{"id": "x"} {"id": "y"}', '{"id": "x"}, {"id": "y"}', "null", '{"id": "x"} end', '{"id": "x", "cited_by_count": "many"}',
                                  '{"id": "x"}] and more', '{"id": "x"}],[{"id": "y"}', '{"id": "x"},{"end of line": "1"}] and more', '{"id": "x", "title": 5}', '{"id": "x", "title": {"a": 1}}',
                                  '{"id": "x", "ids": {"mag": 7}}', '{"id": "x", "authorships": [{"author": {"id": ["y"]}}]}', '{"id": "x", "concepts": [{"score": "NaN"}]}', '{"id": "x", "is_paratext": "true"}', '"text"'])
def test_a_line_that_is_not_one_fitting_object_fails(spark, scratch, line):
    write_lines(f"{scratch}/data/works/updated_date=2023-01/part_000.gz", [json.dumps({"id": "y"}), line])
    with pytest.raises(Exception):
        snapshot.read_snapshot_json(spark, scratch, "works").collect()


def test_fitting_values_come_out_unchanged(spark, scratch):
    # A made-up record: nulls, empty and nested lists, escapes, a key that no column has, keys in another order.
    record = {"title": " \u00c9t\u00e9 \"5\" ", "zzz": [1, {"a": None}], "referenced_works": [], "id": f"{P}W1", "doi": None, "cited_by_count": 3,
              "authorships": [{"author": {"id": None}, "institutions": [{"id": "i"}, None]}, None], "concepts": [{"id": "c", "score": 1}]}
    write_lines(f"{scratch}/data/works/updated_date=2023-01/part_000.gz", [json.dumps(record), " \t", json.dumps({"id": "y"}, indent=None)])
    first, second = sorted(snapshot.read_snapshot_json(spark, scratch, "works").collect(), key=lambda r: r.id)
    assert (first.title, first.referenced_works, first.doi, first.cited_by_count, first.related_works) == (record["title"], [], None, 3, None)
    assert first.authorships[0].institutions[0].id == "i" and first.authorships[0].institutions[1] is None and first.authorships[1] is None
    assert first.concepts[0].score == 1.0 and first.snapshot_path == "data/works/updated_date=2023-01/part_000.gz"
    assert second.id == "y" and second.ids is None


def test_lines_land_as_the_files_of_their_paths(spark, scratch):
    lines = [("data/works/updated_date=2023-01/part_000.gz", '{"id": "a"}'), ("data/works/updated_date=2023-01/part_000.gz", '{"id": "b"}'), ("data/works/updated_date=2023-02/part_000.gz", '{"id": "a"}')]
    df = spark.createDataFrame(lines, "snapshot_path string, line string")
    snapshot.land_lines(df, scratch)
    with gzip.open(f"{scratch}/{lines[0][0]}", "rt") as f:
        assert sorted(f.read().split()) == ['"a"}', '"b"}', '{"id":', '{"id":']
    assert sorted((r.snapshot_path, r.id) for r in snapshot.identified_works(spark, scratch).collect()) == [(p, line[8]) for p, line in lines]
    with pytest.raises(NameTaken):  # a second run must not lose files silently
        snapshot.land_lines(df, scratch)


def test_countries_document(spark, scratch):
    doc = {"data": {"countries": [{"name": "Germany", "code": "DE", "continent": {"name": "Europe"}},
                                  {"name": "Nowhere", "code": "XX", "continent": None}]}}
    with open(f"{scratch}/countries.json", "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)
    rows = sorted((r["code"], r["name"], r["continent"]["name"] if r["continent"] else None)
                  for r in snapshot.read_countries(spark, f"{scratch}/countries.json").collect())
    assert rows == [("DE", "Germany", "Europe"), ("XX", "Nowhere", None)]
