"""Physical plans: scans read only the columns a job needs, filters reach the scan, no hot-key windows."""

from __future__ import annotations

from scholarspark.plans import graph, staging


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_location_scan_reads_only_location_columns_with_pushed_filter(spark, data_dir, capsys):
    text = plan_text(staging.work_locations(spark, str(data_dir / "sf0.001")), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema:" in line]
    assert schemas and all("authorships" not in s and "referenced_works" not in s and "title" not in s for s in schemas)
    assert "IsNotNull(id)" in text


def test_authorship_counts_use_no_window(spark, data_dir, capsys):
    text = plan_text(graph.authorship_by_work(spark, str(data_dir / "sf0.001")), capsys)
    assert "Window" not in text


def test_quartile_counts_need_no_numbering_or_window(spark, data_dir, capsys):
    text = plan_text(graph.quartile_year_counts(spark, str(data_dir / "sf0.001")), capsys)
    assert "Window" not in text
    assert "row_number" not in text


def test_joins_with_a_clustered_map_shuffle_the_other_side_alone(spark, data_dir, capsys):
    root = str(data_dir / "sf0.001")
    ids = graph.Graph(spark, root).map("works")
    g = graph.Graph(spark, root, graph.clustered_maps(spark, {"works": ids}))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a map of real size
    try:
        text = plan_text(g.to_dense(g.references().select("work_id"), "work_id", "works"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text and text.split("\n\n")[0].count("Exchange") == 1
    assert "Bucketed: true" in text
    assert sorted(g.map("works").collect()) == sorted(ids.collect())
