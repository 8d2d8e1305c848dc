"""Dense id maps: numbering, stability across extensions, mapping and audits."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scholarspark.operators import idmap

P = "https://scholar.test/"


def keys_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "key BIGINT")


def as_dict(df):
    return {r["key"]: r["id"] for r in df.collect()}


def test_extend_keeps_old_ids_and_numbers_new_keys_ascending(spark, scratch):
    path = f"{scratch}/map"
    first = as_dict(idmap.extend_id_map(spark, path, keys_df(spark, [30, 10])))
    assert first == {10: 1, 30: 2}
    second = as_dict(idmap.extend_id_map(spark, path, keys_df(spark, [10, 20])))
    assert second == {10: 1, 30: 2, 20: 3}
    again = as_dict(idmap.extend_id_map(spark, path, keys_df(spark, [20, 30])))
    assert again == second


def test_an_extension_reads_only_files_of_its_own_key_range(spark, scratch):
    path, far = f"{scratch}/map", 5 * idmap.STORED_RANGE
    idmap.extend_id_map(spark, path, keys_df(spark, [1, 2, far]))
    kept = idmap.read_map(spark, path, keys_df(spark, [3, 4]))
    assert as_dict(kept) == {1: 1, 2: 2}
    # A file of the other range that can't be read does no harm.
    for file in Path(path).glob("step=000000/key_range=5/*.parquet"):
        file.write_bytes(b"unreadable")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    assert as_dict(idmap.read_map(spark, path, keys_df(spark, [2]))) == {1: 1, 2: 2}


def test_keys_of_one_folder_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(idmap, "RANGE_WIDTH", 10)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = as_dict(idmap.extend_id_map(spark, f"{scratch}/map", keys_df(spark, range(200))))
    finally:
        spark.conf.unset(merging)
    assert got == {k: k + 1 for k in range(200)}
    assert len([*Path(scratch).glob("map/step=000000/key_range=0/*.parquet")]) > 1


def test_of_two_runs_that_extend_a_map_at_once_one_fails(spark, scratch, monkeypatch):
    path = f"{scratch}/map"
    idmap.extend_id_map(spark, path, keys_df(spark, [1]))
    monkeypatch.setattr(idmap, "_steps", lambda *_: 0)  # as a run sees it that began before the first step was there
    with pytest.raises(idmap.MapWriterBusy):
        idmap.extend_id_map(spark, path, keys_df(spark, [2]))
    assert as_dict(idmap.read_map(spark, path)) == {1: 1}


def test_a_run_that_breaks_off_leaves_the_map_usable(spark, scratch, monkeypatch):
    path = f"{scratch}/map"
    idmap.extend_id_map(spark, path, keys_df(spark, [5]))
    with monkeypatch.context() as broken:
        broken.setattr(idmap, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            idmap.extend_id_map(spark, path, keys_df(spark, [3]))
    assert as_dict(idmap.extend_id_map(spark, path, keys_df(spark, [4]))) == {5: 1, 4: 2}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_numbering_is_dense_and_ordered_over_wide_key_ranges(spark, seed):
    rng = random.Random(seed)
    keys = [rng.randrange(-10**12, 10**12) for _ in range(3000)] + [0, 0, 5, 5]
    got = as_dict(idmap.number_keys(keys_df(spark, keys), base=7))
    expected = {k: 8 + i for i, k in enumerate(sorted(set(keys)))}
    assert got == expected


def test_map_ids_drops_null_foreign_and_unknown_and_audit_counts_them(spark):
    m = idmap.number_keys(keys_df(spark, [5]))
    df = spark.createDataFrame([(f"{P}W5",), (f"{P}W6",), (None,), ("https://other.test/W5",)], "w STRING")
    mapped = idmap.map_ids(df, "w", m, P).collect()
    assert [r["w"] for r in mapped] == [1]
    row = idmap.audit_mapping(df, "w", m, P).first()
    assert (row["rows"], row["mapped"], row["null_keys"], row["foreign_keys"], row["unknown_keys"]) == (4, 1, 1, 1, 1)
    with pytest.raises(idmap.IdMapMissError):
        idmap.check_audit(row, "w", strict=True)
    idmap.check_audit({"rows": 3, "mapped": 1, "null_keys": 2}, "w", strict=True)  # a NULL refers to nothing
    with pytest.warns(UserWarning):
        idmap.check_audit(row, "w", strict=False, warn=True)


def test_key_zero_is_an_ordinary_key(spark):
    m = as_dict(idmap.dense_id_map(spark.createDataFrame([(f"{P}W0",), (f"{P}W3",)], "id STRING"), P))
    assert m == {0: 1, 3: 2}


def test_range_bucket_boundaries(spark):
    from scholarspark.functions.ids import range_bucket

    rows = spark.createDataFrame([(2097151,), (2097152,)], "id BIGINT").select(range_bucket(F.col("id"), 2**21).alias("g")).collect()
    assert [r["g"] for r in rows] == [0, 1]
