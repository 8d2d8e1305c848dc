"""Choosing one record per key among versions and repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.functions.ids import has_id


def with_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Records whose id is neither NULL nor empty."""
    return df.where(has_id(F.col(id_col)))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows that tie on ``order`` are told apart by the columns ``ties``, the
    greatest value first and NULL last. Rows that still tie should be repeats
    of each other; if they are not, a hash of the row decides, so the choice
    is the same on every run. Runs as an aggregation with map-side partial
    aggregation, so a key with many versions never gathers its rows in one
    task before reduction.
    """
    keys = list(keys)
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    if order not in rest:
        rest.append(order)
    row = F.struct(*[F.col(c) for c in rest])
    picked = F.max_by(row, F.struct(order, *ties, F.xxhash64(*[F.col(c) for c in rest]))).alias("_r")
    return df.select(*keys, *rest).groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def latest_records(df: DataFrame, columns: Sequence[str] | None = None, order: str = "snapshot_path") -> DataFrame:
    """Latest version of each entity: non-empty id, greatest snapshot path."""
    out = latest_per_key(with_id(df), ["id"], order, columns)
    return out if columns is None or order in columns else out.drop(order)
