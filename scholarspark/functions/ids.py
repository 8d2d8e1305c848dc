"""Entity id expressions: URL ids to integer keys, and range buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_id(c: Column) -> Column:
    """True for ids that are neither NULL nor empty."""
    return c.isNotNull() & (c != F.lit(""))


def has_prefix(c: Column, prefix: str) -> Column:
    return c.startswith(F.lit(prefix))


def entity_key(c: Column, prefix: str) -> Column:
    """Integer key of a URL id: the prefix and one kind letter removed.

    NULL for NULL ids, ids outside the prefix, or a non-numeric rest.
    """
    rest = F.substring(c, len(prefix) + 2, 1 << 30)
    return F.when(has_prefix(c, prefix), rest.try_cast("bigint"))


def range_bucket(c: Column, width: int) -> Column:
    """``id_group``: a non-negative id integer-divided by the bucket width."""
    return F.floor(c / F.lit(width)).cast("bigint")


def hash_group(c: Column, groups: int) -> Column:
    """Stable hash group 0..groups-1 of a key (same key, same group)."""
    return F.pmod(F.xxhash64(c), F.lit(groups)).cast("int")
