"""A folder of keyed Parquet tables with versioned replace and incremental upsert.

Parquet has no MERGE, and a job must never overwrite the files it reads. A
table is therefore split into parts, by a hash of its key or by a column that
callers look rows up by. Each write adds files for the parts that it changes,
then a state in the table's log that names the current folder of every part
(see ``files.StateLog``). An upsert costs as much as the parts it touches, and the
files of all other parts stay as they were.

Files of earlier versions are kept, so readers of these can finish; the storage's
own retention rules may drop them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarspark.sources.files import StateLog, names

# Column of the hash that splits a table without a split column of its own.
_PART = "_part"


class TableStore:
    """``parts`` is the number of hash parts of newly stored keyed tables: about the table's size divided by 256 MB."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def _log(self, name: str) -> StateLog:
        return StateLog(self.spark, f"{self.root}/{name}/_log")

    def version(self, name: str) -> int | None:
        found = self._log(name).numbers()
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def read(self, name: str, parts: Collection | None = None, version: int | None = None) -> DataFrame | None:
        """The table's current rows, or those of ``version``. With ``parts``, only files of these split values are read."""
        version = self.version(name) if version is None else version
        if version is None:
            return None
        state = self._log(name).read(version)
        return self._rows(name, state, None if parts is None else {f"{state['split']}={p}" for p in parts})

    def _rows(self, name: str, state: dict, parts: Collection[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(state["schema"]))
        table = f"{self.root}/{name}"
        folders = [f"{table}/_write={write}/{part}" for part, write in sorted(state["parts"].items()) if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)

    def _write(self, name: str, df: DataFrame, split: str | None) -> tuple[str, list[str]]:
        """Write rows to a new folder, split into parts; returns its name and the parts that it has."""
        write = uuid.uuid4().hex
        writer = (df if split is None else df.repartition(split)).write.option("compression", "zstd")
        path = f"{self.root}/{name}/_write={write}"
        (writer if split is None else writer.partitionBy(split)).parquet(path)
        return write, [""] if split is None else [p for p in names(self.spark, path) if "=" in p]

    def _split(self, df: DataFrame, keys: Sequence[str], split: str | None, parts: int) -> DataFrame:
        return df.withColumn(_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")) if split == _PART else df

    def replace(self, name: str, df: DataFrame, version: int | None = None, keys: Sequence[str] = (), split: str | None = None) -> DataFrame:
        """Store ``df`` as the table's next version (or as ``version``; one that exists already is left alone).

        ``keys`` or a column ``split`` (few values, none null, the same for all
        rows of a key) prepare the table for upserts that leave other parts alone.
        """
        log = self._log(name)
        done = log.numbers()
        version = (done[-1] + 1 if done else 0) if version is None else version
        if version in done:
            return self.read(name, version=version)
        split = split or (_PART if keys else None)
        write, parts = self._write(name, self._split(df, keys, split, self.parts), split)
        state = {"keys": list(keys), "split": split, "hashed": self.parts, "schema": df.schema.json(), "parts": {p: write for p in parts}}
        log.add(version, state)
        return self._rows(name, state)

    def upsert(self, name: str, incoming: DataFrame, keys: Sequence[str], prefer: str | None = None, lowest: bool = False, version: int | None = None) -> DataFrame:
        """Merge ``incoming`` into the table by ``keys``.

        Without ``prefer``, ``incoming`` has one row for each key; it replaces
        the stored row with the same key, and other stored rows stay. With
        ``prefer``, the row with the greatest (or, with ``lowest``, the smallest)
        ``prefer`` value wins per key, stored or incoming, so merging is
        order-independent.

        Only parts in which a row changes are written anew. If none does, the
        table keeps its version, unless the caller names one.
        """
        log, keys = self._log(name), list(keys)
        done = log.numbers()
        if version in done:
            return self.read(name, version=version)
        picked = incoming if prefer is None else pick_per_key(incoming, keys, prefer, lowest)
        if not done:
            return self.replace(name, picked, version, keys)
        state = log.read(done[-1])
        if state["keys"] != keys:  # stored without this key: split it once
            split = self._split(self._rows(name, state), keys, _PART, self.parts)
            write, parts = self._write(name, split, _PART)
            state |= {"keys": keys, "split": _PART, "hashed": self.parts, "parts": {p: write for p in parts}}

        def stored(df: DataFrame) -> tuple[DataFrame, list[str]]:
            write, parts = self._write(name, self._split(df, keys, state["split"], state["hashed"]), state["split"])
            return self._rows(name, state | {"parts": {p: write for p in parts}}), parts

        # Types as in the table, for equal keys must have equal hashes.
        fields = StructType.fromJson(json.loads(state["schema"])).fields
        landed, touched = stored(picked.select(*[F.col(f.name).cast(f.dataType) for f in fields]))
        changes, changed = stored(landed.join(*_outdone(self._rows(name, state, touched), keys, prefer, lowest), "left_anti"))
        if changed:
            stays = self._rows(name, state, changed).join(*_same_key(changes, keys), "left_anti")
            write, _ = self._write(name, self._split(stays.unionByName(changes), keys, state["split"], state["hashed"]), state["split"])
            state |= {"parts": state["parts"] | {p: write for p in changed}}
        elif version is None:
            return self._rows(name, state)
        log.add(done[-1] + 1 if version is None else version, state)
        return self._rows(name, state)


def _same_key(other: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """``other`` with names of its own and the condition that joins it on ``keys``; NULL keys are keys, too."""
    renamed = other.select(*[F.col(c).alias(f"_other_{c}") for c in [*keys, *columns]])
    return renamed, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys])


def _outdone(stored: DataFrame, keys: Sequence[str], prefer: str | None, lowest: bool) -> tuple[DataFrame, Column]:
    """Stored rows, and the condition that one of them leaves an incoming row no change to make."""
    rest = [c for c in stored.columns if c not in keys and c != prefer]
    others, same = _same_key(stored, keys, rest if prefer is None else [prefer, *rest])
    if prefer is None:
        return others, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in rest], same)
    row = lambda before: F.struct(*[F.col(before + c).alias(c) for c in [prefer, *rest]])
    return others, same & (row("_other_") <= row("") if lowest else row("_other_") >= row(""))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: str, lowest: bool = False) -> DataFrame:
    """One row per key: greatest (or smallest) ``order``; ties are resolved by row content."""
    rest = [c for c in df.columns if c not in keys]
    agg = F.min if lowest else F.max
    packed = agg(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest if c != order])).alias("_r")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[(F.col("_r._o") if c == order else F.col(f"_r.{c}")).alias(c) for c in rest])
