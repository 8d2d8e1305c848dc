"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared in three steps, none of which lists the pairs of a
group. Each distinct fingerprint is mapped to its bit counts per segment; two
fingerprints that differ in d bits differ by at most d in the sum of these
counts' differences (Manhattan distance). A grid join on the counts therefore
finds every fingerprint that can have a partner, and drops the rest. The
survivors are then verified exactly on the fingerprints themselves.

Both steps meet in the middle: two points at distance two or less always share
a point at distance one or less from each, so a fingerprint is entered at its
own place and one step away in every direction, and partners meet there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.components import connected_components, saved

SEGMENT_BITS = 2
MAX_DISTANCE = 2
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text``, A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, n, _CHUNK):
        hashes = [digest(join(words[i : i + shingle]), seed) for i in range(at, min(n, at + _CHUNK))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, ``fp``) for every row; ``fp`` holds the fingerprint's 64 bits as a signed long."""

    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=[key, "fp"])

    narrow = docs.select(key, text)
    return narrow.mapInArrow(run, f"`{key}` {narrow.schema[key].dataType.simpleString()}, fp long")


def _with_neighbours(fps: DataFrame, places) -> DataFrame:
    """(``place``, ``fp``): each fingerprint at all places that ``places`` gives for an array of them."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                fp = batch.column(0).slice(at, _CHUNK).to_numpy().view(np.uint64)
                place, who = places(fp)
                yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64)), pa.array(fp[who].view(np.int64))], names=["place", "fp"])

    return fps.select("fp").mapInArrow(run, "place long, fp long")


def _count_places(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells of the segments' bit counts: the own cell, and one count more or less in each segment.

    A count of a two-bit segment (0 to 2) takes two bits of the cell number.
    """
    low = np.uint64(0x5555555555555555)
    cell = (fp & low) + ((fp >> np.uint64(1)) & low)
    places, who = [cell], [np.arange(len(fp))]
    for at in range(0, 64, SEGMENT_BITS):
        one = np.uint64(1 << at)
        count = (cell >> np.uint64(at)) & np.uint64(3)
        more, less = np.flatnonzero(count < SEGMENT_BITS), np.flatnonzero(count > 0)
        places += [cell[more] + one, cell[less] - one]
        who += [more, less]
    return np.concatenate(places), np.concatenate(who)


def _bit_places(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint itself and every fingerprint one bit away."""
    flips = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    return (fp[:, None] ^ flips).ravel(), np.repeat(np.arange(len(fp)), 65)


def links(fps: DataFrame) -> DataFrame:
    """Links (``fp``, ``other``) that connect all distinct fingerprints at most two bits apart.

    All fingerprints that meet at one place are linked to the smallest of them
    there: as many links as members, with the same components as all pairs.
    """
    at_cells = _with_neighbours(fps, _count_places)
    shared = at_cells.groupBy("place").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).where("a < b").select("place")
    possible = saved(at_cells.join(shared, "place", "left_semi").select("fp").distinct())
    exact = _with_neighbours(possible, _bit_places)
    meeting = exact.groupBy("place").agg(F.min("fp").alias("other"), F.max("fp").alias("b")).where("other < b").select("place", "other")
    return exact.join(meeting, "place").where("fp != other").select("fp", "other").distinct()


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    Rows whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest key reachable over such links. Null and
    blank texts have fingerprint zero and link like any other. Equal
    fingerprints are compared once, however many rows share them.
    """
    prints = saved(fingerprints(docs, key=key, text=text, shingle=shingle))
    roots = connected_components(links(prints.select("fp").distinct()))
    classes = prints.select("fp").distinct().join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))
    smallest = prints.groupBy("fp").agg(F.min(key).alias("first")).join(classes, "fp")
    ids = smallest.groupBy("root").agg(F.min("first").alias("component_id"))
    by_fp = smallest.join(ids, "root").select("fp", "component_id")
    return prints.join(by_fp, "fp").select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
