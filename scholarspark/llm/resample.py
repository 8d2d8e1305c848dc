"""Importance resampling towards a target distribution.

A document's weight says how much likelier its word sequences are in the
target texts than in the corpus, by hashed counts of runs of one to three words.
Random noise from the document's id is added, and the highest sums are drawn:
that samples without replacement, in proportion to the weights.

No step sorts the corpus. A quantile sketch brackets the score of the last
document drawn, exact counts outside prove the bracket or widen it, and only the
rows inside are sorted to find the cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.arrow_text import slices, text_bytes
from scholarspark.operators.components import saved
from scholarspark.llm.numbering import numbered

BUCKETS = 10_000
LONGEST_RUN = 3
# Rank error that the quantile sketch may have, as a share of the rows.
SKETCH_ERROR = 1e-3
_PIECE = 4 << 20
_LONG_WORD = 64

WORD_BYTE = np.zeros(256, bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    WORD_BYTE[ord(_first) : ord(_last) + 1] = True
WORD_BYTE[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def _zero_bytes(powers: int) -> np.ndarray:
    """For each k, what 2^k zero bytes do to a CRC, as a table for each of its four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    step = [_CRC[byte], *(byte << np.uint32(8 * (k - 1)) for k in (1, 2, 3))]
    tables = [np.stack(step)]
    for _ in range(powers - 1):
        tables.append(np.stack([_applied(tables[-1], part) for part in tables[-1]]))
    return np.stack(tables)


def _applied(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_ZEROS = _zero_bytes(32)


def followed(crc: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC of each text with ``crc`` followed by one with the CRC ``after`` and a length of ``lengths`` bytes."""
    crc = crc.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        on = np.flatnonzero((lengths >> k) & 1)
        crc[on] = _applied(_ZEROS[k], crc[on])
    return crc ^ after


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    first, size = starts[order], lengths[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    longer = np.searchsorted(-size, -np.arange(1, _LONG_WORD + 1), side="right")
    for at, n in enumerate(longer):
        if not n:
            break
        crc[:n] = _CRC[(crc[:n] ^ data[first[:n] + at]) & 255] ^ (crc[:n] >> 8)
    crc = ~crc
    for i in range(int(np.searchsorted(-size, -_LONG_WORD, side="left"))):  # a few very long words
        crc[i] = zlib.crc32(data[first[i] : first[i] + size[i]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where a long text can be cut into pieces without cutting a word."""
    at = 0
    while at < len(data):
        end = at + _PIECE
        while end < len(data) and (inside := WORD_BYTE[data[end : end + _PIECE]]).all():
            end += _PIECE
        end = min(len(data), end + int(np.argmin(inside))) if end < len(data) else len(data)
        yield at, end
        at = end


def features(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run length, rows and hash buckets of all runs of up to three words in a text column, piece by piece."""
    data, rows = text_bytes(column)
    # One piece holds many short texts or a part of a long one; then the last words are carried to the next piece.
    pieces = [(0, len(data))] if len(column) > 1 else _pieces(data)
    crcs, lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for at, end in pieces:
        piece, bounds = _LOWER[data[at:end]], np.clip(rows, at, end) - at
        inside = WORD_BYTE[piece]
        joined = np.zeros(len(inside) + 1, bool)  # byte i continues the word of byte i - 1
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts, ends = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
        old = len(crcs)
        row = np.concatenate([np.zeros(old, np.int64), np.searchsorted(bounds, starts, side="right") - 1])
        crcs, lengths = np.concatenate([crcs, word_crcs(piece, starts, ends)]), np.concatenate([lengths, ends - starts])
        spaced = followed(np.full(len(crcs), zlib.crc32(b" "), np.uint32), crcs, lengths)
        run = crcs
        for n in range(1, LONGEST_RUN + 1):
            if n > 1:
                run = followed(run[:-1], spaced[n - 1 :], lengths[n - 1 :] + 1)
            new = row[n - 1 :] == row[: len(row) - n + 1]
            new[: max(0, old - n + 1)] = False
            yield n, row[n - 1 :][new], run[new] % buckets
            if len(run) < 2:
                break
        keep = LONGEST_RUN - 1 if len(column) == 1 else 0
        crcs, lengths = crcs[len(crcs) - min(keep, len(crcs)) :], lengths[len(lengths) - min(keep, len(lengths)) :]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, text):
            for _, _, bucket in features(part.column(text), buckets):
                total += np.bincount(bucket, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["bucket", "n"])

    found = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for r in found:
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target, in thousandths, rounded down."""
    ratio = (target + 1) * (int(corpus.sum()) + len(corpus)) / ((corpus + 1) * (int(target.sum()) + len(corpus)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighted(docs: DataFrame, text: str, gain: np.ndarray) -> DataFrame:
    def weigh(batches):
        for part in slices(batches, text):
            words, count, weight = (np.zeros(part.num_rows, np.int64) for _ in range(3))
            for n, row, bucket in features(part.column(text), len(gain)):
                found = np.bincount(row, minlength=part.num_rows)
                count += found
                words += found if n == 1 else 0
                weight += np.bincount(row, gain[bucket], part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(words), pa.array(count), pa.array(weight)], names=["row", "n_words", "n_features", "weight"])

    kind = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(weigh, f"row {kind}, n_words long, n_features long, weight long")


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def _last_drawn(rows: DataFrame, total: int, draw: int, order: list[Column]):
    """The row at place ``draw`` of ``total``, found without sorting more than those near it."""
    error, at = SKETCH_ERROR, 1 - draw / total
    while True:
        low, high = rows.approxQuantile("score", [max(0.0, at - 2 * error), min(1.0, at + 2 * error)], error)
        low, high = (None if at <= 2 * error else int(low)), (None if at + 2 * error >= 1 else int(high))
        over = F.lit(False) if high is None else F.col("score") > high
        inside = ~over & (F.lit(True) if low is None else F.col("score") >= low)
        above, within = rows.agg(F.count_if(over), F.count_if(inside)).first()
        if above < draw <= above + within:
            return numbered(rows.where(inside).orderBy(*order), "__at").where(F.col("__at") == draw - above - 1).first()
        error *= 8


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 5, min_words: int = 20, key: str = "doc_id", text: str = "text", seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents so that their words are distributed like those of ``target``.

    Words are runs of letters, digits and all characters beyond ASCII, with A-Z
    in lower case; a feature is a run of one to three words. Returns every row
    of ``docs`` as ``key``, ``n_words``, ``n_features``, ``weight`` (the sum of its
    features' gains), ``score`` (weight plus noise) and ``rank``, from 1 for the
    highest score drawn and null for rows not drawn. Only rows with
    ``min_words`` words or more can be drawn; ties go to the smaller key.

    Null texts count as empty and have weight 0. Rows with equal or null keys are
    documents of their own; a null key comes last in a tie. An empty corpus gives
    an empty result, an empty target one without preference for any feature but rare ones.
    Both tables are read whole, the corpus twice.
    """
    gain = gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    weighed = _weighted(docs.select(F.struct(key).alias("row"), text), text, gain).select(f"row.{key}", "n_words", "n_features", "weight")
    scored = saved(weighed.withColumn("score", F.col("weight") + _noise(key, seed)).withColumn("__place", F.monotonically_increasing_id()))
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    draw = percent * total // 100
    columns = [key, "n_words", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not draw:
        return scored.select(*columns, unranked)
    order = [F.desc("score"), F.asc_nulls_last(key), F.asc("__place")]
    last = _last_drawn(able, total, draw, order)
    sooner = F.col("__place") <= last["__place"]
    tied = F.col(key).isNotNull() | sooner if last[key] is None else (F.col(key) < last[key]) | ((F.col(key) == last[key]) & sooner)
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & F.coalesce(tied, F.lit(False))))
    ranked = numbered(scored.where(drawn).orderBy(*order), "__at").select(*columns, (F.col("__at") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, unranked))
