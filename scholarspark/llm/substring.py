"""Removal of word passages that already occur earlier in the corpus.

A repeat is a window of consecutive words that also starts at an earlier place
(smaller document key, or the same document further up). It is found in two
rounds. First, every document is cut into fixed blocks of half a window; these
blocks are the index, and every rolling run of the same length in all documents
probes it. A repeated window always covers a whole block of its partner, so
windows without a hit are done. Second, the hits are extended to the windows
around them, whose full hashes settle which place is the earliest. Neighbouring
repeated windows join into maximal exact repeats, which are cut out.

Both rounds shuffle packed arrays of hashes and places, a few bytes a word.
Before that, each task looks for repeats among its own documents and sends only
the first place of each run of words, so a passage that many documents share
reaches the other side once a task instead of once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scholarspark.llm.arrow_text import Words, sequence_hashes, slices
from scholarspark.operators.components import saved

_PACKED = "bucket int, docs binary, sizes binary, words binary, hashes binary"
_MARKS = "bucket int, docs binary, words binary"


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, first bytes first: constant high bytes then compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences between neighbours, the first value kept; wraps around, so any order works."""
    return np.diff(values.astype(np.uint64), prepend=np.uint64(0))


def _pack_docs(docs: np.ndarray) -> bytes:
    """Keys and text hashes of documents; the hashes are nearly always zero and compress to nothing."""
    return _pack(_steps(docs[0]), 8) + _pack(docs[1], 8)


def _unpack_docs(data: bytes) -> np.ndarray:
    half = len(data) // 2
    return np.stack([np.cumsum(_unpack(data[:half], 8)), _unpack(data[half:], 8)]).view(np.int64)


def _firsts(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every entry the first one, in ``order``, with the same hash; ``order`` must sort the hashes.

    Hashes have one number each, or one in each row of ``hashes``.
    """
    new, hashes = np.ones(len(order), bool), np.atleast_2d(hashes)
    new[1:] = (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(axis=0)
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


class _Runs:
    """Rolling runs of ``length`` words of a batch of documents, in their order, that stay inside one document."""

    def __init__(self, docs: np.ndarray, column: pa.Array, length: int):
        self.docs, self.length = docs, length
        self.words = Words(column)
        self.first = self.words.first
        self.word_hashes = self.words.hashes()
        self.hashes = sequence_hashes(self.word_hashes, length)
        sizes = np.diff(self.first)
        room = np.repeat(self.first[1:] - length, sizes)[: len(self.hashes)]
        self.at = np.flatnonzero(np.arange(len(self.hashes)) <= room)

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and word number of the words ``at``."""
        doc = np.searchsorted(self.first, at, side="right") - 1
        return self.docs[:, doc], at - self.first[doc]

    def packed(self, at: np.ndarray, buckets: int, wide: bool) -> pa.RecordBatch:
        """One row for each bucket of hashes, with its entries and only those documents that these lie in.

        An entry takes as many bytes however many buckets there are. Of each
        hash, 32 bits are kept beside the bucket's number, or with ``wide`` 96.
        """
        h = self.hashes[at]
        bucket, rest = (h % np.uint64(buckets)).astype(np.int64), h // np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, rest, at = bucket[order], rest[order], at[order]
        more = sequence_hashes(self.word_hashes, self.length, seed=1)[at] if wide else None
        doc = np.searchsorted(self.first, at, side="right") - 1
        word = _steps(at - self.first[doc])
        rows = {name: [] for name in ("bucket", "docs", "sizes", "words", "hashes")}
        for a, b in _groups(bucket):
            begins = np.append(0, np.flatnonzero(np.diff(doc[a:b])) + 1)
            rows["bucket"].append(int(bucket[a]))
            rows["docs"].append(_pack_docs(self.docs[:, doc[a:b][begins]]))
            rows["sizes"].append(_pack(np.diff(np.append(begins, b - a)), 4))
            rows["words"].append(_pack(np.append(np.uint64(at[a] - self.first[doc[a]]), word[a + 1 : b]), 4))
            rows["hashes"].append(_pack(rest[a:b], 8) + _pack(more[a:b], 4) if wide else _pack(rest[a:b], 4))
        return pa.RecordBatch.from_arrays([pa.array(rows["bucket"], pa.int32()), *(pa.array(rows[name], pa.binary()) for name in ("docs", "sizes", "words", "hashes"))], names=[*rows])


def _groups(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    if len(values):
        edges = np.flatnonzero(np.diff(values)) + 1
        yield from zip([0, *edges.tolist()], [*edges.tolist(), len(values)])


def _settled(doc: np.ndarray, word: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Marks that a task has settled alone travel in one row without hashes."""
    n = int(len(word) > 0)
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([int(doc[0, 0]) % buckets] if n else [], pa.int32()),
        "docs": pa.array([_pack_docs(doc)] * n, pa.binary()),
        "sizes": pa.array([None] * n, pa.binary()),
        "words": pa.array([_pack(word, 4)] * n, pa.binary()),
        "hashes": pa.array([None] * n, pa.binary()),
    })


def _changes(docs: np.ndarray) -> np.ndarray:
    """Whether each document but the first differs from the one before it."""
    return (docs[:, 1:] != docs[:, :-1]).any(axis=0)


def _compare(packed: DataFrame, buckets: int, wide: bool, choose) -> DataFrame:
    """Bring equal hashes together; ``choose(hash, doc, word)`` says which entries to mark in their documents."""

    def run(batches):
        found, words, hashes, marks = [], [], [], [(np.zeros((2, 0), np.int64), np.zeros(0, np.uint32))]
        for batch in batches:
            for row in batch.to_pylist():
                docs = _unpack_docs(row["docs"])
                if row["hashes"] is None:
                    marks.append((docs, _unpack(row["words"], 4).astype(np.uint32)))
                    continue
                found.append(np.repeat(docs, _unpack(row["sizes"], 4).astype(np.int64), axis=1))
                words.append(np.cumsum(_unpack(row["words"], 4)).astype(np.uint32))  # steps back are whole numbers modulo 2^32
                cut = len(row["hashes"]) * 2 // 3 if wide else None
                hashes.append(np.stack([_unpack(row["hashes"][:cut], 8), _unpack(row["hashes"][cut:], 4)]) if wide else _unpack(row["hashes"], 4))
        if found:
            doc, word = np.concatenate(found, axis=1), np.concatenate(words)
            marked = choose(np.concatenate(hashes, axis=-1), doc, word)
            marks.append((doc[:, marked], word[marked]))
        doc, word = (np.concatenate(x, axis=-1) for x in zip(*marks))
        bucket = doc[0] % buckets
        order = np.lexsort((word, doc[1], doc[0], bucket))
        doc, word, groups = doc[:, order], word[order], list(_groups(bucket[order]))
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([int(doc[0, a]) % buckets for a, _ in groups], pa.int32()),
            "docs": pa.array([_pack_docs(doc[:, a:b]) for a, b in groups], pa.binary()),
            "words": pa.array([_pack(word[a:b], 4) for a, b in groups], pa.binary()),
        })

    return packed.repartitionById(buckets, F.pmod("bucket", F.lit(buckets)).cast("int")).mapInArrow(run, _MARKS)


def _with_marks(docs: DataFrame, key: str, marks: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with the runs of marked words of each document in the last column, ``__runs``.

    Both rounds join the same table in the same way, so Spark shuffles the texts once for both.
    """

    def run(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        doc, word = np.concatenate([_unpack_docs(r["docs"]) for r in rows], axis=1), np.concatenate([_unpack(r["words"], 4) for r in rows]).astype(np.int64)
        order = np.lexsort((word, doc[1], doc[0]))
        doc, word = doc[:, order], word[order]
        begins = np.ones(len(word), bool)
        begins[1:] = _changes(doc) | (word[1:] > word[:-1] + 1)
        first = np.flatnonzero(begins)
        bounds = np.stack([word[first], word[np.append(first[1:], len(word)) - 1]], axis=1).astype("<u4")
        doc = doc[:, first]
        groups = list(_groups(np.cumsum(np.append(False, _changes(doc)))))
        yield pa.RecordBatch.from_pydict({
            "__key": pa.array([int(doc[0, a]) for a, _ in groups], pa.int64()), "__hash": pa.array([int(doc[1, a]) for a, _ in groups], pa.int64()),
            "__runs": pa.array([bounds[a:b].tobytes() for a, b in groups], pa.binary())})

    gathered = marks.repartitionById(buckets, "bucket").mapInArrow(run, "__key long, __hash long, __runs binary")
    return docs.join(gathered, (F.col(key).cast("long") == F.col("__key")) & (F.col("__twin") == F.col("__hash")), "left").drop("__key", "__hash")


def _with_twins(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with a last column ``__twin``: the text's hash where a key stands for different texts, else 0."""
    hashed = F.xxhash64(text)
    shared = docs.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("__key")).agg(F.min(hashed).alias("a"), F.max(hashed).alias("b"))
    shared = saved(shared.where("a < b").select("__key"))
    if shared.isEmpty():  # the usual case, which needs no join
        return docs.withColumn("__twin", F.lit(0).cast("long"))
    joined = docs.join(shared, F.col(key).cast("long") == F.col("__key"), "left")
    return joined.withColumn("__twin", F.when(F.col("__key").isNotNull(), hashed).otherwise(0)).drop("__key")


def _runs(packed: bytes) -> np.ndarray:
    """First and last word of each run."""
    return np.frombuffer(packed, "<u4").reshape(-1, 2).T.astype(np.int64)


def _in_order(part: pa.RecordBatch, key: str) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows in the order of their keys and text hashes, and these two."""
    docs = np.stack([part.column(name).cast(pa.int64()).to_numpy() for name in (key, "__twin")])
    order = np.lexsort((docs[1], docs[0]))
    return (part if (order[1:] > order[:-1]).all() else part.take(pa.array(order))), docs[:, order]


def _block_hits(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Words at which a run of ``block`` words begins that is a fixed block of some document and occurs again."""
    def probe(batches):
        for part in slices(batches):
            part, ordered = _in_order(part, "key")
            runs = _Runs(ordered, part.column("text"), block)
            at = runs.at
            if not len(at):
                continue
            doc_start = runs.first[np.searchsorted(runs.first, at, side="right") - 1]
            loose = (at - doc_start) % block != 0
            first = _firsts(runs.hashes[at], np.lexsort((loose, runs.hashes[at])))
            chosen, copies = np.unique(first, return_counts=True)
            again = np.isin(first, chosen[copies > 1])
            yield _settled(*runs.places(at[again]), buckets)
            yield runs.packed(at[chosen], buckets, wide=False)  # a false hit costs a comparison, not a wrong result

    def choose(h, doc, word):
        order = np.argsort(h, kind="stable")
        ordered, fixed = h[order], word[order] % block == 0
        edges = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
        sizes = np.diff(np.append(edges, len(h)))
        hit = np.repeat((sizes > 1) & (np.add.reduceat(fixed.astype(np.int64), edges) > 0), sizes)
        return order[hit]

    return _compare(docs.mapInArrow(probe, _PACKED), buckets, False, choose)


def _later_windows(docs: DataFrame, key: str, text: str, window: int, block: int, buckets: int) -> DataFrame:
    """First words of the windows whose words also start at an earlier place; ``docs`` carries the block hits."""
    def probe(batches):
        for part in slices((b.filter(pc.is_valid(b.column("__runs"))) for b in batches), text):
            part, ordered = _in_order(part, key)
            runs = _Runs(ordered, part.column(text), window)
            near = np.zeros(len(runs.words.starts) + 1, np.int64)
            for first, packed in zip(runs.first, part.column("__runs").to_pylist()):
                a, b = _runs(packed) + first
                np.add.at(near, np.maximum(first, a - (window - block)), 1)
                np.add.at(near, b + 1, -1)
            at = runs.at[np.cumsum(near)[runs.at] > 0]
            if not len(at):
                continue
            first = _firsts(runs.hashes[at], np.argsort(runs.hashes[at], kind="stable"))
            doc, word = runs.places(at)
            later = (doc != doc[:, first]).any(axis=0) | (word != word[first])
            yield _settled(doc[:, later], word[later], buckets)
            yield runs.packed(at[first == np.arange(len(at))], buckets, wide=True)

    def choose(h, doc, word):
        first = _firsts(h, np.lexsort((word, doc[1], doc[0], h[1], h[0])))
        return np.flatnonzero((doc != doc[:, first]).any(axis=0) | (word != word[first]))

    return _compare(docs.mapInArrow(probe, _PACKED), buckets, True, choose)


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Cut every word out of ``text`` that lies in a window of words with an earlier occurrence.

    Windows are judged on the texts as given, so the first occurrence of a
    passage always stays. All rows and columns are returned, with ``n_words``
    and ``n_removed`` (long) added or replaced. The white space behind a cut
    word goes with it; a text without repeats, a null text among them, is
    returned as it is. ``key`` is an integer column; rows that share a key and
    the text count as one document, so repeated rows lose nothing to each other.
    Different texts under one key are documents of their own, in a fixed order.
    Rows without a key are returned unchanged. ``window`` must be even.
    """
    block = window // 2
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = docs.drop("n_words", "n_removed")
    schema = StructType([*kept.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    assert isinstance(schema[text].dataType, StringType)
    at_text = kept.columns.index(text)
    kept = _with_twins(kept, key, text)
    narrow = kept.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), "__twin").where("key is not null")
    hits = _with_marks(kept, key, _block_hits(narrow, block, buckets), buckets)
    joined = _with_marks(kept, key, _later_windows(hits, key, text, window, block, buckets), buckets)

    def cut(batches):
        for part in slices(batches, text):
            words = Words(part.column(text))
            counts = np.diff(words.first)
            removed = np.zeros(part.num_rows, np.int64)
            texts = None
            for r, packed in enumerate(part.column("__runs").to_pylist()):
                if packed:
                    texts = part.column(text).to_pylist() if texts is None else texts
                    cover = np.zeros(counts[r] + window + 1, np.int64)
                    a, b = _runs(packed)
                    np.add.at(cover, a, 1)
                    np.add.at(cover, b + window, -1)
                    gone = np.cumsum(cover)[: counts[r]] > 0
                    removed[r] = gone.sum()
                    starts = np.append(words.starts[words.first[r] : words.first[r + 1]], words.rows[r + 1])
                    body = words.data[words.rows[r] : words.rows[r + 1]].tobytes()
                    keep = [body[: starts[0] - words.rows[r]]]
                    for a, b in _groups(gone):
                        if not gone[a]:
                            keep.append(body[starts[a] - words.rows[r] : starts[b] - words.rows[r]])
                    texts[r] = b"".join(keep).decode()
            columns = part.columns[:-2]
            if texts is not None:
                columns[at_text] = pa.array(texts, columns[at_text].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64)), pa.array(removed)], names=[*part.schema.names[:-2], "n_words", "n_removed"])

    return joined.mapInArrow(cut, schema)
