"""Exact top-k search by inner product over a large vector table.

Vectors are summed up at several resolutions: the mean and the deviation of
each of a few segments, then of more, shorter segments. From these follows a
lower bound of the distance between two vectors, and, as |q - v|^2 =
|q|^2 + |v|^2 - 2 qv, an upper bound of their inner product. A candidate that
cannot reach a query's current k-th score is dropped at the coarsest
resolution that shows it; only the survivors' products are computed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
# Candidate blocks that one task compares with a query block.
BLOCKS_PER_GROUP = 4
SEGMENTS = (4, 16)
_PAIRS = 1 << 17


def is_finite(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    inf = float("inf")
    return F.coalesce(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf)), F.lit(False))


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Scaled, rounded-down components; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


class Block:
    """Vectors with their keys and segment statistics."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        self.levels = []
        for segments in SEGMENTS:
            length = max(1, math.ceil(vectors.shape[1] / segments))
            filled = np.zeros((len(vectors), length * segments))
            filled[:, : vectors.shape[1]] = vectors
            parts = filled.reshape(len(vectors), segments, length)
            mean = parts.mean(axis=2)
            deviation = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
            self.levels.append(np.concatenate([mean * math.sqrt(length), deviation], axis=1))


class TopK:
    """The best candidates so far of each query of one block."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.query, self.key, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def _floor(self) -> np.ndarray:
        """Each query's k-th score, or minus infinity while it has fewer."""
        out = np.full(len(self.queries.keys), -np.inf)
        counts = np.bincount(self.query, minlength=len(out))
        full = np.flatnonzero(counts == self.k)
        out[full] = self.score[np.cumsum(counts)[full] - 1]
        return out

    def _keep(self, query: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        query, key, score = np.append(self.query, query), np.append(self.key, key), np.append(self.score, score)
        order = np.lexsort((key, -score, query))
        query, key, score = query[order], key[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.key, self.score = (x[rank < self.k] for x in (query, key, score))

    def add(self, other: Block) -> None:
        """Take the candidates of ``other`` into account."""
        q = self.queries
        bound = q.levels[0] @ other.levels[0].T
        bound[q.keys[:, None] == other.keys] = -np.inf
        if self.k < bound.shape[1]:  # the most promising ones first: their scores let the bounds drop most others
            row, col = np.repeat(np.arange(len(bound)), self.k), np.argpartition(-bound, self.k, axis=1)[:, : self.k].ravel()
            there = bound[row, col] > -np.inf
            row, col = row[there], col[there]
            self._keep(row, other.keys[col], np.einsum("ij,ij->i", q.vectors[row], other.vectors[col]))
            bound[row, col] = -np.inf
        floor = self._floor() - 0.5  # scores are whole numbers; half a unit covers rounding in the bounds
        row, col = np.nonzero((bound >= floor[:, None]) & (bound > -np.inf))
        for level in range(1, len(SEGMENTS)):
            may = _products(q.levels[level], other.levels[level], row, col) >= floor[row]
            row, col = row[may], col[may]
        score = _products(q.vectors, other.vectors, row, col)
        good = score >= floor[row]
        self._keep(row[good], other.keys[col[good]], score[good])


def _products(a: np.ndarray, b: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Inner products of the pairs a[row], b[col]; where many pairs of the two blocks are left, all at once is cheaper."""
    if len(row) * 50 > len(a) * len(b):
        return (a @ b.T)[row, col]
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", a[row[at : at + _PAIRS]], b[col[at : at + _PAIRS]]) for at in range(0, len(row), _PAIRS))])


def _blocks(vectors: DataFrame, key: str, vector: str, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows of about ``size`` vectors each, and their number."""
    count = max(1, math.ceil(vectors.count() / size))
    rows = vectors.groupBy(F.pmod(F.xxhash64(key, vector), F.lit(count)).cast("int").alias(name))
    return rows.agg(F.collect_list(F.col(key).cast("long")).alias(f"{name}_keys"), F.collect_list(vector).alias(f"{name}_vectors")), count


def top_k(vectors: DataFrame, queries: DataFrame, *, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``, itself left out.

    Components are multiplied by ``scale`` and rounded down, so scores are
    whole numbers and ties are real; they go to the smaller key. Returns
    (``query_id``, ``rank``, ``key``, ``score``), with fewer rows where there are
    fewer candidates. Vectors that are null or hold a null or non-finite
    component take no part; vectors of different lengths compare as if the
    shorter one ended in zeros. Keys are integers without repeats.
    """
    finite = lambda df: df.select(key, vector).where(F.col(key).isNotNull() & is_finite(vector))
    asked, n = _blocks(finite(queries), key, vector, QUERY_BLOCK, "q")
    searched, m = _blocks(finite(vectors), key, vector, CANDIDATE_BLOCK, "c")
    # Each query block meets the candidates in groups of a fixed size, so no task gets all of them, however few queries there are.
    groups = math.ceil(m / BLOCKS_PER_GROUP)
    tasks = min(n * groups, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    searched = searched.withColumn("group", F.col("c") % groups).withColumn("q", every(n)).repartition(tasks, "q", "group")
    pairs = searched.join(asked.withColumn("group", every(groups)).repartition(tasks, "q", "group"), ["q", "group"])

    def search(batches):
        def result(found):
            return pa.RecordBatch.from_arrays([pa.array(found.queries.keys[found.query]), pa.array(found.key), pa.array(found.score.astype(np.int64))], names=["query_id", key, "score"])

        best, last = None, None  # of one query block at a time, so memory doesn't grow with their number
        for batch in batches:
            for r in range(batch.num_rows):
                number = batch.column("q")[r].as_py()
                get = lambda name: batch.column(name)[r].values
                vec = [get("q_vectors"), get("c_vectors")]
                width = max(1, *(int(v.value_lengths().to_numpy(zero_copy_only=False).max(initial=0)) for v in vec))
                if number != last and best:
                    yield result(best)
                if number != last or best.queries.vectors.shape[1] < width:
                    block = Block(get("q_keys").to_numpy(), _matrix(vec[0], width, scale))
                    if number != last:
                        best, last = TopK(block, k), number
                    best.queries = block
                best.add(Block(get("c_keys").to_numpy(), _matrix(vec[1], best.queries.vectors.shape[1], scale)))
        if best:
            yield result(best)

    found = pairs.select("q", "q_keys", "q_vectors", "c_keys", "c_vectors").mapInArrow(search, f"query_id long, `{key}` long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
