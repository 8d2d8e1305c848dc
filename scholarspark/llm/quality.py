"""Text quality classifier: naive Bayes features under a linear support vector machine.

A text's features are indicators of the n-grams of its shape: letters count
only as upper or lower case, digits as a digit, every other byte as itself, and
words as new or as a repeat of the word before. Each indicator is scaled by its
log-count ratio between the two classes, and a linear model with hinge loss is
fitted to these by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.arrow_text import Words, slices

FEATURES = 1 << 16
_MAX_GRAM = 5

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[0x80:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass
class QualityModel:
    """Weight of each indicator, and the weight that every text gets."""

    weights: np.ndarray
    bias: float


def indicators(column: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text."""
    words = Words(column)
    shape = _SHAPE[words.data]
    codes = [shape]
    for _ in range(1, _MAX_GRAM):  # the gram that ends at a byte follows from the shorter one before it
        longer = shape.copy()
        longer[1:] += codes[-1][:-1] * np.uint32(0x01000193)
        codes.append(longer)
    buckets = [((c ^ c >> np.uint32(15)) * np.uint32(0x9E3779B1 + 2 * n)) >> np.uint32(16) for n, c in enumerate(codes)]
    h = words.hashes()
    repeat = np.zeros(len(h) + 2, np.int64)
    repeat[1 : len(h)] = h[1:] == h[:-1]
    runs = repeat[:-2] + 2 * repeat[1:-1] + 4 * repeat[2:]  # repeats among three words from here on
    seen, out = np.zeros(FEATURES, bool), []
    for r in range(len(column)):
        a, b = words.rows[r], words.rows[r + 1]
        for n, bucket in enumerate(buckets):
            seen[bucket[a + n : b]] = True
        seen[runs[words.first[r] + 1 : words.first[r + 1] - 2]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found.astype(np.uint32))
    return out


def fit(examples: list[np.ndarray], good: np.ndarray, *, cost: float = 1.0, rounds: int = 20, smooth: float = 1.0) -> QualityModel:
    """Fit the model to indicators and labels; with a single class, every text gets that class."""
    if not good.any() or good.all():
        return QualityModel(np.zeros(FEATURES), 0.0 if not len(good) else 1.0 if good[0] else -1.0)
    counts = np.full((2, FEATURES), smooth)
    for found, label in zip(examples, good):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [ratio[found] / np.sqrt(max(1, len(found))) for found in examples]
    curvature = np.array([x @ x + 1.0 for x in rows])
    sign = np.where(good, 1.0, -1.0)
    # Each class weighs the same in total, so the rarer one isn't drowned.
    limit = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(3)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[examples[i]] @ rows[i] + bias) - 1
            new = min(max(alpha[i] - gradient / curvature[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[examples[i]] += step * rows[i]
                bias += step
                alpha[i] = new
    return QualityModel(weights * ratio, bias)


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", max_docs: int = 10_000) -> QualityModel:
    """Learn from the texts of the rows in ``labels`` (``key``, ``label`` 0 or 1; nulls take no part).

    About ``max_docs`` labelled rows are used, picked by a fixed hash of the
    key, or all if there are fewer. This bounds what is broadcast and what
    reaches the driver.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key), (F.col(label) > 0).alias("good"))
    share = max_docs / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(key, F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array([x.tobytes() for x in indicators(part.column("text"))], pa.binary())], names=["good", "found"])

    joined = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(known), key)
    rows = joined.select("good", "text").mapInArrow(run, "good boolean, found binary").toArrow()
    return fit([np.frombuffer(x, np.uint32) for x in rows.column("found").to_pylist()], np.array(rows.column("good").to_pylist(), bool))


def score(docs: DataFrame, model: QualityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``score``, ``predicted``) of every row: 0 to 1, higher for better texts; 1 from 0.5 on.

    Null and empty texts have no features and get the model's base score.
    """
    narrow = docs.select(key, text)

    def run(batches):
        for part in slices(batches, text):
            margins = [model.weights[x].sum() / np.sqrt(max(1, len(x))) + model.bias for x in indicators(part.column(text))]
            value = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(value, pa.float64()), pa.array((value >= 0.5).astype(np.int32))], names=[key, "score", "predicted"])

    return narrow.mapInArrow(run, f"`{key}` {narrow.schema[key].dataType.simpleString()}, score double, predicted int")
