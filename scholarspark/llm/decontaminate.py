"""Finding benchmark items inside documents, small edits included.

An item may differ from the passage in a document by a budget of k edits. Cut
into k + 1 pieces, at least one piece must then occur unchanged, wherever the
edits fall. One pass over a text finds all pieces of all items; around each
hit, Myers' bit-parallel algorithm computes the exact edit distance between the
item and the best matching passage. Short items must occur unchanged, as whole
words, so that they aren't found inside other words by chance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.arrow_text import slices

BLOCK_CHARS = 4_000_000
# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters: no space parts their words.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalized(text: str | None) -> str:
    """Lower case, with runs of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length and where they begin."""
    n = budget + 1
    edges = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:])]


def best_distance(item: str, passage: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``passage``."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for char in passage:
        equal = masks.get(char, 0) | down
        same = (((equal & up) + up) ^ up) | equal  # diagonal steps without a cost
        more, less = down | ~(up | same), up & same
        score += bool(more & last) - bool(less & last)
        more <<= 1
        down = more & same & full
        up = (less << 1 | ~(more | same)) & full
        best = min(best, score)
    return best


def word_border(text: str, at: int) -> bool:
    """Whether a word can begin or end before the character ``at``."""
    around = text[max(0, at - 1) : at + 1]
    return not 0 < at < len(text) or not around.isalnum() or _UNSPACED.search(around) is not None


class ItemFinder:
    """Finds the items of one bounded block in a text."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(key, text, int(len(text) * error_rate) if len(text) >= min_chars else 0) for key, text in items]
        self.search = ahocorasick.Automaton()
        of_piece = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                of_piece[piece].append((number, at))
        for piece, places in of_piece.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int]]:
        """(key, edit distance) of each item within its budget."""
        begins = defaultdict(set)
        for end, (length, places) in self.search.iter(text):
            for number, at in places:
                begins[number].add(end + 1 - length - at)
        for number, found in begins.items():
            key, item, budget = self.items[number]
            if len(item) < self.min_chars:
                if any(word_border(text, at) and word_border(text, at + len(item)) for at in found):
                    yield key, 0
                continue
            if item in text:
                yield key, 0
                continue
            best, spans = budget + 1, []
            for begin in sorted(found):
                a, b = max(0, begin - budget), begin + len(item) + budget
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = b
                else:
                    spans.append([a, b])
            for a, b in spans:
                best = min(best, best_distance(item, text[a:b]))
            if best <= budget:
                yield key, best


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", error_rate: float = 0.06, min_chars: int = 30) -> DataFrame:
    """(``key``, ``item_key``, ``distance``) for each benchmark item in each document.

    Case and white space don't count. ``error_rate`` times the item's length is
    its edit budget. Items of fewer than ``min_chars`` characters must occur
    without an edit, with a word border on both sides. Null and empty items
    take no part; null texts match nothing. The benchmark is taken in blocks of bounded size, so it may
    be large; every block is searched in all documents.
    """
    spark = docs.sparkSession
    narrow = docs.select(key, text)
    item_type, key_type = benchmark.schema[item_key].dataType, narrow.schema[key].dataType
    schema = f"`{key}` {key_type.simpleString()}, `{item_key}` {item_type.simpleString()}, distance int"
    found = spark.createDataFrame([], schema)

    def search(items):
        def run(batches):
            finder = ItemFinder(items, error_rate, min_chars)
            for part in slices(batches, text):
                rows = [(row, *hit) for row, x in enumerate(part.column(text).to_pylist()) if x for hit in finder.find(normalized(x))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array([r for r, _, _ in rows], pa.int64())), pa.array([i for _, i, _ in rows], items_arrow), pa.array([d for _, _, d in rows], pa.int32())],
                    names=[key, item_key, "distance"])
        return narrow.mapInArrow(run, schema)

    items_arrow = benchmark.select(item_key).limit(0).toArrow().schema.field(0).type
    for block in _blocks(benchmark.select(item_key, item_text)):
        found = found.unionByName(search(block))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for key, text in benchmark.distinct().toLocalIterator():
        item = normalized(text)
        if not item:
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((key, item))
        size += len(item)
    if block:
        yield block


def remove_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; options as for ``find_leaks``.

    Rows are told apart by key and text, so keys may be null or repeated.
    """
    marked = docs.withColumn("__row", F.xxhash64(key, text))
    leaks = find_leaks(marked, benchmark, key="__row", text=text, **options).select("__row").distinct()
    return marked.join(leaks, "__row", "left_anti").drop("__row")
