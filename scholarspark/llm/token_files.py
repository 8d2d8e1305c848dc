"""Token ids in compressed binary files that can be read from any document on.

Documents are tokenized in the order of their keys and written in blocks. In
each block, the most frequent pairs of neighbouring ids are replaced by new
ids, and the most frequent pairs of the result again, until none is frequent
(Re-Pair grammar compression). A block stores its rules and how many ids each new id
stands for, so the place of any document, or of any id, follows from a running
sum, and only the symbols wanted are expanded.

A file is Parquet with one row for each block: Spark's writer gives whole files
or none when an executor is lost, and every store that Spark reads will do.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarspark.llm.arrow_text import slices

PAIRS_PER_ROUND = 4096
LEAST_COUNT = 16
# Pairs are counted by hash first; of the hash, this many bits count.
_HASH_BITS = 18
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 700_000
# Byte-level vocabularies write each byte as one visible character: itself, or else the next one from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}
# Punctuation that no token joins to a letter before it; an apostrophe can be ('s, 'll), and special tokens end in ">".
_MARKS = string.punctuation.translate({ord("'"): None, ord(">"): None}).encode()
# First bytes of combining accents in UTF-8.
_ACCENTS = [b"\xcc", b"\xcd"]
# A Latin letter and the mark behind it (without the one capital letter that gains an accent in lower case).
_LETTER_AND_MARK = "([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f])([" + re.escape(_MARKS.decode()) + "])"
_BLOCK = "part int, block int, n_tokens long, base int, keys array<long>, sizes array<int>, rules binary, lengths binary, symbols binary"


class _WordIds(dict):
    """Packed ids of white-space separated words met before; emptied when full, so its size is bounded."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.size = self.tokenizer.get_vocab_size()
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        # Texts with one of these are split word by word.
        self.special = "|".join([*(re.escape(name.decode()) for name in self.added), "[\u0300-\u037f]"])
        samples = ["a", "the", "\u00c9t\u00e9", "stra\u00dfe", "\u00e0\u00ed\u00f1", "unbelievably"]
        self.direct = all([t.id for t in self.model.tokenize(self._letters(x.encode()))] == self.tokenizer.encode(x, add_special_tokens=False).ids for x in samples)

    def split(self, text: str | None) -> list[bytes]:
        """Words of a text, in lower case if the vocabulary doesn't tell case apart.

        Names of added tokens, such as special ones, count only as they are written, so words with one keep their case.
        """
        data = (text or "").encode()
        if not self.ignores_case:
            return data.split()
        low = data.lower()
        # A capital letter and the accent behind it may join only in lower case, so such words keep their case, too.
        kept = [name for name in (*self.added, *_ACCENTS) if name in low]
        if kept:
            return [word if any(name in word.lower() for name in kept) else word.lower() for word in data.split()]
        return low.split()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and how many each text has."""
        texts = pc.fill_null(texts, "")
        low = pc.ascii_lower(texts)
        # Marks stand apart from the word before them, so that fewer different words are left.
        spaced = pc.replace_substring_regex(low if self.ignores_case else texts, _LETTER_AND_MARK, r"\1 \2")
        special = pc.match_substring_regex(low, self.special)
        if pc.any(special).as_py():
            split = [b" ".join(self.split(x)).decode() for x in texts.filter(special).to_pylist()]
            spaced = pc.replace_with_mask(spaced, special, pa.array(split, spaced.type))
        split = pc.ascii_split_whitespace(spaced)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        packed = [*map(self.get, words)]
        unknown = [n for n, ids in enumerate(packed) if ids is None]
        if unknown:
            self.learn([words[n] for n in unknown])
            for n in unknown:
                packed[n] = self[words[n]]
        packed.append(struct.pack("<I", end_id))
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
        order = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends, len(words))
        sizes = np.diff(np.cumsum(lengths[order])[ends + np.arange(len(ends))], prepend=0)
        return _joined(np.frombuffer(b"".join(packed), "<u4"), lengths, order), sizes

    def learn(self, words: Iterable[bytes]) -> None:
        """Make sure that all ``words`` are known."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > _CACHED_WORDS:
            self.clear()
            new = [*words]
        # Marks behind a letter are tokens of their own, so a word is its letters' ids and those of its few possible tails.
        marked, whole = [], set()
        for word in new:
            stem = word.rstrip(_MARKS)
            # (A letter that gains an accent in lower case isn't told apart from the marks behind it.)
            if len(stem) < len(word) and stem and (stem[-1:].isalpha() or stem[-1] > 127 and stem.decode()[-1].lower().isalpha()):
                tail = word[len(stem) :]
                marked.append((word, stem, tail))
                whole.update((stem, tail))
            else:
                whole.add(word)
        self._encode([word for word in whole if word not in self])
        for word, stem, tail in marked:
            self[word] = self[stem] + self[tail]

    def _letters(self, word: bytes) -> str | None:
        """A word as byte-level vocabularies write it, if it holds only letters without separate accents."""
        if word.isalpha():
            return word.decode()
        text = word.decode()
        if text.isalpha() and max(text) < "\u0300" and "\u0130" not in text:
            return (text.lower() if self.ignores_case else text).encode().decode("latin-1").translate(_BYTE_CHARS)
        return None

    def _encode(self, words: list[bytes]) -> None:
        rest = []
        for word in words:
            # Normalizing and splitting leave a word of plain letters in one piece, so the merges alone decide.
            letters = self._letters(word) if self.direct else None
            if letters is None:
                rest.append(word)
            else:
                ids = [t.id for t in self.model.tokenize(letters)]
                self[word] = struct.pack(f"<{len(ids)}I", *ids)
        for at in range(0, len(rest), 10_000):
            part = rest[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
                ids = found.ids
                self[word] = struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(1)
def _word_ids(vocabulary: str) -> _WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return _WordIds(vocabulary)


def _joined(data: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Pieces of ``data``, which have the given ``lengths``, in another ``order``, in which they may repeat."""
    sizes = lengths[order]
    shift = (np.cumsum(lengths) - lengths)[order] - np.cumsum(sizes) + sizes
    return data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def compress(ids: np.ndarray, base: int, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs) and lengths of the new ids, which count from ``base``; no rule holds an ``end_id``."""
    symbols, rules, lengths = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64)
    changed = 0  # only pairs with a symbol from here on can have become frequent
    while True:
        new, inner = symbols >= changed, symbols != end_id
        at = np.flatnonzero((new[:-1] | new[1:]) & inner[:-1] & inner[1:])
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        # Only pairs whose hash is frequent can be frequent, so the others needn't be sorted.
        slots = _slots(pairs)
        candidates = np.flatnonzero((np.bincount(slots, minlength=1 << _HASH_BITS) >= LEAST_COUNT)[slots])
        at, pairs, slots = at[candidates], pairs[candidates], slots[candidates]
        ordered = np.sort(pairs)
        edges = np.concatenate([np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]])
        counts = np.diff(edges, prepend=0)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(ordered) or not len(often):
            break
        chosen = ordered[edges[often[np.argsort(-counts[often], kind="stable")[:PAIRS_PER_ROUND]]] - 1]
        # Of pairs with the same hash, the most frequent one is replaced now and the others later.
        chosen = np.sort(chosen[np.unique(_slots(chosen), return_index=True)[1]])
        rule_of = np.zeros(1 << _HASH_BITS, np.int64)
        rule_of[_slots(chosen)] = np.arange(len(chosen))
        rule = rule_of[slots]
        found = chosen[rule] == pairs
        at, rule = at[found], rule[found]
        # Of pairs that overlap in a row, every other one is replaced, the first one first.
        begins = np.ones(len(at), bool)
        begins[1:] = at[1:] != at[:-1] + 1
        run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        first = (np.arange(len(at)) - run) % 2 == 0
        symbols[at[first]] = base + len(lengths) + rule[first]
        symbols = np.delete(symbols, at[first] + 1)
        changed = base + len(lengths) if len(chosen) == len(often) else 0
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        lengths = np.append(lengths, span(new, base, lengths).sum(axis=1))
        rules.append(new)
    return symbols, np.concatenate(rules), lengths


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A short hash of each pair."""
    return (pairs * _HASH_STEP >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def span(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.concatenate([[1], lengths])[np.where(symbols >= base, symbols.astype(np.int64) - base + 1, 0)]


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (new := symbols >= base).any():
        out = np.repeat(symbols, 1 + new)
        first = np.flatnonzero(new) + np.arange(new.sum())
        pair = rules[symbols[new] - base]
        out[first], out[first + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def write(docs: DataFrame, folder: str, vocabulary: str, *, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize all texts and write their ids, each document closed by ``end_id``, in ascending order of ``key``.

    ``vocabulary`` is the content of a tokenizers file whose tokens cross neither
    white space nor the border between a letter and a punctuation mark. Null texts hold the end id alone. ``key`` is an integer
    column; null keys come first.
    """

    def run(batches):
        words, part_id = _word_ids(vocabulary), TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches, text)):
            ids, sizes = words.encode(part.column(text), end_id)
            symbols, rules, lengths = compress(ids, words.size, end_id)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part_id], pa.int32()), "block": pa.array([number], pa.int32()), "n_tokens": pa.array([len(ids)], pa.int64()), "base": pa.array([words.size], pa.int32()),
                "keys": pa.array([part.column(key).cast(pa.int64()).to_pylist()], pa.list_(pa.int64())), "sizes": pa.array([sizes.tolist()], pa.list_(pa.int32())),
                "rules": pa.array([rules.astype("<u4").tobytes()], pa.binary()), "lengths": pa.array([lengths.astype("<u4").tobytes()], pa.binary()), "symbols": pa.array([symbols.astype("<u4").tobytes()], pa.binary()),
            })

    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    ordered.mapInArrow(run, _BLOCK).write.parquet(folder)


class Block:
    """One block of a file, with random access to its documents."""

    def __init__(self, row: dict):
        self.base = row["base"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], "<u4")
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])

    @functools.cached_property
    def ends(self) -> np.ndarray:
        """How many ids lie before the end of each symbol."""
        return np.cumsum(span(self.symbols, self.base, self.lengths))

    def documents(self) -> list[np.ndarray]:
        """Ids of all documents, each with its end id."""
        # Every new id is expanded once and copied from there.
        plain = np.arange(self.base, dtype=np.uint32)
        new = expand(np.arange(self.base, self.base + len(self.rules), dtype=np.uint32), self.base, self.rules)
        ids = _joined(np.concatenate([plain, new]), np.concatenate([np.ones(self.base, np.int64), self.lengths]), self.symbols)
        return np.split(ids, self.first[1:-1])

    def document(self, number: int) -> np.ndarray:
        """Ids of the document at place ``number``, its end id included."""
        a, b = np.searchsorted(self.ends, self.first[number : number + 2], side="right")
        return expand(self.symbols[a:b], self.base, self.rules)


def read(spark: SparkSession, folder: str, *, key: str = "doc_id") -> DataFrame:
    """(``key``, ``start``, ``n_tokens``, ``ids``) of every document; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.schema(_BLOCK).parquet(folder)
    # Two running sums, over the writing tasks and over the blocks of each, so none runs over all blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = blocks.select("part", "block", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")).alias("within"))
    starts = within.join(before, "part").select("part", "block", (F.col("before") + F.col("within")).alias("begin"))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], pa.int64()), pa.array(block.first[:-1] + row["begin"]), pa.array(np.diff(block.first)),
                    pa.array([ids.astype("<u4").tobytes() for ids in block.documents()], pa.binary())], names=[key, "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(run, f"`{key}` long, start long, n_tokens long, ids binary")
