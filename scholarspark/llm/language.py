"""Language identification of mixed-language text.

Every word gets a log-likelihood under each learned language from hashed byte
n-grams. The scripts of a document's letters narrow the candidate languages to
those trained on that script. A Viterbi pass with a penalty for each switch
then labels every word, so short foreign words inside a text do not flip back
and forth, and longer passages in another language become spans of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarspark.llm.arrow_text import SLICE_BYTES, Words, slices

BUCKETS = 1 << 16
UNKNOWN = "und"

# First code point of each script range; text outside them counts as `other`.
SCRIPTS = [
    (0x0000, "other"), (0x0041, "latin"), (0x005B, "other"), (0x0061, "latin"), (0x007B, "other"),
    (0x00AA, "latin"), (0x00AB, "other"), (0x00BA, "latin"), (0x00BB, "other"), (0x00C0, "latin"),
    (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_CODES = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
_OTHER = SCRIPT_NAMES.index("other")


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets by language, and which scripts each language was seen in."""

    languages: list[str]
    scores: np.ndarray  # BUCKETS x languages, float32
    scripts: np.ndarray  # languages x scripts, bool


def _gram_buckets(data: np.ndarray) -> list[np.ndarray]:
    """Buckets of the byte bigram, trigram and 4-gram that end at each byte; words are padded by the space before them."""
    low = data.astype(np.uint32)
    low += ((data >= 65) & (data <= 90)) * np.uint32(32)
    padded = np.concatenate([np.full(3, 32, np.uint32), low])
    b1, b2, b3 = padded[2:-1], padded[1:-2], padded[:-3]
    two = low | b1 << np.uint32(8)
    three = two | b2 << np.uint32(16)
    four = three | b3 << np.uint32(24)
    return [(g * np.uint32(0x9E3779B1 + 2 * k)) >> np.uint32(16) for k, g in enumerate((two, three, four))]


def _letter_scripts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions that begin a character of a known script, and its script."""
    d = words.data
    lead = np.flatnonzero((d < 0x80) | (d >= 0xC0))
    b = d[lead].astype(np.int32)
    follow = lambda k: d[np.minimum(lead + k, len(d) - 1)].astype(np.int32) & 0x3F
    point = np.where(b < 0x80, b, np.where(b < 0xE0, (b & 0x1F) << 6 | follow(1), np.where(b < 0xF0, (b & 0x0F) << 12 | follow(1) << 6 | follow(2), 0x20000)))
    script = _SCRIPT_CODES[np.searchsorted(_SCRIPT_STARTS, point, side="right") - 1]
    known = script != _OTHER
    return lead[known], script[known]


def _script_rows(words: Words) -> np.ndarray:
    """Letters of each script in each row."""
    at, script = _letter_scripts(words)
    n = len(words.rows) - 1
    row = np.searchsorted(words.rows, at, side="right") - 1
    return np.bincount(row * len(SCRIPT_NAMES) + script, minlength=n * len(SCRIPT_NAMES)).reshape(n, -1)


def train(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id", max_docs: int = 20_000) -> LanguageModel:
    """Learn n-gram frequencies from the rows whose ``lang`` is not null.

    At most about ``max_docs`` rows are read (a fixed hash of ``key`` picks
    them); with fewer labelled rows all are used. Counts are added up by Spark,
    and only one number per language and bucket reaches the driver. Without
    any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    share = max_docs / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        grams, scripts = {}, {}
        for part in slices(batches):
            langs = np.array(part.column("lang").to_pylist())
            for name in set(langs.tolist()):
                words = Words(part.column("text").filter(pa.array(langs == name)))
                for g in _gram_buckets(words.data):
                    grams[name] = grams.get(name, 0) + np.bincount(g, minlength=BUCKETS)
                scripts[name] = scripts.get(name, 0) + _script_rows(words).sum(axis=0)
        for name, counts in grams.items():
            both = np.concatenate([counts, scripts[name]])
            at = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "bucket": pa.array(at, pa.int32()), "n": pa.array(both[at], pa.int64())})

    rows = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(names), BUCKETS + len(SCRIPT_NAMES)))
    code = {name: i for i, name in enumerate(names)}
    counts[[code[x] for x in rows.column("lang").to_pylist()], rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    grams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    # A script belongs to a language if at least one letter in fifty is of it.
    seen = scripts >= np.maximum(1, 0.02 * scripts.sum(axis=1, keepdims=True))
    return LanguageModel(names, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32), seen)


def _viterbi(scores: np.ndarray, first: np.ndarray, allowed: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word: rows advance together, one word at a time, longest rows first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    sizes, begin, allowed = sizes[order], first[:-1][order], allowed[order]
    out = np.zeros(len(scores), np.int16)
    if not len(scores):
        return out
    best = np.where(allowed, 0, -np.inf).astype(np.float32)
    came = np.zeros(scores.shape, np.int16)
    live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")  # rows with more than t words
    for t, n in enumerate(live):
        at = begin[:n] + t
        top = best[:n].argmax(axis=1)
        switched = best[np.arange(n), top] - penalty
        stay = best[:n] >= switched[:, None]
        came[at] = np.where(stay, np.arange(scores.shape[1]), top[:, None])
        best[:n] = np.where(stay, best[:n], switched[:, None]) + scores[at]
        best[:n][~allowed[:n]] = -np.inf
    state = best.argmax(axis=1)
    for t in range(len(live) - 1, -1, -1):
        n = live[t]
        at = begin[:n] + t
        out[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return out


def label_batch(column: pa.Array, model: LanguageModel, penalty: float) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text column, each word's language code and letter bytes, and which rows hold a letter."""
    words = Words(column)
    letters = _script_rows(words)
    plain = np.append(0, np.cumsum(((words.data | 32) >= 97) & ((words.data | 32) <= 122), dtype=np.int64))[words.rows]
    has_letter = plain[1:] > plain[:-1]
    for r in np.flatnonzero(~has_letter & (np.diff(words.rows) > 0)):  # script ranges hold digits and signs, too
        has_letter[r] = any(map(str.isalpha, column[int(r)].as_py()))
    allowed = (letters @ model.scripts.T.astype(np.int64)) > 0
    allowed[~allowed.any(axis=1)] = True
    if not len(words.starts):
        return words, np.zeros(0, np.int16), np.zeros(0, np.int64), has_letter
    per_byte = sum(model.scores[g] for g in _gram_buckets(words.data))
    letter = ((words.data | 32) >= 97) & ((words.data | 32) <= 122) | (words.data >= 0xC0)
    per_byte[~letter] = 0
    scores = np.add.reduceat(per_byte, words.starts, axis=0)
    size = np.add.reduceat(letter.astype(np.int64), words.starts)
    return words, _viterbi(scores, words.first, allowed, penalty), size, has_letter


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", switch_penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row of ``docs``.

    ``lang_pred`` is the language with most letters, ``score`` its share of
    them, and ``lang_spans`` lists runs of words in one language as
    (first_word, last_word, lang). Null texts and texts without a letter get
    ``und``, score 0 and no spans. Existing columns of these names are replaced.
    """
    names = [*model.languages]
    kept = docs.drop("lang_pred", "score", "lang_spans")
    at_once = SLICE_BYTES * 4 // max(4, len(names))
    span = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())]))

    def run(batches):
        for part in slices(batches, text, at_once):
            n = part.num_rows
            top, share, spans = [UNKNOWN] * n, np.zeros(n), [[] for _ in range(n)]
            if names:
                words, best, size, has_letter = label_batch(part.column(text), model, switch_penalty)
                row = np.repeat(np.arange(n), np.diff(words.first))
                mass = np.bincount(row * len(names) + best, weights=size, minlength=n * len(names)).reshape(n, -1)
                new = np.ones(len(best), bool)
                new[1:] = (best[1:] != best[:-1]) | (row[1:] != row[:-1])
                begins = np.flatnonzero(new)
                for a, b in zip(begins, np.append(begins[1:], len(best))):
                    r = row[a]
                    if has_letter[r]:
                        spans[r].append((int(a - words.first[r]), int(b - 1 - words.first[r]), names[best[a]]))
                for r in np.flatnonzero(has_letter):
                    top[r] = names[int(mass[r].argmax())]
                    share[r] = mass[r].max() / max(1, mass[r].sum())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(top, pa.string()), pa.array(share, pa.float64()), pa.array(spans, span)], names=[*part.schema.names, "lang_pred", "score", "lang_spans"])

    added = StructType.fromDDL("lang_pred string, score double, lang_spans array<struct<first_word:int,last_word:int,lang:string>>")
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))
