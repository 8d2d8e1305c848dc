"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary file.

A text is split by the vocabulary's pattern, and each piece is merged alone.
For a piece, a segment tree over its byte positions holds the rank of the pair
that begins at each live position; its root is the leftmost pair of the lowest
rank. A merge changes the pair before it, the pair at it and the pair it
swallows, each a logarithmic update, so even a piece of millions of bytes takes
time in proportion to n log n.
"""

from __future__ import annotations

import base64
import functools
import struct

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from scholarspark.llm.arrow_text import slices

# Split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 1 << 62
_CACHED_PIECES = 400_000
_CACHED_BYTES = 64


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return f.read()


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    get = ranks.get
    leaves = 1 << max(0, n - 2).bit_length()
    tree = [_NONE] * (2 * leaves)
    for i in range(n - 1):
        rank = get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = list(range(1, n + 2))  # start of the next live token; n: none
    before = list(range(-1, n))
    while tree[1] != _NONE:
        at = tree[1] % n
        gone = after[at]
        end = after[at] = after[gone]
        if end < n:
            before[end] = at
        rank = get(piece[at : after[end]]) if end < n else None
        changes = [(gone, _NONE), (at, _NONE if rank is None else rank * n + at)]
        if at:
            start = before[at]
            rank = get(piece[start:end])
            changes.append((start, _NONE if rank is None else rank * n + start))
        for leaf, value in changes:
            node = leaves + leaf
            if leaf == n - 1 or tree[node] == value:  # the last byte begins no pair
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : after[at]]])
        at = after[at]
    return out


class _Pieces(dict):
    """Packed ids of pieces met before; emptied when full, so its size is bounded."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = merge_piece(raw, self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(raw) <= _CACHED_BYTES:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@functools.lru_cache(1)
def _codec(content: bytes) -> tuple[_Pieces, dict[int, bytes]]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
    return _Pieces(ranks), {rank: token for token, rank in ranks.items()}


def encode(docs: DataFrame, ranks: bytes, *, text: str = "text", pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """Add ``ids``: the token ids of the whole text, packed as little-endian unsigned 32-bit integers.

    With ``decoded``, also add the bytes that these ids stand for: the same as
    ``decode`` gives, without a second Python process for each task. Null and empty
    texts get empty values. Existing columns of these names are replaced.
    """
    added = ["ids", "decoded"] if decoded else ["ids"]
    kept = docs.drop(*added)

    def run(batches):
        (pieces, tokens), split = _codec(ranks), regex.compile(pattern).findall
        for part in slices(batches, text):
            ids = [b"".join(map(pieces.__getitem__, split(x))) if x else b"" for x in part.column(text).to_pylist()]
            columns = [pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array([_decoded(x, tokens) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return kept.mapInArrow(run, StructType([*kept.schema, *[StructField(name, BinaryType()) for name in added]]))


def _decoded(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I"))) if ids else b""


def decode(tokens: DataFrame, ranks: bytes, *, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that packed token ids stand for (null ids: empty)."""
    kept = tokens.drop("decoded")

    def run(batches):
        tokens = _codec(ranks)[1]
        for part in slices(batches, ids):
            texts = [_decoded(x, tokens) for x in part.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def round_trip(docs: DataFrame, ranks: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``key``, ``n_tokens``, and SHA-256 of the packed ids and of the decoded bytes."""
    both = decode(encode(docs.select(key, text), ranks, text=text).select(key, "ids"), ranks)
    return both.select(key, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
