"""From raw documents to training tokens: language check, near and exact deduplication, decontamination, tokens.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, in the same columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.llm import byte_bpe, decontaminate, language, simhash, substring
from scholarspark.llm.queries import tokenizer_file
from scholarspark.settings import fresh_root
from scholarspark.tables import load


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that none clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))


def _unpacked(found: DataFrame, like: DataFrame) -> DataFrame:
    return found.select(*[c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in like.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; null texts and texts without a letter go.

    Without any label to learn a language from, all texts with a letter stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_packed(docs), model)
    return _unpacked(found.where(F.col("lang_pred") != language.UNKNOWN), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any if none has an id.

    Different texts under one id are documents of their own; of rows with one id and text, a single one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"))
    marked = _packed(docs).withColumn("row", row)
    groups = simhash.near_duplicates(marked, key="row", shingle=3)
    return _unpacked(marked.join(groups.where("row = component_id").select("row"), "row", "left_semi").dropDuplicates(["row"]), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; a document of nothing else goes.

    Documents without an id come after all others, in the order of their texts' hashes.
    """
    half = F.lit(1 << 62)
    place = F.coalesce(F.col("doc_id").cast("long"), half + F.pmod(F.xxhash64("text"), half))
    cut = substring.remove_repeats(_packed(docs).withColumn("place", place), key="place", window=20).where("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
    return _unpacked(cut.withColumn("rest", F.col("rest").withField("n_chars", n_chars)), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _unpacked(decontaminate.remove_leaks(_packed(docs), load(spark, sf_dir, "benchmark")), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, packed, with their count and a digest of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    both = byte_bpe.encode(docs.select("doc_id", "text"), ranks, decoded=True)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next stage."""
    root = fresh_root(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
