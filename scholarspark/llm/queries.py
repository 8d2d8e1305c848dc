"""The operators of this package applied to a folder of tables (``documents``, ``embeddings``, ``pages``, ...)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.llm import byte_bpe, decontaminate, exact_dedup, language, nearest, quality, resample, shards, simhash, substring, token_files, url_filter, whitening
from scholarspark.settings import fresh_root
from scholarspark.tables import load


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the fold of documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return decontaminate.find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded to byte-level BPE ids and decoded again."""
    return byte_bpe.round_trip(load(spark, root, "documents"), byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that saw three quarters of them."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(load(spark, root, "documents"), shingle=3)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in passages that occur earlier, and a digest of those that stay."""
    docs = substring.remove_repeats(load(spark, root, "documents").select("doc_id", "text"), window=20)
    # Words are runs of anything but ASCII white space; joined by one space for the digest.
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(joined.cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    vectors = load(spark, root, "embeddings")
    return nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model that saw the labels of two thirds of them."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = quality.train(docs, load(spark, root, "labels").where(~held_out(3, 1)))
    return quality.score(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    placed = shards.assign_shards(load(spark, root, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    weights = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(load(spark, root, "pages").select("page_id", "url"), weights, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in compressed token files written from all documents."""
    folder = fresh_root(spark, "token_files")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    token_files.write(load(spark, root, "documents"), folder, vocabulary, end_id=1)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on their eight strongest principal axes, each scaled to variance 1."""
    found = whitening.whiten(load(spark, root, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with its text, and their number."""
    docs = load(spark, root, "documents").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    found = exact_dedup.duplicate_groups(docs, columns=["doc_id", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the benchmark's word distribution, and the twentieth drawn by it."""
    return resample.resample(load(spark, root, "documents"), load(spark, root, "benchmark"), percent=5, min_words=20).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
