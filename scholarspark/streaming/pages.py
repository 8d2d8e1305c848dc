"""Incremental page loading with Structured Streaming.

Crawled pages are read as a file stream and processed in micro-batches of
any size and order. A batch parses its own pages and adds their rows to the
store as a new run: a folder in each of its four row tables. It neither reads nor
rewrites what earlier batches stored, so its cost depends on its own size alone.

Runs are merged by level. As soon as ``FAN_OUT`` runs of one level are there, they
become a single run of the next level, without the rows that a later fetch of
their page has replaced. So a row is rewritten once a level, and the number of
runs that a reader opens grows with the logarithm of the number of batches.

The six paper tables are merged when they are read: per URL, only the rows of
its latest fetch count, and then the rules of the batch job apply. So the tables
equal those of the batch job over all pages seen so far, whatever order these
came in, and nothing is left of a page's earlier versions.

The store's log names the runs that count (see ``sources.files.StateLog``). It is
written last and makes a batch, or a merge, visible as a whole; a run that breaks
off leaves only folders that nothing names. The log holds the last batch's number,
so a replayed batch changes nothing. The streaming checkpoint records which files
were consumed, so a restart resumes where the last run stopped. Folders of merged
runs are left to the storage's retention rules, as readers may still be using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scholarspark import settings, tables
from scholarspark.plans import papers as P
from scholarspark.sources.files import StateLog

PAGE_SCHEMA = "kind STRING, url STRING, html STRING, fetched_at TIMESTAMP_NTZ"

# Stored rows, the kind of page that they come from, and their column with its URL.
STORED_ROWS = {"series": ("index", "url"), "listed": ("listing", "page_url"), "papers": ("paper", "link")}


# So many runs of one level are merged into one of the next.
FAN_OUT = 8


def _log(spark: SparkSession, store: str) -> StateLog:
    return StateLog(spark, f"{store}/_log")


def _rows(spark: SparkSession, store: str, name: str, runs: list[dict]) -> DataFrame:
    return spark.read.parquet(*[f"{store}/{name}/{run['folder']}" for run in runs])


def _current(spark: SparkSession, store: str, runs: list[dict]) -> dict[str, DataFrame]:
    """Rows of some runs that come from the latest fetch of their page, and these fetches."""
    fetches = _rows(spark, store, "fetches", runs).groupBy("kind", "url").agg(F.max(F.struct("fetch", "batch")).alias("last"))
    out = {"fetches": fetches.select("kind", "url", "last.fetch", "last.batch")}
    for name, (kind, url) in STORED_ROWS.items():
        current = fetches.where(F.col("kind") == kind).select(F.col("url").alias(url), F.col("last.batch").alias("batch"))
        out[name] = _rows(spark, store, name, runs).join(current, [url, "batch"], "left_semi")
    return out


def _write_run(tables_: dict[str, DataFrame], store: str, level: int) -> dict:
    folder = uuid.uuid4().hex
    for name, df in tables_.items():
        (df.hint("rebalance") if level else df).write.option("compression", "zstd").parquet(f"{store}/{name}/{folder}")
    return {"folder": folder, "level": level}


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    """Add one micro-batch of pages to the store. Batches come in the order of their numbers; one that was added before changes nothing."""
    log = _log(spark, store)
    number, state = log.last() or (-1, {"batch": -1, "runs": []})
    if batch_id <= state["batch"] or batch.isEmpty():
        return
    pages = P.Pages(spark, batch)
    parsed = {"series": P.series_rows(pages.kind("index")), "listed": pages.issue_rows(), "papers": P.paper_rows(pages.meta())}
    # Of fetches of one URL at one time, the same one wins as in the batch job.
    last = F.max(F.struct("fetched_at", F.xxhash64("html", "fetched_at").alias("content"))).alias("fetch")
    parsed["fetches"] = batch.where(F.col("html").isNotNull()).groupBy("kind", "url").agg(last)
    # As text, the number isn't part of the generated code, which all batches can then share.
    run = _write_run({name: df.withColumn("batch", F.lit(f"{batch_id:019d}")) for name, df in parsed.items()}, store, 0)
    log.add(number + 1, {"batch": batch_id, "runs": [*state["runs"], run]})
    merge_runs(spark, store)


def merge_runs(spark: SparkSession, store: str) -> None:
    """Merge the runs of every level that has ``FAN_OUT`` of them, lowest first."""
    log = _log(spark, store)
    number, state = log.last()
    level = 0
    while level <= max(run["level"] for run in state["runs"]):
        full = [run for run in state["runs"] if run["level"] == level]
        if len(full) >= FAN_OUT:
            merged = _write_run(_current(spark, store, full), store, level + 1)
            number, state = number + 1, state | {"runs": [merged, *(run for run in state["runs"] if run not in full)]}
            log.add(number, state)
        level += 1


def read_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The six paper tables by name; none if no batch was stored yet."""
    found = _log(spark, store).last()
    if found is None:
        return {}
    rows = {name: df.drop("batch") for name, df in _current(spark, store, found[1]["runs"]).items()}
    return P.paper_tables(P.series_entries(rows["series"]), rows["listed"], P.latest_papers(rows["papers"]))


def start_page_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet page files under ``source`` into the store at ``store_root``."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, store_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_incrementally(spark: SparkSession, source: str, store_root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every page file not yet seen by the checkpoint; return the stored paper table."""
    q = start_page_stream(spark, source, store_root, checkpoint, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    paper = read_tables(spark, store_root).get("paper")
    if paper is None:
        return spark.createDataFrame([], "pid STRING, link STRING, year DOUBLE, abstract STRING, title STRING, institution STRING, keywords STRING")
    return paper


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source path for a table: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else path + "*"


def pages_incremental_load(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Stream the page table of a data root into a fresh store; return the paper table."""
    run = run_root or settings.fresh_root(spark, "pages_stream")
    source = stream_source(spark, tables.table_path(root, tables.PAGES))
    return load_incrementally(spark, source, f"{run}/store", f"{run}/checkpoint")
