"""Writers: whole-table replace, id-range bucketed tables, gzip CSV export."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from scholarspark.operators.spread import parts_for


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet, optionally split into ``partition_by`` folders.

    Rows are clustered by the partition columns within each task before
    writing, so every task keeps one file open at a time and no shuffle is
    added; ``sort_by`` orders rows inside each bucket file.
    """
    out = df
    if partition_by or sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    w = out.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_bucketed(df: DataFrame, path: str, bucket_col: str = "id_group", sort_col: str = "id", load: int | None = None, rows: int = 0) -> None:
    """Write a table split into ``bucket_col`` folders, sorted by ``sort_col``.

    Each task writes one range of ids, so a bucket holds few files and their
    ranges don't overlap; rows of a very frequent id are spread over tasks.
    With ``load``, the rows are added to those of other loads; a load that is
    repeated replaces its own rows. ``rows``, if known, is about how many rows
    there are; many of them go to more tasks than the session's shuffles have.
    """
    order, tasks = (F.col(bucket_col), F.col(sort_col), F.xxhash64(*df.columns)), parts_for(df.sparkSession, rows)
    ranges = df.repartitionByRange(tasks, *order) if tasks > parts_for(df.sparkSession, 0) else df.repartitionByRange(*order)
    write_table(ranges, path if load is None else f"{path}/load={load}", [bucket_col], [sort_col])


def write_clustered(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write a table clustered and sorted by ``column`` and return it as Spark reads it back.

    Spark then knows where equal values lie: joins on ``column`` shuffle the
    other side alone. The table is known to this session only; the files are
    plain Parquet.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"clustered_{uuid.uuid4().hex}"
    clustered = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
    clustered.option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def json_lists(df: DataFrame) -> DataFrame:
    """Serialise list, map and object columns as JSON text; a NULL becomes ``null``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.coalesce(F.to_json(F.col(f.name)), F.lit("null")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 gzip CSV with a header row, fixed column order, lists as JSON text."""
    json_lists(df).write.mode("overwrite").options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV back with declared types; a value that doesn't fit fails the job.

    Lists, maps and objects are parsed from JSON text. Empty text comes back as NULL.
    """
    nested = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))}
    flat = StructType([StructField(f.name, StringType() if f.name in nested else f.dataType) for f in schema.fields])
    # A fixed line separator keeps carriage returns inside values.
    rows = spark.read.schema(flat).options(**CSV_OPTIONS, multiLine="true", lineSep="\n", mode="FAILFAST").csv(path)

    def value(f: StructField) -> Column:
        if f.name in nested:
            return F.when(F.col(f.name) != "null", F.from_json(f.name, f.dataType, {"mode": "FAILFAST"})).alias(f.name)
        return F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)

    return rows.select(*[value(f) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an exported CSV back with every column as text."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
