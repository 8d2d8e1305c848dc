"""Reading landed snapshot files: JSON lines per entity kind and the country list.

Snapshot files live at ``<root>/data/<kind>/<folder>/<file>.gz``, one JSON
record per line. Each kind is read with a declared nested schema; a line that
is not one JSON object, or holds a value of another type, fails the job instead
of silently becoming NULLs or text. Blank lines are skipped. The file path is kept as
``snapshot_path``; a later folder holds a newer version of a record.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from scholarspark.operators.versions import with_id
from scholarspark.sources.files import publish

_LOCATION = "STRUCT<source: STRUCT<id: STRING>, landing_page_url: STRING, pdf_url: STRING, is_oa: BOOLEAN, version: STRING, license: STRING>"
_COUNTS = "counts_by_year ARRAY<STRUCT<year: INT, works_count: BIGINT, cited_by_count: BIGINT>>"
_COMMON = f"works_count BIGINT, cited_by_count BIGINT, {_COUNTS}, updated_date STRING"

SCHEMAS = {
    "works": (
        "id STRING, doi STRING, title STRING, display_name STRING, publication_year INT, publication_date STRING, "
        "type STRING, cited_by_count BIGINT, is_retracted BOOLEAN, is_paratext BOOLEAN, "
        f"locations ARRAY<{_LOCATION}>, primary_location {_LOCATION}, best_oa_location {_LOCATION}, "
        "authorships ARRAY<STRUCT<author_position: STRING, author: STRUCT<id: STRING>, institutions: ARRAY<STRUCT<id: STRING>>, "
        "raw_affiliation_string: STRING>>, "
        "biblio STRUCT<volume: STRING, issue: STRING, first_page: STRING, last_page: STRING>, "
        "concepts ARRAY<STRUCT<id: STRING, score: DOUBLE>>, "
        "ids STRUCT<openalex: STRING, doi: STRING, mag: STRING, pmid: STRING, pmcid: STRING>, "
        "mesh ARRAY<STRUCT<descriptor_ui: STRING, descriptor_name: STRING, qualifier_ui: STRING, qualifier_name: STRING, "
        "is_major_topic: BOOLEAN>>, "
        "open_access STRUCT<is_oa: BOOLEAN, oa_status: STRING, oa_url: STRING>, "
        "referenced_works ARRAY<STRING>, related_works ARRAY<STRING>"
    ),
    "authors": (
        "id STRING, orcid STRING, display_name STRING, display_name_alternatives ARRAY<STRING>, "
        "last_known_institution STRUCT<id: STRING>, "
        "ids STRUCT<openalex: STRING, orcid: STRING, scopus: STRING, twitter: STRING, wikipedia: STRING, mag: STRING>, "
        + _COMMON
    ),
    "sources": (
        "id STRING, issn_l STRING, issn ARRAY<STRING>, display_name STRING, publisher STRING, is_oa BOOLEAN, "
        "is_in_doaj BOOLEAN, homepage_url STRING, "
        "ids STRUCT<openalex: STRING, issn_l: STRING, issn: ARRAY<STRING>, mag: STRING, wikidata: STRING, fatcat: STRING>, "
        + _COMMON
    ),
    "institutions": (
        "id STRING, ror STRING, display_name STRING, country_code STRING, type STRING, homepage_url STRING, "
        "image_url STRING, image_thumbnail_url STRING, display_name_acroynyms ARRAY<STRING>, "
        "display_name_acronyms ARRAY<STRING>, display_name_alternatives ARRAY<STRING>, "
        "ids STRUCT<openalex: STRING, ror: STRING, grid: STRING, wikipedia: STRING, wikidata: STRING, mag: STRING>, "
        "geo STRUCT<city: STRING, geonames_city_id: STRING, region: STRING, country_code: STRING, country: STRING, "
        "latitude: DOUBLE, longitude: DOUBLE>, "
        "associated_institutions ARRAY<STRUCT<id: STRING, relationship: STRING>>, "
        "associated_insitutions ARRAY<STRUCT<id: STRING, relationship: STRING>>, "
        + _COMMON
    ),
    "concepts": (
        "id STRING, wikidata STRING, display_name STRING, level INT, description STRING, image_url STRING, "
        "image_thumbnail_url STRING, ancestors ARRAY<STRUCT<id: STRING>>, "
        "related_concepts ARRAY<STRUCT<id: STRING, score: DOUBLE>>, "
        "ids STRUCT<openalex: STRING, wikidata: STRING, wikipedia: STRING, umls_aui: ARRAY<STRING>, "
        "umls_cui: ARRAY<STRING>, mag: STRING>, "
        + _COMMON
    ),
    "publishers": (
        "id STRING, display_name STRING, alternate_titles ARRAY<STRING>, country_codes ARRAY<STRING>, "
        "hierarchy_level INT, parent_publisher STRING, ids STRUCT<openalex: STRING, ror: STRING, wikidata: STRING>, "
        + _COMMON
    ),
}

# Key that no record has.
_END = "end of line"

COUNTRY_DOCUMENT = "data STRUCT<countries: ARRAY<STRUCT<name: STRING, code: STRING, continent: STRUCT<name: STRING>>>>"


def _checked(kind: DataType) -> DataType:
    """``kind`` with VARIANT in place of text: Spark's JSON reader takes any value for text, a VARIANT keeps its type."""
    if isinstance(kind, StringType):
        return VariantType()
    if isinstance(kind, ArrayType):
        return ArrayType(_checked(kind.elementType))
    return StructType([StructField(f.name, _checked(f.dataType)) for f in kind.fields]) if isinstance(kind, StructType) else kind


def _typed(value: Column, kind: DataType, name: str) -> Column:
    """A value read as ``_checked(kind)`` in its own type; a number, truth value, list or object where text belongs fails the job."""
    if isinstance(kind, StringType):
        found = F.schema_of_variant(value)
        text = F.when(found.isin("STRING", "VOID"), value.cast("string"))
        return F.when(value.isNotNull(), text.when(found.isNotNull(), F.raise_error(F.concat(F.lit(f"text expected in {name}, not "), found))))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _typed(x, kind.elementType, name))
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType, f"{name}.{f.name}").alias(f.name) for f in kind.fields]))
    return value


def parse_records(lines: DataFrame, kind: str, line: str = "line") -> DataFrame:
    """The JSON objects in the column ``line``, one a row, beside the other columns; blank lines give no row.

    A line that isn't one JSON object, or has a value that doesn't fit its
    column, fails the job.
    """
    schema = StructType.fromDDL(SCHEMAS[kind])
    # Spark's reader stops behind the first value. So the line is read as the first element of a list whose second one
    # holds the line's hash: whatever else the line has, the list then isn't that one object and this end.
    end = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit("["), F.col(line), F.lit(',{"'), F.lit(_END), F.lit('":"'), end, F.lit('"}]'))
    expected = ArrayType(StructType([*_checked(schema).fields, StructField(_END, StringType())]))
    others = [c for c in lines.columns if c != line]
    parsed = lines.where(F.col(line).rlike(r"\S")).select(*others, F.from_json(wrapped, expected, {"mode": "FAILFAST", "allowNonNumericNumbers": "false"}).alias("_list"), end.alias("_end"))
    whole = (F.size("_list") == 2) & F.get("_list", 0).isNotNull() & F.get("_list", 0)[_END].isNull() & (F.get("_list", 1)[_END] == F.col("_end"))
    # A generator keeps what is below it apart, so the line is parsed once and not for every column.
    records = F.when(F.coalesce(whole, F.lit(False)), F.slice("_list", 1, 1)).otherwise(F.raise_error(F.lit("a line is not one JSON object")))
    return parsed.select(*others, F.inline(records)).select(*[_typed(F.col(f.name), f.dataType, f.name).alias(f.name) for f in schema.fields], *others)


def read_snapshot_json(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Records of one kind from ``<root>/data/<kind>/*/*.gz`` with ``snapshot_path``."""
    lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/data/{kind}/*/*.gz")
    path = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"(data/[^/]+/[^/]+/[^/]+)$", 1))
    return parse_records(lines.select(F.col("value").alias("line"), path.alias("snapshot_path")), kind)


def land_lines(lines: DataFrame, out: str) -> None:
    """Write the column ``line`` as one gzip file ``<out>/<snapshot_path>`` for each path.

    Lines of one path are written by one task, as a gzip file has to be. The job
    fails if a file can't be given its name, as where one of that name is there.
    """
    spark = lines.sparkSession
    aside = f"{out.rstrip('/')}/_landing-{uuid.uuid4().hex}"
    lines.select("snapshot_path", "line").repartition("snapshot_path").write.partitionBy("snapshot_path").option("compression", "gzip").text(aside)
    files = spark.read.text(aside).select("snapshot_path", "_metadata.file_path").distinct().collect()
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda f: publish(spark, unquote(f[1]), f"{out.rstrip('/')}/{f[0]}"), files))


def identified_works(spark: SparkSession, root: str) -> DataFrame:
    """Work records of landed files that have an id, older versions and repeats included."""
    return with_id(read_snapshot_json(spark, root, "works"))


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Country list ``(code, name, continent)`` from one JSON document holding ``data.countries``."""
    doc = spark.read.schema(COUNTRY_DOCUMENT).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return doc.select(F.inline("data.countries")).select("code", "name", "continent")


def land_snapshot(spark: SparkSession, root: str, out: str) -> None:
    """Land every kind of a JSON snapshot as nested Parquet tables ``<out>/<kind>_records.parquet``.

    Gzip files cannot be split and each staging table would parse them
    again; landing them once as Parquet lets every later job read only the
    columns it needs.
    """
    names = {"works": "work_records", "authors": "author_records", "sources": "source_records",
             "institutions": "institution_records", "concepts": "concept_records", "publishers": "publisher_records"}
    for kind, table in names.items():
        read_snapshot_json(spark, root, kind).write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/{table}.parquet")
