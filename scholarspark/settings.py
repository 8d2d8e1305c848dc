"""Run settings: defaults for the catalogue being processed and the storage root.

Each value can be overridden per session through the Spark conf key shown
next to it, so a job run on another catalogue needs no code change.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Id namespace of the entity snapshot: a 21-character URL prefix, then one kind
# letter, then digits.
ID_PREFIX = "https://scholar.test/"
# Site root of the working-paper pages and host of their statistics links.
PAPER_SITE_BASE = "https://papers.example.org"
PAPER_STATS_BASE = "https://stats.example.org"
# Ranking panels run from this year to END_YEAR, gaps filled.
PANEL_START_YEAR = 1950
END_YEAR = 2024
# Folder of persisted id maps, one for each kind; without one, every job numbers its snapshot anew.
ID_MAPS = ""
# Dense ids are bucketed in ranges of 2^21 (works, authors) or 2^14 (institutions).
WORK_BUCKET = 2**21
INSTITUTION_BUCKET = 2**14
# Staging rows of authors and works are spread over this many hash groups.
STAGING_GROUPS = 128
# Work-concept tags with at least this score count as confident.
CONCEPT_SCORE_MIN = 0.65

_CONF = {
    "id_prefix": ("scholarspark.idPrefix", ID_PREFIX),
    "site_base": ("scholarspark.paperSiteBase", PAPER_SITE_BASE),
    "stats_base": ("scholarspark.paperStatsBase", PAPER_STATS_BASE),
    "end_year": ("scholarspark.endYear", str(END_YEAR)),
    "id_maps": ("scholarspark.idMaps", ID_MAPS),
}


def setting(spark: SparkSession, name: str) -> str:
    key, default = _CONF[name]
    return spark.conf.get(key, default)


def id_prefix(spark: SparkSession) -> str:
    return setting(spark, "id_prefix")


def end_year(spark: SparkSession) -> int:
    return int(setting(spark, "end_year"))


def site_base(spark: SparkSession) -> str:
    return setting(spark, "site_base")


def stats_base(spark: SparkSession) -> str:
    return setting(spark, "stats_base")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="scholarspark-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_root(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/scholarspark/{job}/{uuid.uuid4().hex}"
