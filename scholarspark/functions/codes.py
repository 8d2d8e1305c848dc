"""Code dictionaries of the curated graph, applied as native map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Work types, coded 1..25 in this order; anything else is 0.
WORK_TYPES = [
    "journal-article", "book-chapter", "proceedings-article", "dissertation",
    "posted-content", "book", "dataset", "journal-issue", "report", "other",
    "reference-entry", "monograph", "reference-book", "peer-review", "component",
    "standard", "proceedings", "journal", "report-series", "book-part", "grant",
    "journal-volume", "book-series", "proceedings-series", "book-set",
]

# Institution types, coded 1..8 in this order; anything else is 0.
INSTITUTION_TYPES = [
    "government", "other", "archive", "nonprofit", "healthcare", "education",
    "facility", "company",
]

# Author positions; anything else is NULL.
AUTHOR_POSITIONS = {"middle": 0, "first": 1, "last": 2}

# Journal subject areas, coded 1..31 in this order; anything else is NULL.
JOURNAL_AREAS = [
    "Agricultural and Biological Sciences", "Arts and Humanities", "Biochemistry",
    "Business", "Chemical Engineering", "Chemistry", "Computer Science",
    "Decision Sciences", "Dentistry", "Earth and Planetary Sciences",
    "Econometrics and Finance", "Economics", "Energy", "Engineering",
    "Environmental Science", "Genetics and Molecular Biology", "Health Professions",
    "Immunology and Microbiology", "Management and Accounting", "Materials Science",
    "Mathematics", "Medicine", "Multidisciplinary", "Neuroscience", "Nursing",
    "Pharmacology", "Physics and Astronomy", "Psychology", "Social Sciences",
    "Toxicology and Pharmaceutics", "Veterinary",
]

# Citation tiers as inclusive lower bounds, highest first.
CITATION_TIERS = [
    (10000, "generational"), (5000, "essential"), (1000, "major"),
    (500, "outstanding"), (100, "successful"), (50, "influential"),
    (10, "noted"), (5, "acknowledged"),
]


def lookup(c: Column, mapping: dict, default=None) -> Column:
    """Exact, case-sensitive dictionary lookup with a default."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    hit = F.try_element_at(m, c)
    return hit if default is None else F.coalesce(hit, F.lit(default))


def numbered(names: list[str]) -> dict:
    return {n: i + 1 for i, n in enumerate(names)}


def work_type_code(c: Column) -> Column:
    return lookup(c, numbered(WORK_TYPES), 0).cast("int")


def institution_type_code(c: Column) -> Column:
    return lookup(c, numbered(INSTITUTION_TYPES), 0).cast("int")


def author_position_code(c: Column) -> Column:
    return lookup(c, AUTHOR_POSITIONS).cast("int")


def area_code(c: Column) -> Column:
    return lookup(c, numbered(JOURNAL_AREAS)).cast("int")


def citation_tier(c: Column) -> Column:
    expr = None
    for bound, name in CITATION_TIERS:
        expr = F.when(c >= bound, F.lit(name)) if expr is None else expr.when(c >= bound, F.lit(name))
    return expr
