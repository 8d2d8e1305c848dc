"""Text expressions: decimal commas, white-space trimming, splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_comma(c: Column) -> Column:
    """Read ``1,25`` as 1.25; NULL or non-numeric text gives NULL."""
    return F.translate(c, ",", ".").try_cast("double")


def strip(c: Column) -> Column:
    """Trim all surrounding white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_exact(c: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces."""
    import re

    return F.split(c, re.escape(sep))
