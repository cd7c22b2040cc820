"""Small column helpers for validity and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def usable(c: Column) -> Column:
    """Non-null and not NaN (infinite values pass)."""
    return c.isNotNull() & ~F.isnan(c)


def unsigned_zero(c: Column) -> Column:
    """Write -0.0 as 0.0 and leave every other value as it is."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def norm_text(c: Column) -> Column:
    """Trim white space and lower-case (Unicode rules); null stays null."""
    return F.lower(F.trim(F.regexp_replace(c, r"^\s+|\s+$", "")))
