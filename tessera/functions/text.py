"""Parsing of uploaded ``id x y`` point lines as column expressions.

A line is split at every single space.  It is valid when its first three
fields are: a decimal integer in the signed 32-bit range (sign allowed, no
spaces), and two finite decimal numbers that may carry surrounding white
space (tab, carriage return) and an exponent but no comma.  Fields after the
third are ignored; trailing empty fields never count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.cleaning import finite

INT_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_number(field: Column) -> Column:
    """A field as a double when it matches the number pattern, else null."""
    stripped = F.regexp_replace(field, r"^\s+|\s+$", "")
    return F.when(field.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def line_fields(line: Column) -> Column:
    """The first three fields of a line split at every single space (null when missing)."""
    fields = F.split(line, " ", -1)
    return F.struct(F.get(fields, 0).alias("f1"), F.get(fields, 1).alias("f2"),
                    F.get(fields, 2).alias("f3"))


def parsed_id(f1: Column) -> Column:
    """The id field as a bigint when it is a decimal integer, else null."""
    return F.when(f1.rlike(INT_PATTERN), f1.try_cast("long"))


def line_is_valid(id_long: Column, x: Column, y: Column) -> Column:
    """Id in the signed 32-bit range and both coordinates finite."""
    return F.coalesce(id_long.between(INT_MIN, INT_MAX) & finite(x) & finite(y), F.lit(False))
