"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space at its ends: spaces, tabs and line breaks."""
    return F.trim(col(c), F.lit(" \t\n\r\x0b\x0c"))


def norm_code(c: str | Column) -> Column:
    """Customer codes and SKUs compare trimmed and upper-cased."""
    return F.upper(trimmed(c))


def is_filled(c: str | Column) -> Column:
    """True for a string that is neither null nor only white space."""
    return F.coalesce(trimmed(c) != F.lit(""), F.lit(False))


def valid_code(c: str | Column, limit: int = 6) -> Column:
    """A usable customer code: non-blank and within its limit once trimmed."""
    n = norm_code(c)
    return F.coalesce((n != F.lit("")) & (F.char_length(n) <= F.lit(limit)), F.lit(False))


def digits_only(c: str | Column) -> Column:
    """Tax ids compare on their digits; everything else is dropped."""
    return F.regexp_replace(col(c), r"[^0-9]", "")


def nulls_last_key(*cols: str | Column) -> Column:
    """A struct that sorts ascending with nulls last in every field.

    ``min`` of it picks the surviving row of a group without a sort, and as
    an aggregate it combines map-side, so a hot group never lands whole in
    one task.
    """
    parts = []
    for i, c in enumerate(cols):
        c = col(c)
        parts.append(c.isNull().alias(f"n{i}"))
        parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def first_by(key_cols: list[str | Column], value_cols: list[str]) -> Column:
    """Aggregate giving the values of the row with the smallest key (nulls last)."""
    key = nulls_last_key(*key_cols)
    return F.min(F.struct(key.alias("k"), F.struct(*[F.col(v) for v in value_cols]).alias("v")))


def status_norm(c: str | Column) -> Column:
    """Stored statuses compare trimmed and lower-cased."""
    return F.lower(trimmed(c))
