"""Text column expressions.

All are built-in Spark SQL functions, so they run inside whole-stage code
generation with no Python in the row path.

* Spark's ``trim`` strips the space character U+0020 only; tabs, newlines
  and no-break spaces survive it, which is the blank-text rule we want.
* ``concat_ws`` skips NULL parts, and gives ``""`` when every part is NULL.
* ``lower`` applies full Unicode case mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combined_text(*parts: str | Column) -> Column:
    """Parts joined by one space (NULL parts skipped), lower-cased, space-trimmed."""
    return F.trim(F.lower(F.concat_ws(" ", *[_col(p) for p in parts])))


def is_blank(c: str | Column) -> Column:
    """True when the value is empty after stripping U+0020 spaces; NULL is not blank."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(False))


def one_line_preview(c: str | Column, length: int) -> Column:
    """Each run of CR/LF made one space, then the first ``length`` code points."""
    return F.substring(F.regexp_replace(_col(c), r"[\r\n]+", " "), 1, length)


def rounded_percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, computed exactly.

    Integer arithmetic gives the exact rational rounding (no binary
    floating-point surprises such as 1.005 -> 1.00); ``whole`` must be > 0.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    hundredths = F.floor((p * F.lit(20000) + w) / (w * F.lit(2)))
    return (hundredths.cast("double") / F.lit(100.0)).alias("pct")
