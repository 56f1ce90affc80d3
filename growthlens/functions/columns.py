"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL.

    Money is summed as decimal and only divided as double, so ratios of sums
    are not rounded on the way.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def trimmed_label(c: ColumnOrName, space: str = r"\s") -> Column:
    """The text without surrounding white space; NULL if nothing is left."""
    trimmed = F.regexp_replace(_col(c), f"^{space}+|{space}+$", "")
    return F.when(trimmed != "", trimmed)


def clean_label(c: ColumnOrName, space: str = r"\s") -> Column:
    """Trim surrounding white space, lower-case, and turn an empty result into NULL.

    ``space`` is a regular-expression class of the characters to trim; the
    default takes spaces, tabs and line breaks.
    """
    return F.lower(trimmed_label(c, space))


def label_or(c: ColumnOrName, fallback: str) -> Column:
    """The label, or ``fallback`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(fallback))


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_index(start_month: ColumnOrName, month: ColumnOrName) -> Column:
    """Whole calendar months from ``start_month`` to ``month``.

    12 * year difference + month difference, so 31 January to 1 February is 1.
    """
    s, m = _col(start_month), _col(month)
    return (F.year(m) - F.year(s)) * 12 + (F.month(m) - F.month(s))


def dense_rank_desc(metric: str) -> Column:
    """Dense rank by ``metric`` descending; a NULL metric gets a NULL rank.

    The window has no partition, so use it only on small aggregated results
    (channels, categories, months).
    """
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last(metric)))
    return F.when(F.col(metric).isNotNull(), rank).cast("int")


def dense_rank_asc(metric: str) -> Column:
    """Dense rank by ``metric`` ascending; a NULL metric gets a NULL rank."""
    rank = F.dense_rank().over(Window.orderBy(F.asc_nulls_last(metric)))
    return F.when(F.col(metric).isNotNull(), rank).cast("int")
