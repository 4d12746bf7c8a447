"""Calendar labels used by the rollups and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: Column | str) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_c(d), "yyyy-MM")


def year_text(d: Column | str) -> Column:
    """Four-digit year of a date, as text."""
    return F.date_format(_c(d), "yyyy")


def semester(d: Column | str) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(_c(d)) <= 6, F.lit(1)).otherwise(F.lit(2)).cast("long")


def date_key(d: Column | str) -> Column:
    """The date as the number yyyyMMdd."""
    return F.date_format(_c(d), "yyyyMMdd").cast("long")


def month_range(ym: str) -> tuple[str, str]:
    """First day of month ``ym`` and first day of the next, as ISO text.

    Slicing by a half-open date range (rather than comparing a formatted
    month) lets the filter reach the Parquet scan.
    """
    year, month = (int(p) for p in ym.split("-"))
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01", f"{ny:04d}-{nm:02d}-01"


def in_month(d: Column | str, ym: str) -> Column:
    lo, hi = month_range(ym)
    c = _c(d)
    return (c >= F.lit(lo).cast("date")) & (c < F.lit(hi).cast("date"))
