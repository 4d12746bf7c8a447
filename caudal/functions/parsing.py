"""Strict parsing of the text that banks print for dates and amounts.

Every rule here is a built-in Column expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 6)
MONEY_SUM = DecimalType(28, 6)

# Whole-text shapes accepted as dates: ISO and day-first, zero-padded, nothing
# before or after (\z, unlike $, refuses a trailing newline).
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# A plain number: optional sign, digits, at most one dot followed by digits.
PLAIN_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Date of a text that is exactly ``yyyy-MM-dd`` or ``dd/MM/yyyy``.

    Texts of any other shape (unpadded, surrounded by spaces, with a time part)
    and impossible days such as ``31/02/2023`` give NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DAY_FIRST_DATE_RE), F.try_to_date(c, "dd/MM/yyyy"))
    )


def _plain_decimal(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_NUMBER_RE), t.try_cast(MONEY))


def parse_amount(c: Column | str, decimal_comma: bool = False) -> Column:
    """Signed amount under the bank-neutral comma and dot rule.

    With both a comma and a dot, commas are thousands separators and are
    removed; with commas only, each comma is a decimal separator. What remains,
    trimmed of spaces, must be a plain number. Values keep six decimals;
    magnitudes of 10^12 or more, like any other unreadable text, give NULL.

    With ``decimal_comma``, for banks that print ``1.234,56``, a text with both
    loses its dots instead and its comma is the decimal separator.
    """
    c = _col(c)
    has_comma = c.contains(",")
    grouping = F.lit("." if decimal_comma else ",")
    text = (
        F.when(has_comma & c.contains("."), F.replace(F.replace(c, grouping, F.lit("")), F.lit(","), F.lit(".")))
        .when(has_comma, F.replace(c, F.lit(","), F.lit(".")))
        .otherwise(c)
    )
    return _plain_decimal(text)


def parse_plain_number(c: Column | str) -> Column:
    """Signed amount of a workbook-rendered number: no separators accepted."""
    return _plain_decimal(_col(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and all-space text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def raw_reading(c: Column | str) -> Column:
    """Signed amount the way a quick raw reconciliation reads bronze text.

    Every space is removed and every comma becomes a dot; the rest must be a
    plain number. ``1,234.56`` and ``1.234,56`` therefore do not read.
    """
    c = _col(c)
    text = F.replace(F.replace(c, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_NUMBER_RE), text.try_cast("decimal(28,6)"))


def raw_has_text(c: Column | str) -> Column:
    """True when a value holds something once every space is removed."""
    c = _col(c)
    return c.isNotNull() & (F.replace(c, F.lit(" "), F.lit("")) != "")
