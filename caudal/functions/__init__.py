"""Column expressions shared by every layer."""

from caudal.functions.hashing import movement_hash
from caudal.functions.keywords import KEYWORD_SETS, matches
from caudal.functions.parsing import (
    MONEY,
    MONEY_SUM,
    is_blank,
    parse_amount,
    parse_date,
    parse_plain_number,
    raw_has_text,
    raw_reading,
)
from caudal.functions.periods import date_key, in_month, month_range, semester, year_month, year_text

__all__ = [
    "KEYWORD_SETS",
    "MONEY",
    "MONEY_SUM",
    "date_key",
    "in_month",
    "is_blank",
    "matches",
    "month_range",
    "movement_hash",
    "parse_amount",
    "parse_date",
    "parse_plain_number",
    "raw_has_text",
    "raw_reading",
    "semester",
    "year_month",
    "year_text",
]
