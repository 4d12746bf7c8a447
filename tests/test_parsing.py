"""Value rules for dates, amounts, hashes and keyword sets."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.functions import matches, movement_hash, parse_amount, parse_date, parse_plain_number

AMOUNTS = [
    ("1234.56", Decimal("1234.56")),
    ("1,234.56", Decimal("1234.56")),
    ("1234,56", Decimal("1234.56")),
    ("-1250,50", Decimal("-1250.5")),
    ("1.234,56", Decimal("1.23456")),
    ("1,234", Decimal("1.234")),
    ("1,234,567", None),
    ("1 234,56", None),
    ("abc", None),
    ("N/D", None),
    ("", None),
    ("   ", None),
    (" 12,5 ", Decimal("12.5")),
    ("+7", Decimal("7")),
    ("1.2345678", Decimal("1.234568")),
    ("1000000000000", None),
    ("999999999999.99", Decimal("999999999999.99")),
    (".5", None),
    ("5.", None),
    (None, None),
]

DATES = [
    ("2024-03-05", dt.date(2024, 3, 5)),
    ("05/03/2024", dt.date(2024, 3, 5)),
    ("29/02/2024", dt.date(2024, 2, 29)),
    ("31/02/2024", None),
    ("5/3/2024", None),
    (" 05/03/2023", None),
    ("2023-03-05 10:30:00", None),
    ("2023/03/05", None),
    ("2023-03-05\n", None),
    ("", None),
    (None, None),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_amount_rule(spark, text, expected):
    got = _one(spark, text, parse_amount)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("text,expected", DATES)
def test_date_rule(spark, text, expected):
    assert _one(spark, text, parse_date) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1500", Decimal("1500")), ("12.5", Decimal("12.5")), ("-3", Decimal("-3")), ("1,5", None), ("1 500", None), (" 7 ", Decimal("7"))],
)
def test_plain_number_rule(spark, text, expected):
    got = _one(spark, text, parse_plain_number)
    assert (got is None and expected is None) or got == expected


def test_movement_hash_matches_md5_of_joined_text(spark):
    rows = [("itau", dt.date(2024, 3, 5), "R2", "TRASPASO", Decimal("10000"), None)]
    df = spark.createDataFrame(
        rows,
        "bank_code string, transaction_date date, reference_number string, description string, "
        "debit_amount decimal(18,6), credit_amount decimal(18,6)",
    )
    got = df.select(movement_hash().alias("h")).first()["h"]
    want = hashlib.md5("itau|2024-03-05|R2|TRASPASO|10000.000000|".encode("utf-8")).hexdigest()
    assert got == want


def test_hash_treats_null_and_empty_text_alike_but_not_null_and_zero(spark):
    schema = (
        "bank_code string, transaction_date date, reference_number string, description string, "
        "debit_amount decimal(18,6), credit_amount decimal(18,6)"
    )
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame(
        [("bbva", d, None, "X", None, None), ("bbva", d, "", "X", None, None), ("bbva", d, "", "X", Decimal(0), None)], schema
    )
    h = [r["h"] for r in df.select(movement_hash().alias("h")).collect()]
    assert h[0] == h[1] and h[1] != h[2]


@pytest.mark.parametrize(
    "description,sets",
    [
        ("LETRA INVERSION", {"K1", "K2", "K3", "K4", "K5", "K6"}),
        ("RESCATE LETRA", {"K1", "K2", "K3", "K4", "K5", "K6"}),
        ("DEB. VARIOS PLAZO", {"K1", "K2", "K4", "K5", "K6"}),
        ("deb. varios", set()),
        ("VTO LETRA TESORERIA", {"K2", "K3", "K4", "K5", "K6"}),
        ("BOLETO", {"K2", "K3"}),
        ("Inversión", set()),
        ("CRED. CAMBIOS", {"K3"}),
        (None, set()),
    ],
)
def test_keyword_sets(spark, description, sets):
    df = spark.createDataFrame([(description,)], "description string")
    row = df.select(*[matches(k).alias(k) for k in ("K1", "K2", "K3", "K4", "K5", "K6")]).first()
    assert {k for k in row.asDict() if row[k]} == sets
