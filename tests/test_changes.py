"""Ledger differences, surviving copies, decimal commas, bank names and cycle notes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caudal.functions import parse_amount
from caudal.operators import changes, marts
from caudal.operators.normalize import SILVER_COLUMNS
from caudal.plans import jobs
from caudal.plans.ledger import Layers, silver_ledger
from caudal.sources.bronze import Bronze


def test_changes_turn_the_old_ledger_into_the_new_one(spark, sf001):
    new = jobs._ledger(spark, sf001)
    kind = F.pmod(F.crc32("row_hash"), F.lit(4))
    old = new.where(kind > 0).withColumn("movement_type", F.when(kind == 1, "other").otherwise(F.col("movement_type")))
    old = old.withColumn("value_date", F.when(kind == 2, dt.date(1999, 1, 1)).otherwise(F.col("value_date")))
    found = changes.ledger_changes(old, new)
    expected = {(r.row_hash, ("added", "relabelled", "updated")[r.kind]) for r in new.select("row_hash", kind.alias("kind")).where("kind < 3").collect()}
    assert {(r.row_hash, r.change) for r in found.collect()} == expected
    merged = old.join(found, "row_hash", "left_anti").select(*SILVER_COLUMNS).union(found.select(*SILVER_COLUMNS))
    assert merged.exceptAll(new).count() == new.exceptAll(merged).count() == 0


def test_copies_that_differ_in_spelling(spark):
    # made-up movements: three spellings of one, and one that differs by an accent
    texts = ["Pago\u00a0 Luz", " PAGO luz\t", "pago luz", "págo luz"]
    rows = [(str(i), "bbva", dt.date(2024, 1, 2), t, None if i else "", None, Decimal(5), Decimal(5), Decimal(0)) for i, t in enumerate(texts)]
    fact = spark.createDataFrame(
        rows,
        "row_hash string, bank_code string, transaction_date date, description string, reference_number string, debit_amount decimal(18,6), "
        "credit_amount decimal(18,6), income_amount decimal(18,6), expense_amount decimal(18,6)",
    )
    assert [tuple(r) for r in changes.surviving_duplicates(fact).collect()] == [("0", "bbva", dt.date(2024, 1, 2), "pago luz", 3, Decimal(10), Decimal(0))]


def test_decimal_comma(spark):
    texts = {"1.234,56": "1234.56", "1,234.56": "1.23456", "-12,5": "-12.5", "1234.5": "1234.5", "x": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_amount("t", decimal_comma=True).alias("v"))
    assert {r.t: r.v for r in df.collect()} == {t: v and Decimal(v) for t, v in texts.items()}


def test_bank_names_come_from_the_latest_usable_entry(spark):
    old, late = dt.datetime(2020, 1, 1), dt.datetime(2024, 1, 1)
    rows = [("itau", "Old", old), (" ITAU ", "A", late), ("itau", "b", late), ("itau", "  ", dt.datetime(2025, 1, 1)), ("other", "X", late), ("bbva", None, late)]
    reference = spark.createDataFrame(rows, "bank_code string, bank_name string, updated_at timestamp")
    got = {r.bank_code: r.bank_name for r in marts.dim_bank_from_reference(spark, reference).collect()}
    assert got == {"itau": "b", "bbva": "Banco BBVA", "scotia": "Scotiabank"}


def test_notes_join_to_the_monthly_text(spark, sf01):
    notes = {}
    for r in jobs.cycle_notes_page(spark, sf01).orderBy("month", "rank").collect():
        notes.setdefault(r.month, []).append(r.note)
    impact = {r.month: r.notes for r in jobs.cycle_monthly_impact(spark, sf01).where("cycles_opened > 0").collect()}
    assert impact and {m: " | ".join(n) for m, n in notes.items()} == impact


def test_decimal_comma_reaches_the_monthly_cashflow(spark, sf001):
    read = Bronze.read(spark, sf001)
    # made-up amounts with dots between thousands, in place of the tables' own
    scotia = read.scotia.limit(50).withColumn("debito", F.lit("-1.234,56")).withColumn("credito", F.lit(None).cast("string"))
    bronze = Bronze(itau=read.itau, scotia=scotia, bbva=read.bbva)
    plain, comma = (Layers(silver=silver_ledger(bronze, banks)).monthly for banks in ((), ("scotia",)))
    rows = changes.cashflow_difference(plain, comma, "comma").where("bank_code = 'scotia' and transfers_default + transfers_comma = 0").collect()
    assert rows
    for r in rows:
        assert r.expense_default % Decimal("1.23456") == 0
        assert r.expense_comma == r.expense_default / Decimal("1.23456") * Decimal("1234.56")


def test_decimal_comma_keeps_every_month(spark, sf001):
    assert jobs.decimal_comma_impact(spark, sf001).count() == jobs.build_monthly_cashflow(spark, sf001).count()
