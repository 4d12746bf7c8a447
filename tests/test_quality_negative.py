"""The data tests and reconciliations report deliberately corrupted tables.

The corruptions below are made up for the test and applied to the tables
built from the smallest sample.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.operators import marts, quality
from caudal.plans.ledger import silver_ledger
from caudal.sources.bronze import Bronze


@pytest.fixture(scope="module")
def built(spark, sf001):
    silver = silver_ledger(Bronze.read(spark, sf001)).persist()
    fact = marts.fact_transactions(silver).persist()
    monthly = marts.monthly_cashflow(fact).persist()
    return quality.BuiltTables(
        stg_movimientos=silver,
        dim_bank=marts.dim_bank(spark),
        dim_date=marts.dim_date(silver).persist(),
        fact_transactions=fact,
        agg_monthly_cashflow=monthly,
        agg_monthly_cashflow_total=marts.monthly_cashflow_total(monthly),
    )


def _replace(t: quality.BuiltTables, **tables) -> quality.BuiltTables:
    d = dict(t.__dict__)
    d.update(tables)
    return quality.BuiltTables(**d)


def _failures(t):
    return {(r.model, r.column_name, r.check): r.failures for r in quality.run_quality_suite(t).collect()}


def test_clean_tables_pass_every_check(built):
    f = _failures(built)
    assert len(f) == 19 and set(f.values()) == {0}


def test_null_id_and_repeated_row_and_bad_type(built):
    fact = built.fact_transactions
    one = fact.orderBy("transaction_id").limit(1)
    corrupted = (
        fact.join(one.select("transaction_id"), "transaction_id", "left_anti")
        .unionByName(one.withColumn("transaction_id", F.lit(None).cast("string")))
        .unionByName(fact.orderBy(F.col("transaction_id").desc()).limit(1))
        .unionByName(one.withColumn("transaction_id", F.lit("made-up-id")).withColumn("movement_type", F.lit("refund")))
    )
    t = _replace(built, fact_transactions=corrupted)
    f = _failures(t)
    assert f[("fact_transactions", "transaction_id", "not_null")] == 1
    assert f[("fact_transactions", "transaction_id", "unique")] == 2
    assert f[("fact_transactions", "movement_type", "accepted_values")] == 1
    bad = quality.check_accepted_values(t).collect()
    assert [(r.value, r.rows) for r in bad] == [("refund", 1)]


def test_missing_bank_in_dimension(built, spark):
    dim = built.dim_bank.filter(F.col("bank_code") != "bbva")
    t = _replace(built, dim_bank=dim)
    orphans = {(r.column_name, r.value): r.rows for r in quality.check_relationships(t).collect()}
    bbva_rows = built.fact_transactions.filter(F.col("bank_code") == "bbva").count()
    assert orphans == {("bank_code", "bbva"): bbva_rows}


def test_shifted_and_missing_rollup_rows(built):
    monthly = built.agg_monthly_cashflow
    target = monthly.orderBy("year_month", "bank_code").first()
    key = (F.col("year_month") == target.year_month) & (F.col("bank_code") == target.bank_code)

    def status(m):
        rows = quality.reconcile_layers(built.stg_movimientos, m).filter(
            (F.col("year_month") == target.year_month) & (F.col("bank_code") == target.bank_code)
        ).collect()
        return rows[0].status

    def bump(amount: str):
        shifted = F.when(key, F.col("expense_month") + F.lit(Decimal(amount))).otherwise(F.col("expense_month"))
        return monthly.withColumn("expense_month", shifted)

    assert status(monthly) == "OK"
    assert status(bump("0.01")) == "SHIFT"
    assert status(bump("0.009")) == "OK"
    assert status(monthly.filter(~key)) == "NO_AGGREGATE"
