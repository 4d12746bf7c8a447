"""A small hand-made ledger whose every outcome is worked out by hand.

All rows below are invented for the test: three banks, a transfer seen at two
other banks, a repeated load, an impossible date, balance and blank lines,
an investment with two possible redemptions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.operators import marts, quality, reports
from caudal.plans.ledger import Layers, silver_ledger
from caudal.sources.bronze import BBVA, ITAU, SCOTIA, Bronze, bronze_schema

LOAD = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 11, 2, tzinfo=dt.timezone.utc)

# fecha, concepto, referencia, debito, credito (itau, plain numbers)
ITAU_ROWS = [
    ("01/03/2024", "SALDO ANTERIOR", None, None, None),
    ("2024-03-01", "SUELDO", "R1", None, "50000"),
    ("05/03/2024", "TRASPASO", "R2", "10000", None),
    ("10/03/2024", "LETRA INVERSION", "R3", "20000", None),
    ("06/09/2024", "RESCATE LETRA", "R4", None, "20400"),
    ("06/10/2024", "CAMBIOS", "R5", None, "22500"),
    ("15/03/2024", "RETENCION", "R6", "300", None),
    ("20/03/2024", "DEVOLUCION", "R7", None, "300"),
    ("31/02/2024", "COMPRA", "R8", "99", None),
    ("31/03/2024", "SALDO FINAL", None, None, None),
]
# fecha, descripcion, comprobante, debito, credito, load time (scotia, decimal comma)
SCOTIA_ROWS = [
    ("12/03/2024", "TRANSFERENCIA", "C1", None, "10000,00", LOAD),
    ("13/03/2024", "DEPOSITO", "C2", None, "10000,00", LOAD),
    ("14/03/2024", "SUPERMERCADO", "C3", "-1250,50", None, LOAD),
    ("14/03/2024", "SUPERMERCADO", "C3", "-1250,50", None, LATER),
    ("15/03/2024", "AJUSTE", "C4", "40,00", "15,00", LOAD),
]
# fecha, concepto, referencia, debito, credito (bbva, thousands commas)
BBVA_ROWS = [
    ("05/03/2024", "TRANSFERENCIA", "B1", None, "10,000.00"),
    ("01/07/2024", "ALQUILER", "B2", "1,500.25", None),
    (None, None, None, None, None),
    ("02/07/2024", "AVISO", "B3", None, None),
]


@pytest.fixture(scope="module")
def bronze(spark) -> Bronze:
    itau = spark.createDataFrame(
        [(f, c, r, d, k, None, "itau_1", "itau_debito", LOAD) for f, c, r, d, k in ITAU_ROWS], bronze_schema(ITAU)
    )
    scotia = spark.createDataFrame(
        [("001", f, f, c, r, d, k, "scotia_1", "scotia_debito", t) for f, c, r, d, k, t in SCOTIA_ROWS], bronze_schema(SCOTIA)
    )
    bbva = spark.createDataFrame(
        [(f, c, r, d, k, None, "bbva_1", "bbva_debito", LOAD) for f, c, r, d, k in BBVA_ROWS], bronze_schema(BBVA)
    )
    return Bronze(itau=itau, scotia=scotia, bbva=bbva)


@pytest.fixture(scope="module")
def layers(bronze) -> Layers:
    return Layers(silver=silver_ledger(bronze).persist())


def test_silver_labels(layers):
    got = {(r.bank_code, r.reference_number): r.movement_type for r in layers.silver.collect()}
    assert len(got) == 14
    assert got[("itau", "R2")] == "internal_transfer"
    assert got[("scotia", "C1")] == "internal_transfer"
    assert got[("bbva", "B1")] == "internal_transfer"
    assert got[("scotia", "C2")] == "income"
    assert got[("itau", "R7")] == "income"
    assert got[("scotia", "C4")] == "expense"
    assert got[("bbva", "B3")] == "expense"


def test_latest_load_wins(layers):
    rows = layers.silver.filter(F.col("reference_number") == "C3").collect()
    assert len(rows) == 1 and rows[0].ingested_at == LATER.replace(tzinfo=None)
    assert rows[0].debit_amount == Decimal("1250.5")


def test_monthly_cashflow(layers):
    got = {(r.year_month, r.bank_code): (r.income_month, r.expense_month, r.movements_count, r.internal_transfer_count)
           for r in layers.monthly.collect()}
    assert got == {
        ("2024-03", "bbva"): (Decimal("0"), Decimal("0"), 1, 1),
        ("2024-03", "itau"): (Decimal("50300"), Decimal("20300"), 5, 1),
        ("2024-03", "scotia"): (Decimal("10000"), Decimal("1290.5"), 4, 1),
        ("2024-07", "bbva"): (Decimal("0"), Decimal("1500.25"), 2, 0),
        ("2024-09", "itau"): (Decimal("20400"), Decimal("0"), 1, 0),
        ("2024-10", "itau"): (Decimal("22500"), Decimal("0"), 1, 0),
    }


def test_calendar(layers):
    days = layers.dim_date.agg(F.count("*").alias("n"), F.min("date_value").alias("lo"), F.max("date_value").alias("hi")).first()
    assert (days.n, days.lo, days.hi) == (220, dt.date(2024, 3, 1), dt.date(2024, 10, 6))


def test_monthly_imbalance(layers):
    itau = {r.ym: (r.net_flow, r.flag, r.internal_transfer_amt) for r in reports.monthly_imbalance(layers.silver).collect()}
    assert itau["2024-03"] == (Decimal("-30000.00"), "CREDIT", Decimal("10000"))
    scotia = {r.ym: (r.net_flow, r.flag) for r in reports.monthly_imbalance(layers.silver, bank="scotia").collect()}
    assert scotia["2024-03"] == (Decimal("-8709.50"), "BALANCED")


def test_trailing_summary(layers):
    r = reports.trailing_summary(layers.monthly_total).first()
    assert (r.months_included, r.total_income, r.total_expense, r.net_amount, r.total_movements, r.total_transfers, r.status) == (
        4, Decimal("103200"), Decimal("23090.75"), Decimal("80109.25"), 14, 3, "Surplus")


def test_income_summary(layers):
    r = reports.income_summary(layers.fact, "2024-03").first()
    assert (r.income_rows, r.total_income, r.banks, r.descriptions) == (3, Decimal("60300"), 2, 3)
    empty = reports.income_summary(layers.fact, "1999-01").first()
    assert (empty.income_rows, empty.total_income, empty.banks, empty.descriptions) == (0, Decimal("0"), 0, 0)


def test_bronze_totals_and_audit(bronze, layers):
    bt = {(r.bank_code, r.year_month): r for r in quality.bronze_totals(bronze).collect()}
    s = bt[("scotia", "2024-03")]
    assert (s.rows, s.debit_total, s.credit_total, s.unparsed) == (5, Decimal("-2461"), Decimal("20015"), 0)
    audit = {(r.bank_code, r.year_month): r for r in quality.audit_flow(bronze, layers.silver, layers.fact, layers.monthly).collect()}
    a = audit[("scotia", "2024-03")]
    assert (a.bronze_rows, a.silver_rows, a.fact_rows, a.gold_rows) == (5, 4, 4, 4)
    assert (a.silver_status, a.silver_lost, a.silver_lost_pct, a.fact_status, a.warning) == ("LOSE", 1, Decimal("20.00"), "OK", True)


def test_reconcile_ok(layers):
    statuses = {r.status for r in quality.reconcile_layers(layers.silver, layers.monthly).collect()}
    assert statuses == {"OK"}


def test_empty_bronze_gives_empty_calendar_and_balanced_summary(spark, bronze):
    empty = Bronze(itau=bronze.itau.limit(0), scotia=bronze.scotia.limit(0), bbva=bronze.bbva.limit(0))
    lay = Layers(silver=silver_ledger(empty))
    assert lay.dim_date.count() == 0 and lay.monthly.count() == 0
    r = reports.trailing_summary(lay.monthly_total).first()
    assert (r.months_included, r.start_month, r.total_income, r.status) == (0, None, Decimal("0"), "Balanced")
    assert marts.dim_bank(spark).count() == 3
