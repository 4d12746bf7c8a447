"""Full loads, withdrawn loads, audits after a load, revisions, and the verdict on each month."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.operators import marts
from caudal.operators import quality as qa
from caudal.operators.income_profiles import income_periods, monthly_income_profiles
from caudal.operators.normalize import HASHED_COLUMNS, row_hashes
from caudal.operators.revisions import cashflow_revisions
from caudal.plans import full_load, jobs
from caudal.plans.layers import live_release
from caudal.plans.ledger import Layers, silver_ledger
from caudal.plans.load_audits import AuditedLayers
from caudal.plans.upsert import silver_schema
from caudal.sources.bronze import Bronze, read_table
from caudal.sources.store import TableStore

JULY = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def loaded():
    return F.col("_sdc_batched_at")


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return Bronze.read(spark, sf001)


def test_revisions_equal_the_cashflow_of_earlier_loads(bronze):
    found = cashflow_revisions(row_hashes(bronze)).cache()
    figures = ["income_month", "expense_month", "movements_count", "internal_transfer_count"]
    for year in (2020, 2023, 2030):
        known = F.lit(dt.datetime(year, 3, 5, 12, tzinfo=dt.timezone.utc))
        state = found.where(F.col("known_from") <= known).groupBy("year_month", "bank_code").agg(F.max_by(F.struct(*figures), "revision").alias("r"))
        assert same(state.select("year_month", "bank_code", "r.*"), Layers(silver=silver_ledger(bronze.filter(loaded() <= known))).monthly)
    last = {}
    for r in found.orderBy("year_month", "bank_code", "revision").collect():
        number, *before = last.get((r.year_month, r.bank_code), (0, None))
        assert r.revision == number + 1 and [r[c] for c in figures] != before
        last[r.year_month, r.bank_code] = (r.revision, *(r[c] for c in figures))


def test_withdrawal_is_published_and_explained(spark, sf001):
    changes = jobs.withdraw_load(spark, sf001)
    live = TableStore.for_source(spark, sf001).live("gold", "fact_transactions").read("gold", "fact_transactions")
    old = jobs._fact(spark, sf001)
    assert changes.where("change = 'removed'").count() == old.count() - live.count() > 0
    total = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    for kind in ("income", "expense"):
        assert total(changes, f"{kind}_change") == total(live, f"{kind}_amount") - total(old, f"{kind}_amount")


def full_audit(bronze):
    layers = Layers(silver=silver_ledger(bronze))
    flow = qa.audit_flow(bronze, layers.silver, layers.fact, layers.monthly)
    status = qa.reconcile_layers(layers.silver, layers.monthly).select("bank_code", "year_month", "status")
    return flow.join(status, ["bank_code", "year_month"], "left").select("bank_code", "year_month", "bronze_rows", "silver_rows", "fact_rows", "gold_rows", "warning", "status")


def test_audit_rereads_only_touched_months(spark, scratch, bronze, monkeypatch):
    before, load = bronze.filter(loaded() < F.lit(JULY)), bronze.filter(loaded() >= F.lit(JULY))
    layers = AuditedLayers(TableStore(spark, f"{scratch}/load_audits"))
    assert same(layers.load(before).drop("rechecked"), full_audit(before))
    # the first attempt breaks off once the ledger is merged
    with monkeypatch.context() as broken:
        broken.setattr(AuditedLayers, "_write_facts", lambda self, parts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            layers.load(load)
    audit = layers.load(load)
    assert same(audit.drop("rechecked"), full_audit(bronze))
    old, new = silver_ledger(before), silver_ledger(bronze)
    month = F.date_format("transaction_date", "yyyy-MM")
    relabelled = old.join(new.select("row_hash", F.col("movement_type").alias("now")), "row_hash").where("movement_type <> now")
    touched = qa.bronze_row_counts(load).select("bank_code", "year_month").union(relabelled.select("bank_code", month)).distinct()
    assert same(audit.where("rechecked").select("bank_code", "year_month"), touched)
    assert not audit.where("not rechecked").isEmpty()


def test_audited_facts_are_written_where_they_are_read(spark, scratch):
    day = dt.date(2023, 12, 30)
    made = [("itau", day + dt.timedelta(days=i % 4), f"made up {i}", Decimal(i + 1), f"{i:032x}") for i in range(40)]
    rows = spark.createDataFrame(made, "bank_code string, transaction_date date, description string, debit_amount decimal(18,6), row_hash string")
    rows = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(silver_schema(spark)[c].dataType).alias(c) for c in HASHED_COLUMNS))
    layers = AuditedLayers(TableStore(spark, f"{scratch}/audited_facts"))
    shuffles = spark.sparkContext._jsc.sc().newShuffleId
    parts = layers.ledger.upsert(rows)
    before = shuffles()
    layers._write_facts(parts)
    assert shuffles() == before + 1  # none but the one asked for here
    facts = layers.store.read("gold", "fact_transactions", marts.FACT_COLUMNS)
    assert same(facts, marts.fact_transactions(layers.ledger.read()).select(*marts.FACT_COLUMNS)) and facts.count() == 40


def test_full_load_ignores_order_and_invalid_files(spark, scratch, sf001):
    files, cells, banks = (read_table(spark, sf001, t) for t in ("statement_files", "itau_cells", "bank_reference"))
    store = TableStore(spark, f"{scratch}/full_load")
    first = full_load.run_full_load(spark, files, cells, banks, store)
    assert first.count() > 0 and live_release(store) is not None
    # a made-up file without the columns that a statement needs
    bad = spark.createDataFrame([("landing/scotia/debito/bad.csv", dt.datetime(2024, 1, 1), 3, bytearray(b"a,b\n1,2\n"))], files.schema)
    again = full_load.run_full_load(spark, files.union(bad).orderBy(F.col("path").desc()), cells, banks, store)
    assert same(first, again)
    assert store.live("bronze", "scotia_debito.parquet").read("quarantine", "scotia_debito_files").where("path like '%/bad.csv'").count() == 1


def test_income_periods_equal_sums_over_the_ledger(spark, sf001):
    fact = jobs._fact(spark, sf001)
    rows = defaultdict(list)
    for r in fact.where("movement_type = 'income'").collect():
        d = r.transaction_date
        for period in (f"{d:%Y-%m}", f"{d.year}-Q{(d.month + 2) // 3}", f"{d.year}-S{1 + (d.month > 6)}", f"{d.year}", "all"):
            rows[period].append(r)
    found = {r.period: r for r in income_periods(monthly_income_profiles(fact)).collect()}
    assert found.keys() == rows.keys()
    for period, members in rows.items():
        income = defaultdict(int)
        for r in members:
            income[r.description] += r.income_amount
        top = sorted(income, key=lambda d: (-income[d], d is None, (d or "").encode()))[:10]
        r = found[period]
        assert (r.income_rows, r.total_income, r.banks) == (len(members), sum(income.values()), len({m.bank_code for m in members}))
        assert (r.descriptions, r.top_descriptions) == (len(income.keys() - {None}), top)
