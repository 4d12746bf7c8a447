"""Named jobs: each reads the source tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, source_dir)``. Jobs that build a
layer also write it to the :class:`~caudal.sources.store.TableStore` of that
source and return the table as read back. Parameters that reports need (bank,
month, limits) are the defaults of the operator functions they call, and can
be changed by calling those operators directly.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions import parse_amount, parse_date
from caudal.operators import balances, changes
from caudal.operators import cycles as cy
from caudal.operators import income_profiles, marts
from caudal.operators import normalize as nz
from caudal.operators import quality as qa
from caudal.operators import reports as rp
from caudal.operators import revisions, settlement
from caudal.operators import transfers as tr
from caudal.operators.period_audit import post_period_audit as audit_periods
from caudal.plans import full_load, withdrawals
from caudal.plans import layers as ly
from caudal.plans.ledger import Layers, layers_from_bronze, silver_ledger
from caudal.sources import landing, sinks
from caudal.sources import statements as st
from caudal.sources import workbooks as wb
from caudal.sources.bronze import BBVA, ITAU, SCOTIA, BankSpec, Bronze, bronze_schema, read_bronze, read_table
from caudal.sources.store import TABLES, TableStore

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- bronze filters

def drop_balance_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """itau records without their opening and closing balance lines."""
    return nz.drop_balance_rows(read_bronze(spark, source_dir, ITAU))


def drop_blank_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """bbva records without the rows blank file lines produce."""
    return nz.drop_blank_rows(read_bronze(spark, source_dir, BBVA))


# ---------------------------------------------------------------- parsing reports

def _text_occurrences(columns: list) -> DataFrame:
    values = columns[0]
    for c in columns[1:]:
        values = values.unionByName(c)
    return values.filter(F.col("raw_text").isNotNull()).groupBy("raw_text").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences")
    )


def _report_rejects(report: DataFrame, what: str) -> None:
    blank = F.trim(F.col("raw_text")) == ""
    rejected = report.filter(F.col("parsed").isNull() & ~blank).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("n")
    ).first()["n"]
    log.info("%s: %d non-blank values did not parse", what, rejected)


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct bronze date text, its strict parse and its frequency."""
    b = Bronze.read(spark, source_dir)
    cols = [
        b.itau.select(F.col("fecha").alias("raw_text")),
        b.scotia.select(F.col("fecha").alias("raw_text")),
        b.scotia.select(F.col("fecha_valor").alias("raw_text")),
        b.bbva.select(F.col("fecha").alias("raw_text")),
    ]
    report = _text_occurrences(cols).select("raw_text", parse_date("raw_text").alias("parsed"), "occurrences")
    _report_rejects(report, "dates")
    return report


def normalize_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct scotia/bbva amount text, its parse and its frequency."""
    b = Bronze.read(spark, source_dir)
    cols = [
        b.scotia.select(F.col("debito").alias("raw_text")),
        b.scotia.select(F.col("credito").alias("raw_text")),
        b.bbva.select(F.col("debito").alias("raw_text")),
        b.bbva.select(F.col("credito").alias("raw_text")),
        b.bbva.select(F.col("saldo").alias("raw_text")),
    ]
    report = _text_occurrences(cols).select("raw_text", parse_amount("raw_text").alias("parsed"), "occurrences")
    _report_rejects(report, "amounts")
    return report


# ---------------------------------------------------------------- silver steps

def standardize_itau(spark: SparkSession, source_dir: str) -> DataFrame:
    return nz.standardize_itau(read_bronze(spark, source_dir, ITAU))


def standardize_scotia(spark: SparkSession, source_dir: str) -> DataFrame:
    return nz.standardize_scotia(read_bronze(spark, source_dir, SCOTIA))


def standardize_bbva(spark: SparkSession, source_dir: str) -> DataFrame:
    return nz.standardize_bbva(read_bronze(spark, source_dir, BBVA))


def row_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    return nz.row_hashes(Bronze.read(spark, source_dir))


def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return nz.dedup_latest(nz.row_hashes(Bronze.read(spark, source_dir)))


def _match(spark: SparkSession, source_dir: str, label: Callable[..., DataFrame]) -> DataFrame:
    """A transfer report over the de-duplicated movements."""
    hashed = nz.row_hashes(Bronze.read(spark, source_dir))
    return label(nz.dedup_latest(hashed), loaded=hashed)


def match_transfer_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _match(spark, source_dir, tr.match_transfer_credits)


def match_transfer_debits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _match(spark, source_dir, tr.match_transfer_debits)


def flag_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _match(spark, source_dir, tr.flag_transfers)


def classify_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _match(spark, source_dir, tr.classify_movements).select("row_hash", "movement_type")


def transfer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit list of transfer pairs; the stored ledger holds exactly the
    de-duplicated rows the pairs are drawn from."""
    return tr.transfer_pairs(_ledger(spark, source_dir))


def settle_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each linked debit and credit with the one movement that settles it, or none."""
    return settlement.settle_transfers(_ledger(spark, source_dir))


# ---------------------------------------------------------------- layer builds

def _layers(spark: SparkSession, source_dir: str) -> Layers:
    """Gold tables over the stored ledger."""
    return Layers(silver=_ledger(spark, source_dir))


@contextmanager
def _replacing(spark: SparkSession, source_dir: str) -> Iterator[TableStore]:
    """A new build; once all its tables are written, they replace the published ones of the same names."""
    store = TableStore.for_source(spark, source_dir)
    build = store.new_build()
    yield build
    store.publish(TABLES, build)


def build_silver_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, write and publish the silver ledger ``stg_movimientos`` in full."""
    with _replacing(spark, source_dir) as build:
        return ly.write_silver(spark, Bronze.read(spark, source_dir), build)


def _build_gold(spark: SparkSession, source_dir: str, name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    with _replacing(spark, source_dir) as build:
        build.write(df.select(*columns), "gold", name)
        return build.read("gold", name, columns)


def build_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_gold(spark, source_dir, "fact_transactions", _layers(spark, source_dir).fact, marts.FACT_COLUMNS)


DIM_DATE_COLUMNS = ly.DIM_DATE_COLUMNS
MONTHLY_COLUMNS = ly.MONTHLY_COLUMNS
MONTHLY_TOTAL_COLUMNS = ly.MONTHLY_TOTAL_COLUMNS
QUARTERLY_COLUMNS = ly.QUARTERLY_COLUMNS
SEMESTER_COLUMNS = ly.SEMESTER_COLUMNS
YEARLY_COLUMNS = ly.YEARLY_COLUMNS


def build_dim_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bank dimension, named by the bank reference list."""
    banks = marts.dim_bank_from_reference(spark, read_table(spark, source_dir, "bank_reference"))
    return _build_gold(spark, source_dir, "dim_bank", banks, ["bank_code", "bank_name"])


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_gold(spark, source_dir, "dim_date", _layers(spark, source_dir).dim_date, DIM_DATE_COLUMNS)


def build_monthly_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: monthly cash flow per bank, net of own-account transfers."""
    return _build_gold(spark, source_dir, "agg_monthly_cashflow", layers_from_bronze(spark, source_dir).monthly, MONTHLY_COLUMNS)


def build_monthly_cashflow_total(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _build_gold(spark, source_dir, "agg_monthly_cashflow_total", _layers(spark, source_dir).monthly_total, MONTHLY_TOTAL_COLUMNS)
    return df.orderBy(F.col("year_month").desc())


def build_quarterly_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _build_gold(spark, source_dir, "agg_quarterly_cashflow", _layers(spark, source_dir).quarterly, QUARTERLY_COLUMNS)
    return df.orderBy("year", "quarter", "bank_code")


def build_semester_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _build_gold(spark, source_dir, "agg_semester_cashflow", _layers(spark, source_dir).semester, SEMESTER_COLUMNS)
    return df.orderBy("year", "semester", "bank_code")


def build_yearly_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _build_gold(spark, source_dir, "agg_yearly_cashflow", _layers(spark, source_dir).yearly, YEARLY_COLUMNS)
    return df.orderBy("year", "bank_code")


# ---------------------------------------------------------------- layers and tests

def materialize_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver then gold as stored tables, test them, count them back.

    The tables replace the published ones if no test fails.
    """
    store, label = TableStore.for_source(spark, source_dir), ly.source_fingerprint(spark, source_dir)
    made = ly.release(spark, Bronze.read(spark, source_dir), store)
    if made.published:
        store.publish(label, made.build)
    return ly.table_counts(made.build)


def _stored_layers(spark: SparkSession, source_dir: str) -> tuple[TableStore, qa.BuiltTables]:
    """Stored silver and gold tables of ``source_dir`` (built when stale)."""
    build = ly.ensure_built(spark, source_dir, TableStore.for_source(spark, source_dir))
    return build, ly.built_tables(build)


def _ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_layers(spark, source_dir)[1].stg_movimientos


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_layers(spark, source_dir)[1].fact_transactions


def _monthly_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_layers(spark, source_dir)[1].agg_monthly_cashflow_total


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_not_null(_stored_layers(spark, source_dir)[1])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_stored_layers(spark, source_dir)[1])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_accepted_values(_stored_layers(spark, source_dir)[1])


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_relationships(_stored_layers(spark, source_dir)[1])


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.run_quality_suite(_stored_layers(spark, source_dir)[1])


def rollup_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    store, t = _stored_layers(spark, source_dir)
    return qa.rollup_consistency(
        t.fact_transactions,
        t.agg_monthly_cashflow,
        ly.gold_table(store, "agg_quarterly_cashflow"),
        ly.gold_table(store, "agg_semester_cashflow"),
        ly.gold_table(store, "agg_yearly_cashflow"),
    )


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _stored_layers(spark, source_dir)
    return qa.reconcile_layers(t.stg_movimientos, t.agg_monthly_cashflow)


def audit_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _stored_layers(spark, source_dir)
    return qa.audit_flow(Bronze.read(spark, source_dir), t.stg_movimientos, t.fact_transactions, t.agg_monthly_cashflow)


def post_period_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The layer checks, imbalance and investment cycles of every bank and month, with a verdict."""
    ledger = _ledger(spark, source_dir)
    return audit_periods(ledger, audit_flow(spark, source_dir), reconcile_layers(spark, source_dir))


def bronze_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.bronze_totals(Bronze.read(spark, source_dir))


def silver_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.silver_totals(_ledger(spark, source_dir))


def silver_totals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.silver_totals_by_type(_ledger(spark, source_dir))


def parse_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.parse_reject_counts(Bronze.read(spark, source_dir))


def ledger_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the loads since July 2024 added to the ledger or changed in it."""
    since = F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    old = silver_ledger(Bronze.read(spark, source_dir).filter(F.col("_sdc_batched_at") < since))
    return changes.ledger_changes(old, _ledger(spark, source_dir))


def cashflow_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's cash flow as it was after every load that changed it."""
    return revisions.cashflow_revisions(nz.row_hashes(Bronze.read(spark, source_dir)))


def withdraw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the loads of February 2024 out of all layers; returns the movements that this changed."""
    start, end = (F.lit(dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc)) for month in (2, 3))
    load = (F.col("_sdc_batched_at") >= start) & (F.col("_sdc_batched_at") < end)
    return withdrawals.withdraw_load(spark, Bronze.read(spark, source_dir), _ledger(spark, source_dir), load, TableStore.for_source(spark, source_dir))


def surviving_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.surviving_duplicates(_fact(spark, source_dir))


def decimal_comma_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cash flow as it is, and with scotia amounts read as decimal-comma figures."""
    comma = Layers(silver=silver_ledger(Bronze.read(spark, source_dir), decimal_comma=("scotia",)))
    return changes.cashflow_difference(_stored_layers(spark, source_dir)[1].agg_monthly_cashflow, comma.monthly, "comma")


# ---------------------------------------------------------------- reports

def filter_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """scotia expenses of June 2023."""
    return rp.filter_scope(_ledger(spark, source_dir), bank="scotia", month="2023-06", movement_type="expense")


def monthly_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.monthly_imbalance(_ledger(spark, source_dir))


def monthly_imbalance_all_banks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imbalance report of every bank's latest twelve months at once."""
    return rp.monthly_imbalance_all_banks(_ledger(spark, source_dir))


def focus_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.focus_month(rp.monthly_imbalance(_ledger(spark, source_dir)), "2024-06")


def trailing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.trailing_summary(_monthly_total(spark, source_dir))


def trailing_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.trailing_detail(_monthly_total(spark, source_dir))


def income_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.income_summary(_fact(spark, source_dir), "2023-06")


def income_by_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.income_by_bank(_fact(spark, source_dir), "2023-06")


def top_income_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.top_income_descriptions(_fact(spark, source_dir), "2023-06", 10)


def approx_income_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.approx_income_summary(_fact(spark, source_dir))


def approx_income_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income profiles of all months, quarters, half-years and years, from profiles stored once per ledger build."""
    built = _stored_layers(spark, source_dir)[0]
    store = TableStore.for_source(spark, source_dir)
    label = f"income_profiles-{built.root.rsplit('/', 1)[-1]}"
    profiles = store.published(label)
    if profiles is None:
        profiles = store.new_build()
        profiles.write(income_profiles.monthly_income_profiles(_fact(spark, source_dir)), "gold", "monthly_income_profiles")
        store.publish(label, profiles)
    return income_profiles.income_periods(profiles.read("gold", "monthly_income_profiles"))


# ---------------------------------------------------------------- investment cycles

def exact_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.exact_cycles(_ledger(spark, source_dir))


def exact_cycles_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.exact_cycles_all(_ledger(spark, source_dir))


def term_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.term_cycles(_ledger(spark, source_dir)).orderBy(*cy.oldest_pair_order())


def fee_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.fee_cycles(_ledger(spark, source_dir))


def open_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.open_cycles(_ledger(spark, source_dir))


def investment_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.investment_descriptions(_ledger(spark, source_dir))


def description_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.description_profile(_ledger(spark, source_dir))


def investment_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.investment_activity(_ledger(spark, source_dir))


def cycle_monthly_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.cycle_monthly_impact(cy.term_cycles(_ledger(spark, source_dir))).orderBy("month")


def cycle_notes_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.cycle_notes(cy.term_cycles(_ledger(spark, source_dir)))


def cycle_monthly_totals_once(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.cycle_monthly_totals_once(cy.term_cycles(_ledger(spark, source_dir))).orderBy("month")


def cycle_match_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.cycle_match_summary(_ledger(spark, source_dir))


def investment_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.investment_overview(_ledger(spark, source_dir))


def keyword_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return cy.keyword_matches(_ledger(spark, source_dir))


# ---------------------------------------------------------------- sources and sinks

def _listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "statement_files")


def _ingest_csv(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    with _replacing(spark, source_dir) as build:
        rows, rejected = st.statement_rows(_listing(spark, source_dir), spec)
        build.write(st.rejected_files_report(rejected), "quarantine", f"{spec.table}_files")
        return _write_bronze(build, spec, rows)


def _write_bronze(build: TableStore, spec: BankSpec, rows: DataFrame) -> DataFrame:
    build.write(rows, "bronze", build.bronze_table(spec.table))
    return build.read("bronze", build.bronze_table(spec.table), list(bronze_schema(spec).fieldNames()))


def ingest_scotia_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load scotia statement CSVs of the landing listing as bronze rows."""
    return _ingest_csv(spark, source_dir, SCOTIA)


def ingest_bbva_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bbva statement CSVs (five preamble lines) as bronze rows."""
    return _ingest_csv(spark, source_dir, BBVA)


def render_workbook_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return wb.render_workbook_cells(read_table(spark, source_dir, "itau_cells"))


def ingest_itau_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the statement sheet of every workbook into bronze itau rows."""
    with _replacing(spark, source_dir) as build:
        return _write_bronze(build, ITAU, wb.workbook_rows(read_table(spark, source_dir, "itau_cells")))


def run_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """All listed files and workbooks through every layer; returns the monthly cash flow with its checks."""
    files, cells, banks = (read_table(spark, source_dir, t) for t in ("statement_files", "itau_cells", "bank_reference"))
    return full_load.run_full_load(spark, files, cells, banks, TableStore.for_source(spark, source_dir)).select(*MONTHLY_COLUMNS, "status")


def prove_workbook_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each workbook's running balance follows from its amounts, and where it doesn't."""
    return balances.prove_balances(wb.workbook_lines(read_table(spark, source_dir, "itau_cells")))


def select_changed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.select_changed_files(_listing(spark, source_dir), read_table(spark, source_dir, "file_manifest"))


def export_raw_jsonl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records of every bank as JSON Lines under the store's export folder."""
    store = TableStore.for_source(spark, source_dir).new_build()
    return sinks.export_raw_jsonl(Bronze.read(spark, source_dir), store.path("exports", "raw_jsonl"))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter each bank's extracted records and write its bronze table, published as ``bronze``."""
    store = TableStore.for_source(spark, source_dir)
    build = store.new_build()
    counts = sinks.load_bronze(Bronze.read(spark, source_dir), build)
    store.publish("bronze", build)
    store.publish(TABLES, build)
    return counts


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows that never reach the ledger, with the reason; written to
    the quarantine layer."""
    with _replacing(spark, source_dir) as build:
        build.write(nz.quarantine_rows(Bronze.read(spark, source_dir)), "quarantine", "rejected_rows")
        return build.read(
            "quarantine", "rejected_rows", ["bank_code", "reason", "_sdc_filename", "_sdc_batched_at", "fecha", "description"]
        )


def file_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per statement file, how many rows reached the ledger and why the rest did not."""
    bronze = Bronze.read(spark, source_dir)
    return qa.file_load_summary(bronze, nz.quarantine_rows(bronze))
