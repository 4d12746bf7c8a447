"""Reconciliation between layers and declared data tests.

Each check is one pass of conditional aggregates over its table; results are
small tables (one row per bank and month, or per check) stacked by union.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions import is_blank, parse_amount, parse_date, parse_plain_number, raw_has_text, raw_reading, year_month
from caudal.operators.normalize import drop_balance_rows, drop_blank_rows
from caudal.sources.bronze import Bronze



def _zero() -> Column:
    return F.lit(0).cast("decimal(28,6)")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast("decimal(28,6)")


def _count(cond: Column | None = None) -> Column:
    return (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("long")


def kept_bronze(bronze: Bronze) -> DataFrame:
    """Bronze rows that the load filters keep, tagged with their bank:
    ``bank_code, fecha, debito, credito``."""
    cols = ["fecha", "debito", "credito"]
    return (
        drop_balance_rows(bronze.itau).select(F.lit("itau").alias("bank_code"), *cols)
        .unionByName(bronze.scotia.select(F.lit("scotia").alias("bank_code"), *cols))
        .unionByName(drop_blank_rows(bronze.bbva).select(F.lit("bbva").alias("bank_code"), *cols))
    )


def bronze_totals(bronze: Bronze) -> DataFrame:
    """Raw rows and signed debit/credit totals per bank and month of bronze."""
    rows = kept_bronze(bronze).withColumn("year_month", year_month(parse_date("fecha")))

    def unread(c: str) -> Column:
        return raw_has_text(c) & raw_reading(c).isNull()

    return rows.groupBy("bank_code", "year_month").agg(
        _count().alias("rows"),
        _sum0(raw_reading("debito")).alias("debit_total"),
        _sum0(raw_reading("credito")).alias("credit_total"),
        (_count(unread("debito")) + _count(unread("credito"))).alias("unparsed"),
    )


def silver_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("bank_code", year_month("transaction_date").alias("year_month")).agg(
        _count().alias("rows"), _sum0(F.col("debit_amount")).alias("debit_total"), _sum0(F.col("credit_amount")).alias("credit_total")
    )


def silver_totals_by_type(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("bank_code", year_month("transaction_date").alias("year_month"), "movement_type").agg(
        _count().alias("rows"), _sum0(F.col("debit_amount")).alias("debit_total"), _sum0(F.col("credit_amount")).alias("credit_total")
    )


def reconcile_layers(ledger: DataFrame, monthly: DataFrame, tol: float = 0.01) -> DataFrame:
    """Monthly rollup against the ledger, per bank and month, by type and count."""
    mt = F.col("movement_type")
    silver = ledger.groupBy("bank_code", year_month("transaction_date").alias("year_month")).agg(
        _sum0(F.when(mt == "expense", F.col("debit_amount"))).alias("silver_expense"),
        _sum0(F.when(mt == "income", F.col("credit_amount"))).alias("silver_income"),
        _count().alias("silver_rows"),
    )
    gold = monthly.select(
        "bank_code",
        "year_month",
        F.col("expense_month").alias("gold_expense"),
        F.col("income_month").alias("gold_income"),
        F.col("movements_count").alias("gold_rows"),
        F.lit(True).alias("_gold"),
    )
    j = silver.join(gold, ["bank_code", "year_month"], "full_outer")
    limit = F.lit(Decimal(str(tol)))
    ok = (
        (F.abs(F.coalesce("silver_expense", _zero()) - F.col("gold_expense")) < limit)
        & (F.abs(F.coalesce("silver_income", _zero()) - F.col("gold_income")) < limit)
        & (F.coalesce("silver_rows", F.lit(0)) == F.col("gold_rows"))
    )
    return j.select(
        "bank_code",
        "year_month",
        F.coalesce("silver_expense", _zero()).alias("silver_expense"),
        F.coalesce("silver_income", _zero()).alias("silver_income"),
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        "gold_expense",
        "gold_income",
        "gold_rows",
        F.when(F.col("_gold").isNull(), F.lit("NO_AGGREGATE")).when(ok, F.lit("OK")).otherwise(F.lit("SHIFT")).alias("status"),
    )


def _loss(earlier: str, later: str, prefix: str) -> list[Column]:
    e, l = F.col(earlier), F.col(later)
    lost = (e - l).cast("long")
    pct = F.when(e == 0, F.lit(0)).otherwise(F.round(lost.cast("decimal(20,0)") * 100 / e, 2))
    return [
        F.when(e == l, F.lit("OK")).otherwise(F.lit("LOSE")).alias(f"{prefix}_status"),
        lost.alias(f"{prefix}_lost"),
        pct.cast("decimal(10,2)").alias(f"{prefix}_lost_pct"),
    ]


def audit_flow(bronze: Bronze, ledger: DataFrame, fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """Row counts per bank and month through bronze, silver, fact and rollup."""
    return audit_counted_flow(bronze_row_counts(bronze), ledger, fact, monthly)


def bronze_row_counts(bronze: Bronze) -> DataFrame:
    """Kept bronze rows per bank and month; undated rows have the month NULL."""
    return kept_bronze(bronze).groupBy("bank_code", year_month(parse_date("fecha")).alias("year_month")).agg(_count().alias("bronze_rows"))


def audit_counted_flow(bronze_counts: DataFrame, ledger: DataFrame, fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """:func:`audit_flow` where the bronze rows are counted already.

    Stages are stacked as tagged rows and counted in one aggregation, which
    acts as a full outer join of four per-month counts.
    """
    stages = (
        bronze_counts.select("bank_code", "year_month", F.lit("b").alias("s"), F.col("bronze_rows").alias("n"))
        .unionByName(ledger.select("bank_code", year_month("transaction_date").alias("year_month"), F.lit("s").alias("s"), F.lit(1).cast("long").alias("n")))
        .unionByName(fact.select("bank_code", year_month("transaction_date").alias("year_month"), F.lit("f").alias("s"), F.lit(1).cast("long").alias("n")))
        .unionByName(monthly.select("bank_code", "year_month", F.lit("g").alias("s"), F.col("movements_count").cast("long").alias("n")))
    )
    counts = stages.groupBy("bank_code", "year_month").agg(
        *[F.coalesce(F.sum(F.when(F.col("s") == s, F.col("n"))), F.lit(0)).cast("long").alias(name)
          for s, name in (("b", "bronze_rows"), ("s", "silver_rows"), ("f", "fact_rows"), ("g", "gold_rows"))]
    )
    return counts.select(
        "bank_code", "year_month", "bronze_rows", "silver_rows", "fact_rows", "gold_rows",
        *_loss("bronze_rows", "silver_rows", "silver"),
        *_loss("silver_rows", "fact_rows", "fact"),
    ).withColumn("warning", (F.col("silver_status") == "LOSE") | (F.col("fact_status") == "LOSE"))


# ------------------------------------------------------------------ declared tests

@dataclass
class BuiltTables:
    """The silver and gold tables the declared tests run on."""

    stg_movimientos: DataFrame
    dim_bank: DataFrame
    dim_date: DataFrame
    fact_transactions: DataFrame
    agg_monthly_cashflow: DataFrame
    agg_monthly_cashflow_total: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# (model, column) pairs declared not null.
NOT_NULL = [
    ("stg_movimientos", "bank_code"),
    ("stg_movimientos", "transaction_date"),
    ("stg_movimientos", "row_hash"),
    ("dim_bank", "bank_code"),
    ("dim_date", "date_key"),
    ("fact_transactions", "transaction_id"),
    ("fact_transactions", "bank_code"),
    ("fact_transactions", "transaction_date_key"),
    ("fact_transactions", "movement_type"),
    ("agg_monthly_cashflow", "year_month"),
    ("agg_monthly_cashflow", "bank_code"),
    ("agg_monthly_cashflow_total", "year_month"),
]
# (model, column) pairs declared unique.
UNIQUE = [("dim_bank", "bank_code"), ("dim_date", "date_key"), ("fact_transactions", "transaction_id")]
# (model, column, allowed values).
ACCEPTED = [
    ("stg_movimientos", "bank_code", ("itau", "scotia", "bbva")),
    ("fact_transactions", "movement_type", ("income", "expense", "internal_transfer")),
]
# (child column of fact_transactions, parent model, parent column).
RELATIONSHIPS = [("bank_code", "dim_bank", "bank_code"), ("transaction_date_key", "dim_date", "date_key")]


def check_not_null(t: BuiltTables) -> DataFrame:
    """NULL count of every declared not-null column, zeros included."""
    out = None
    for model in dict.fromkeys(m for m, _ in NOT_NULL):
        cols = [c for m, c in NOT_NULL if m == model]
        agg = t.table(model).agg(*[_count(F.col(c).isNull()).alias(c) for c in cols])
        stacked = agg.select(
            F.explode(F.array(*[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("r")
        ).select("r.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def check_unique(t: BuiltTables) -> DataFrame:
    """Non-NULL values of declared-unique columns that occur more than once."""
    out = None
    for model, col in UNIQUE:
        dup = (
            t.table(model).filter(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(_count().alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def check_accepted_values(t: BuiltTables) -> DataFrame:
    """Non-NULL values outside the allowed list, with their row counts."""
    out = None
    for model, col, allowed in ACCEPTED:
        bad = (
            t.table(model).filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(_count().alias("rows"))
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "rows")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def check_relationships(t: BuiltTables) -> DataFrame:
    """Fact keys with no row in their dimension.

    The bank dimension is a fixed three-row table and is broadcast; the date
    dimension is one row per calendar day and is left to adaptive execution.
    """
    out = None
    for col, parent, pcol in RELATIONSHIPS:
        dim = t.table(parent).select(F.col(pcol).alias("_k")).distinct()
        if parent == "dim_bank":
            dim = F.broadcast(dim)
        orphans = (
            t.fact_transactions.filter(F.col(col).isNotNull())
            .join(dim, F.col(col) == F.col("_k"), "left_anti")
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(_count().alias("rows"))
            .select(F.lit(col).alias("column_name"), "value", "rows")
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def run_quality_suite(t: BuiltTables) -> DataFrame:
    """All nineteen declared tests, one row each with its failing-row count."""
    nn = check_not_null(t).select("model", "column_name", F.lit("not_null").alias("check"), F.col("null_rows").alias("failures"))
    declared = []
    for model, col in UNIQUE:
        declared.append((model, col, "unique"))
    for model, col, _ in ACCEPTED:
        declared.append((model, col, "accepted_values"))
    for col, _, _ in RELATIONSHIPS:
        declared.append(("fact_transactions", col, "relationships"))
    spark = t.fact_transactions.sparkSession
    frame = spark.createDataFrame(declared, "model string, column_name string, check string")
    found = (
        check_unique(t).select("model", "column_name", F.lit("unique").alias("check"), F.col("occurrences").alias("n"))
        .unionByName(check_accepted_values(t).select("model", "column_name", F.lit("accepted_values").alias("check"), F.col("rows").alias("n")))
        .unionByName(check_relationships(t).select(F.lit("fact_transactions").alias("model"), "column_name", F.lit("relationships").alias("check"), F.col("rows").alias("n")))
        .groupBy("model", "column_name", "check")
        .agg(F.sum("n").cast("long").alias("failures"))
    )
    others = frame.join(F.broadcast(found), ["model", "column_name", "check"], "left").select(
        "model", "column_name", "check", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )
    return nn.unionByName(others)


# ------------------------------------------------------------------ parse rejects

# (bank, column, parser) of every parsed bronze column.
PARSED_COLUMNS = [
    ("itau", "fecha", parse_date),
    ("itau", "debito", parse_plain_number),
    ("itau", "credito", parse_plain_number),
    ("itau", "saldo", parse_plain_number),
    ("scotia", "fecha", parse_date),
    ("scotia", "fecha_valor", parse_date),
    ("scotia", "debito", parse_amount),
    ("scotia", "credito", parse_amount),
    ("bbva", "fecha", parse_date),
    ("bbva", "debito", parse_amount),
    ("bbva", "credito", parse_amount),
    ("bbva", "saldo", parse_amount),
]


def parse_reject_counts(bronze: Bronze) -> DataFrame:
    """Non-blank and rejected values per bank and parsed column."""
    tables = {
        "itau": drop_balance_rows(bronze.itau),
        "scotia": bronze.scotia,
        "bbva": drop_blank_rows(bronze.bbva),
    }
    out = None
    for bank, table in tables.items():
        specs = [(c, p) for b, c, p in PARSED_COLUMNS if b == bank]
        agg = table.agg(
            *[_count(~is_blank(c)).alias(f"{c}__n") for c, _ in specs],
            *[_count(~is_blank(c) & p(c).isNull()).alias(f"{c}__r") for c, p in specs],
        )
        stacked = agg.select(
            F.explode(F.array(*[
                F.struct(F.lit(bank).alias("bank_code"), F.lit(c).alias("column_name"),
                         F.col(f"{c}__n").alias("non_blank"), F.col(f"{c}__r").alias("rejected"))
                for c, _ in specs
            ])).alias("r")
        ).select("r.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


# ------------------------------------------------------------------ rollup consistency

def rollup_consistency(fact: DataFrame, monthly: DataFrame, quarterly: DataFrame, semester: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per bank and year, the totals of the fact table and of every rollup."""
    def totals(df: DataFrame, grain: str, year: Column, income: str, expense: str, movements: Column, transfers: Column) -> DataFrame:
        return df.groupBy("bank_code", year.alias("year")).agg(
            F.lit(grain).alias("grain"),
            _sum0(F.col(income)).alias("income"),
            _sum0(F.col(expense)).alias("expense"),
            F.coalesce(F.sum(movements), F.lit(0)).cast("long").alias("movements"),
            F.coalesce(F.sum(transfers), F.lit(0)).cast("long").alias("transfers"),
        )

    mt = F.col("movement_type")
    return (
        totals(fact, "fact", F.date_format("transaction_date", "yyyy"), "income_amount", "expense_amount",
               F.lit(1), F.when(mt == "internal_transfer", 1).otherwise(0))
        .unionByName(totals(monthly, "month", F.substring("year_month", 1, 4), "income_month", "expense_month",
                            F.col("movements_count"), F.col("internal_transfer_count")))
        .unionByName(totals(quarterly, "quarter", F.col("year"), "income_quarter", "expense_quarter",
                            F.col("movements_count"), F.col("internal_transfer_count")))
        .unionByName(totals(semester, "semester", F.col("year"), "income_semester", "expense_semester",
                            F.col("movements_count"), F.col("internal_transfer_count")))
        .unionByName(totals(yearly, "year", F.col("year"), "income_year", "expense_year",
                            F.col("movements_count"), F.col("internal_transfer_count")))
        .select("bank_code", "year", "grain", "income", "expense", "movements", "transfers")
    )


# ------------------------------------------------------------------ per-file load summary

QUARANTINE_REASONS = ("balance_row", "blank_row", "bad_date", "superseded")


def file_load_summary(bronze: Bronze, quarantined: DataFrame) -> DataFrame:
    """Per bank and statement file: bronze rows, rows that reached the ledger,
    and rows held back for each quarantine reason.

    A re-exported statement shows up with most rows ``superseded``; a file
    whose date format changed shows up with ``bad_date`` rows. Bronze rows
    and quarantined rows are stacked as tagged rows and counted in one
    aggregation per file.
    """
    loaded = (
        bronze.itau.select(F.lit("itau").alias("bank_code"), "_sdc_filename")
        .unionByName(bronze.scotia.select(F.lit("scotia").alias("bank_code"), "_sdc_filename"))
        .unionByName(bronze.bbva.select(F.lit("bbva").alias("bank_code"), "_sdc_filename"))
        .withColumn("reason", F.lit("loaded"))
    )
    tagged = loaded.unionByName(quarantined.select("bank_code", "_sdc_filename", "reason"))
    counts = tagged.groupBy("bank_code", "_sdc_filename").agg(
        _count(F.col("reason") == "loaded").alias("bronze_rows"),
        *[_count(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS],
    )
    held = sum((F.col(r) for r in QUARANTINE_REASONS), F.lit(0))
    return counts.select(
        "bank_code", "_sdc_filename", "bronze_rows", (F.col("bronze_rows") - held).cast("long").alias("ledger_rows"),
        *QUARANTINE_REASONS,
    )
