"""Gold star schema: fact table, dimensions and period cash-flow rollups.

Rollups are plain ``groupBy`` aggregations: Spark aggregates partially in
every map task, so the shuffle carries one row per (period, bank) per task
whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions import MONEY, MONEY_SUM, date_key, semester, year_month, year_text

FACT_COLUMNS = [
    "transaction_id",
    "bank_code",
    "transaction_date_key",
    "transaction_date",
    "value_date",
    "description",
    "reference_number",
    "debit_amount",
    "credit_amount",
    "movement_type",
    "income_amount",
    "expense_amount",
    "is_internal_transfer",
    "currency",
    "source_file",
    "source_stream",
    "ingested_at",
    "row_hash",
]

# The bank dimension: code and display name of each bank.
BANK_NAMES = [("bbva", "Banco BBVA"), ("itau", "Banco Itaú"), ("scotia", "Scotiabank")]


def income_amount(row: str = "") -> Column:
    """Income of a ledger row; ``row`` is the prefix of its columns, as ``old.``."""
    amount = F.when(F.col(f"{row}movement_type") == "income", F.coalesce(f"{row}credit_amount", F.lit(0)))
    return amount.otherwise(F.lit(0)).cast(MONEY)


def expense_amount(row: str = "") -> Column:
    """Expense of a ledger row; ``row`` is the prefix of its columns, as ``old.``."""
    amount = F.when(F.col(f"{row}movement_type") == "expense", F.coalesce(f"{row}debit_amount", F.lit(0)))
    return amount.otherwise(F.lit(0)).cast(MONEY)


def fact_transactions(ledger: DataFrame) -> DataFrame:
    """One fact row per ledger row with income and expense measures.

    Transfers carry 0 in both measures, so they never inflate income or
    expense; net balance is left to the rollups.
    """
    return ledger.select(
        F.col("row_hash").alias("transaction_id"),
        "bank_code",
        date_key("transaction_date").alias("transaction_date_key"),
        "transaction_date",
        "value_date",
        "description",
        "reference_number",
        "debit_amount",
        "credit_amount",
        "movement_type",
        income_amount().alias("income_amount"),
        expense_amount().alias("expense_amount"),
        (F.col("movement_type") == "internal_transfer").alias("is_internal_transfer"),
        "currency",
        "source_file",
        "source_stream",
        "ingested_at",
        "row_hash",
    )


def dim_bank(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BANK_NAMES, "bank_code string, bank_name string")


def dim_bank_from_reference(spark: SparkSession, reference: DataFrame) -> DataFrame:
    """The bank dimension with each bank's latest name in ``reference`` (bank_code, bank_name, updated_at).

    Codes match without outer spaces and in any case; blank names don't count.
    Of names delivered at the same time the greatest wins. A bank that the list
    doesn't name keeps its standard name.
    """
    named = (
        reference.withColumn("bank_code", F.lower(F.trim("bank_code")))
        .where(F.col("bank_code").isin([code for code, _ in BANK_NAMES]) & (F.trim("bank_name") != ""))
        .groupBy("bank_code")
        .agg(F.max(F.struct("updated_at", "bank_name"))["bank_name"].alias("listed"))
    )
    return dim_bank(spark).join(named, "bank_code", "left").select("bank_code", F.coalesce("listed", "bank_name").alias("bank_name"))


def dim_date(ledger: DataFrame) -> DataFrame:
    """Every day from the first to the last transaction date, inclusive.

    The calendar is bounded by the date range, not by the row count, so the
    single row of bounds is expanded in one task.
    """
    bounds = ledger.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        year_month(d).alias("year_month"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month_of_semester"),
        semester(d).alias("semester"),
        F.concat(year_text(d), F.lit("-S"), semester(d).cast("string")).alias("year_semester"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def _measures(suffix: str) -> list:
    return [
        F.sum("income_amount").alias(f"income_{suffix}"),
        F.sum("expense_amount").alias(f"expense_{suffix}"),
        F.count(F.lit(1)).cast("long").alias("movements_count"),
        F.count_if(F.col("movement_type") == "internal_transfer").cast("long").alias("internal_transfer_count"),
    ]


def monthly_cashflow(fact: DataFrame) -> DataFrame:
    """Income, expense and counts per month and bank."""
    return (
        fact.groupBy(year_month("transaction_date").alias("year_month"), "bank_code")
        .agg(*_measures("month"))
    )


def monthly_cashflow_total(monthly: DataFrame) -> DataFrame:
    """The monthly rollup summed over banks (``bank_scope = 'all_banks'``)."""
    return monthly.groupBy("year_month").agg(
        F.lit("all_banks").alias("bank_scope"),
        F.sum("income_month").cast(MONEY_SUM).alias("income_month"),
        F.sum("expense_month").cast(MONEY_SUM).alias("expense_month"),
        F.sum("movements_count").cast("long").alias("movements_count"),
        F.sum("internal_transfer_count").cast("long").alias("internal_transfer_count"),
    )


def quarterly_cashflow(fact: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return (
        fact.groupBy(year_text(d).alias("year"), F.quarter(d).cast("long").alias("quarter"), "bank_code")
        .agg(*_measures("quarter"))
        .select(
            "year",
            "quarter",
            F.concat("year", F.lit("-Q"), F.col("quarter").cast("string")).alias("year_quarter"),
            "bank_code",
            "income_quarter",
            "expense_quarter",
            "movements_count",
            "internal_transfer_count",
        )
    )


def semester_cashflow(fact: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return (
        fact.groupBy(year_text(d).alias("year"), semester(d).alias("semester"), "bank_code")
        .agg(*_measures("semester"))
        .select(
            "year",
            "semester",
            F.concat("year", F.lit("-S"), F.col("semester").cast("string")).alias("year_semester"),
            "bank_code",
            "income_semester",
            "expense_semester",
            "movements_count",
            "internal_transfer_count",
        )
    )


def yearly_cashflow(fact: DataFrame) -> DataFrame:
    return fact.groupBy(year_text("transaction_date").alias("year"), "bank_code").agg(*_measures("year"))
