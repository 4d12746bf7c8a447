"""Cash-flow reports: scoped slices, monthly imbalance, trailing year, income.

Month arguments are sliced with a half-open date range so the predicate
reaches the Parquet scan; "latest N months" are a global top-N over an
already aggregated, per-month table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import in_month, year_month

DEFAULT_MONTH = "2023-06"


def filter_scope(
    ledger: DataFrame, bank: str | None = None, month: str | None = None, movement_type: str | None = None
) -> DataFrame:
    """Ledger rows of one bank, calendar month and movement type; each optional."""
    out = ledger
    if bank is not None:
        out = out.filter(F.col("bank_code") == bank)
    if month is not None:
        out = out.filter(in_month("transaction_date", month))
    if movement_type is not None:
        out = out.filter(F.col("movement_type") == movement_type)
    return out


def _flag(net, threshold: float, above: str, below: str, neither: str):
    limit = Decimal(str(threshold))
    return (
        F.when(net > F.lit(limit), F.lit(above))
        .when(net < F.lit(-limit), F.lit(below))
        .otherwise(F.lit(neither))
    )


def _imbalance_per_month(rows: DataFrame) -> DataFrame:
    debit = F.coalesce("debit_amount", F.lit(0))
    credit = F.coalesce("credit_amount", F.lit(0))
    mt = F.col("movement_type")
    return rows.groupBy("bank_code", year_month("transaction_date").alias("ym")).agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.sum(debit).alias("total_debit_all"),
        F.sum(credit).alias("total_credit_all"),
        F.coalesce(F.sum(F.when(mt == "expense", debit)), F.lit(0)).alias("total_expense"),
        F.coalesce(F.sum(F.when(mt == "income", credit)), F.lit(0)).alias("total_income"),
        F.coalesce(F.sum(F.when(mt == "internal_transfer", debit + credit)), F.lit(0)).cast("decimal(28,6)").alias("internal_transfer_amt"),
    )


def _imbalance_columns(per_month: DataFrame, threshold: float) -> DataFrame:
    net = F.round(F.col("total_expense") - F.col("total_income"), 2).cast("decimal(28,2)")
    return per_month.select(
        "ym",
        "bank_code",
        "transactions",
        "total_debit_all",
        "total_credit_all",
        "total_expense",
        "total_income",
        net.alias("net_flow"),
        "internal_transfer_amt",
        _flag(net, threshold, "DEBIT", "CREDIT", "BALANCED").alias("flag"),
    )


def imbalance_of_every_month(ledger: DataFrame, threshold: float = 10000) -> DataFrame:
    """:func:`monthly_imbalance` for every bank and all its months."""
    return _imbalance_columns(_imbalance_per_month(ledger), threshold)


def monthly_imbalance_all_banks(ledger: DataFrame, months: int = 12, threshold: float = 10000) -> DataFrame:
    """:func:`monthly_imbalance` for every bank at once.

    The latest ``months`` months are ranked per bank over the per-month
    aggregates, which hold one row per bank and month, so the window's
    groups are bounded by the calendar, not by the ledger size.
    """
    w = Window.partitionBy("bank_code").orderBy(F.col("ym").desc())
    latest = _imbalance_per_month(ledger).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= months).drop("_r")
    return _imbalance_columns(latest, threshold).orderBy("bank_code", F.col("ym").desc())


def monthly_imbalance(ledger: DataFrame, bank: str = "itau", months: int = 12, threshold: float = 10000) -> DataFrame:
    """Expense against income for the bank's latest ``months`` months with data.

    ``net_flow`` is expense minus income, rounded to cents; ``DEBIT`` marks
    months spending more than ``threshold`` over income, ``CREDIT`` the reverse.
    """
    debit = F.coalesce("debit_amount", F.lit(0))
    credit = F.coalesce("credit_amount", F.lit(0))
    mt = F.col("movement_type")
    per_month = (
        ledger.filter(F.col("bank_code") == bank)
        .groupBy(year_month("transaction_date").alias("ym"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("transactions"),
            F.sum(debit).alias("total_debit_all"),
            F.sum(credit).alias("total_credit_all"),
            F.coalesce(F.sum(F.when(mt == "expense", debit)), F.lit(0)).alias("total_expense"),
            F.coalesce(F.sum(F.when(mt == "income", credit)), F.lit(0)).alias("total_income"),
            F.coalesce(F.sum(F.when(mt == "internal_transfer", debit + credit)), F.lit(0)).cast("decimal(28,6)").alias("internal_transfer_amt"),
        )
        .orderBy(F.col("ym").desc())
        .limit(months)
    )
    net = F.round(F.col("total_expense") - F.col("total_income"), 2).cast("decimal(28,2)")
    return per_month.select(
        "ym",
        F.lit(bank).alias("bank_code"),
        "transactions",
        "total_debit_all",
        "total_credit_all",
        "total_expense",
        "total_income",
        net.alias("net_flow"),
        "internal_transfer_amt",
        _flag(net, threshold, "DEBIT", "CREDIT", "BALANCED").alias("flag"),
    ).orderBy(F.col("ym").desc())


def focus_month(imbalance: DataFrame, month: str = "2024-06") -> DataFrame:
    """The imbalance row of one month, if the report kept that month."""
    return imbalance.filter(F.col("ym") == month)


def _latest_months(total: DataFrame, months: int) -> DataFrame:
    return total.orderBy(F.col("year_month").desc()).limit(months)


def trailing_detail(total: DataFrame, months: int = 12, threshold: float = 1000) -> DataFrame:
    """The latest ``months`` months of the all-bank rollup, each with a verdict."""
    net = (F.col("income_month") - F.col("expense_month")).cast("decimal(28,6)")
    return _latest_months(total, months).select(
        "year_month",
        "income_month",
        "expense_month",
        net.alias("net_amount"),
        "movements_count",
        "internal_transfer_count",
        _flag(net, threshold, "Surplus", "Deficit", "Balanced").alias("status"),
    ).orderBy(F.col("year_month").desc())


def trailing_summary(total: DataFrame, months: int = 12, threshold: float = 1000) -> DataFrame:
    """One row summing the latest ``months`` months, with a verdict."""
    zero = F.lit(0).cast("decimal(28,6)")
    agg = _latest_months(total, months).agg(
        F.count(F.lit(1)).cast("long").alias("months_included"),
        F.min("year_month").alias("start_month"),
        F.max("year_month").alias("end_month"),
        F.coalesce(F.sum("income_month"), zero).cast("decimal(28,6)").alias("total_income"),
        F.coalesce(F.sum("expense_month"), zero).cast("decimal(28,6)").alias("total_expense"),
        F.coalesce(F.sum("movements_count"), F.lit(0)).cast("long").alias("total_movements"),
        F.coalesce(F.sum("internal_transfer_count"), F.lit(0)).cast("long").alias("total_transfers"),
    )
    net = (F.col("total_income") - F.col("total_expense")).cast("decimal(28,6)")
    return agg.select(
        "months_included",
        "start_month",
        "end_month",
        "total_income",
        "total_expense",
        net.alias("net_amount"),
        "total_movements",
        "total_transfers",
        _flag(net, threshold, "Surplus", "Deficit", "Balanced").alias("status"),
    )


def _income_rows(fact: DataFrame, month: str | None) -> DataFrame:
    rows = fact.filter(F.col("movement_type") == "income")
    return rows.filter(in_month("transaction_date", month)) if month else rows


def income_summary(fact: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """One row: income rows, total, and distinct banks and descriptions."""
    return _income_rows(fact, month).agg(
        F.count(F.lit(1)).cast("long").alias("income_rows"),
        F.coalesce(F.sum("income_amount"), F.lit(0).cast("decimal(28,6)")).cast("decimal(28,6)").alias("total_income"),
        F.count_distinct("bank_code").cast("long").alias("banks"),
        F.count_distinct("description").cast("long").alias("descriptions"),
    )


def income_by_bank(fact: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    return (
        _income_rows(fact, month)
        .groupBy("bank_code")
        .agg(F.count(F.lit(1)).cast("long").alias("rows_count"), F.sum("income_amount").alias("total_income"))
        .orderBy(F.col("total_income").desc(), F.col("bank_code").asc())
    )


def top_income_descriptions(fact: DataFrame, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """The ``k`` descriptions with the most income; NULL is a group of its own."""
    return (
        _income_rows(fact, month)
        .groupBy("description")
        .agg(F.count(F.lit(1)).cast("long").alias("rows_count"), F.sum("income_amount").alias("total_income"))
        .orderBy(F.col("total_income").desc(), F.col("description").asc_nulls_last())
        .limit(k)
    )


def approx_income_summary(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-month income profile; distinct descriptions estimated by HyperLogLog++.

    The estimate uses a fixed-size sketch per month, so its cost does not
    grow with the number of distinct descriptions.
    """
    return (
        _income_rows(fact, None)
        .groupBy(year_month("transaction_date").alias("year_month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("income_rows"),
            F.sum("income_amount").alias("total_income"),
            F.size(F.collect_set("bank_code")).cast("long").alias("banks"),
            F.approx_count_distinct("description", rsd).cast("double").alias("descriptions"),
        )
    )
