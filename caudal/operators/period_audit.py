"""One verdict per bank and month from the layer checks, the imbalance report and the investment cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions import MONEY_SUM
from caudal.operators.cycles import DEFAULT_BANK, term_cycles
from caudal.operators.reports import imbalance_of_every_month


def _cycle_legs(ledger: DataFrame, bank: str) -> DataFrame:
    """Cycles opened and closed per month, with the income and expense they moved; each movement counts once."""
    cycles = term_cycles(ledger, bank).where("credit_hash is not null")
    opened = cycles.select(F.col("month_debit").alias("year_month"), F.col("debit_hash").alias("row_hash"), F.col("debit_amt").alias("amount"), F.lit("expense").alias("booked_as"))
    closed = cycles.select(F.col("month_credit").alias("year_month"), F.col("credit_hash").alias("row_hash"), F.col("credit_amt").alias("amount"), F.lit("income").alias("booked_as"))
    legs = opened.union(closed).distinct().join(ledger.where(F.col("bank_code") == bank).select("row_hash", "movement_type"), "row_hash")
    booked = F.when(F.col("movement_type") == F.col("booked_as"), F.col("amount"))
    return legs.groupBy(F.lit(bank).alias("bank_code"), "year_month").agg(
        F.count_if(F.col("booked_as") == "expense").alias("cycles_opened"),
        F.count_if(F.col("booked_as") == "income").alias("cycles_closed"),
        F.sum(F.when(F.col("booked_as") == "expense", -booked).otherwise(booked)).alias("cycle_flow"),
    )


def post_period_audit(ledger: DataFrame, flow: DataFrame, reconciled: DataFrame, bank: str = DEFAULT_BANK, threshold: float = 10000) -> DataFrame:
    """Whether each lopsided month is a data fault, an investment cycle or worth investigating.

    ``flow`` and ``reconciled`` are the results of ``audit_flow`` and
    ``reconcile_layers``; ``bank`` is the one that holds the investments. Decisions:
    SHIFT (the layers disagree), BALANCED, LEGITIMATE (cycles opened or closed in
    the direction of the imbalance) and INVESTIGATE.
    """
    keys = ["bank_code", "year_month"]
    months = imbalance_of_every_month(ledger, threshold).select("bank_code", F.col("ym").alias("year_month"), "net_flow", "flag")
    rows = (
        reconciled.select(*keys, "status")
        .join(flow.select(*keys, F.col("silver_lost").alias("rows_lost")), keys, "left")
        .join(months, keys, "left")
        .join(_cycle_legs(ledger, bank), keys, "left")
        .fillna(0, ["cycles_opened", "cycles_closed"])
    )
    explained = ((F.col("flag") == "DEBIT") & (F.col("cycles_opened") > 0)) | ((F.col("flag") == "CREDIT") & (F.col("cycles_closed") > 0))
    decision = (
        F.when(F.col("status") != "OK", "SHIFT").when(F.col("flag") == "BALANCED", "BALANCED").when(explained, "LEGITIMATE").otherwise("INVESTIGATE")
    )
    without = (F.col("net_flow") + F.coalesce("cycle_flow", F.lit(0))).cast(MONEY_SUM)
    return rows.select(*keys, "status", "rows_lost", "net_flow", "flag", "cycles_opened", "cycles_closed", without.alias("net_without_cycles"), decision.alias("decision"))
