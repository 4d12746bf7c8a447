"""Proves running balances: each balance has to follow from the one before and the amounts in between."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import parse_plain_number

MONEY, TOTAL = "decimal(18,6)", "decimal(28,6)"


def prove_balances(lines: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """One row per workbook with a balance: its totals, and the rows whose balance doesn't follow from the lines before.

    A balance minus all credits so far plus all debits so far stays the same as
    long as no line is missing or misread; a row where it moves by ``tolerance`` or
    more is a gap. One running sum and one look at the previous balance do. They run
    per workbook, which a sheet's row limit of about a million keeps small.
    """
    amount = lambda c: F.coalesce(F.abs(parse_plain_number(c)), F.lit(0)).cast(TOTAL)
    so_far = Window.partitionBy("file_name").orderBy("row_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    read = lines.select("file_name", "row_number", amount("debito").alias("debit"), amount("credito").alias("credit"), parse_plain_number("saldo").alias("balance"))
    read = read.withColumns({"debits": F.sum("debit").over(so_far).cast(TOTAL), "credits": F.sum("credit").over(so_far).cast(TOTAL)})
    read = read.withColumn("start", F.col("balance") + F.col("debits") - F.col("credits"))
    moved = F.abs(F.col("start") - F.last("start", ignorenulls=True).over(before)) >= F.lit(tolerance)
    at = F.when(F.col("balance").isNotNull(), F.struct("row_number", "balance", "debits", "credits"))
    found = read.withColumn("gap", moved).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min(at).alias("first"), F.max(at).alias("last"), F.sort_array(F.collect_list(F.when(F.col("gap"), F.col("row_number")))).alias("gap_rows")
    )
    total = lambda c: (F.col("last")[c] - F.col("first")[c]).cast(TOTAL)
    return found.where("first is not null").select(
        "file_name",
        "lines",
        F.col("first.balance").cast(MONEY).alias("opening_balance"),
        F.col("last.balance").cast(MONEY).alias("closing_balance"),
        total("debits").alias("total_debits"),
        total("credits").alias("total_credits"),
        (total("balance") + total("debits") - total("credits")).cast(TOTAL).alias("difference"),
        "gap_rows",
    )
