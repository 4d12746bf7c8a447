"""Income profiles that add up: months make quarters, half-years, years and the whole history.

A month's profile holds the income of each description at each bank. Fixed-size
sketches can't tell which descriptions come first when many earn about the same,
so the profile keeps every description; it shrinks with repetition, not by leaving
anything out, and all figures made from it are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import MONEY_SUM, semester, year_month


def monthly_income_profiles(fact: DataFrame) -> DataFrame:
    return (
        fact.where("movement_type = 'income'")
        .groupBy(year_month("transaction_date").alias("year_month"), "bank_code", "description")
        .agg(F.count("*").alias("income_rows"), F.sum("income_amount").cast(MONEY_SUM).alias("total_income"))
    )


def income_periods(profiles: DataFrame, top: int = 10) -> DataFrame:
    """One row per month, quarter, half-year, year and ``all``, made from monthly profiles.

    ``top_descriptions`` lists the ``top`` descriptions with the most income, largest
    first; NULL is a description of its own there, but doesn't count in ``descriptions``.
    """
    day = F.to_date(F.concat("year_month", F.lit("-01")))
    year = F.substring("year_month", 1, 4)
    periods = F.array("year_month", F.concat(year, F.lit("-Q"), F.quarter(day)), F.concat(year, F.lit("-S"), semester(day)), year, F.lit("all"))
    rows = profiles.withColumn("period", F.explode(periods))
    sums = rows.groupBy("period").agg(
        F.sum("income_rows").cast("long").alias("income_rows"),
        F.sum("total_income").cast(MONEY_SUM).alias("total_income"),
        F.size(F.collect_set("bank_code")).cast("long").alias("banks"),
    )
    totals = rows.groupBy("period", "description").agg(F.sum("total_income").alias("total"))
    counts = totals.groupBy("period").agg(F.count("description").cast("double").alias("descriptions"))
    rank = F.row_number().over(Window.partitionBy("period").orderBy(F.col("total").desc(), F.col("description").asc_nulls_last()))
    first = totals.withColumn("rank", rank).where(F.col("rank") <= top).groupBy("period").agg(F.array_sort(F.collect_list(F.struct("rank", "description"))).alias("first"))
    return (
        sums.join(counts, "period")
        .join(first, "period")
        .select("period", "income_rows", "total_income", "banks", "descriptions", F.col("first.description").alias("top_descriptions"))
    )
