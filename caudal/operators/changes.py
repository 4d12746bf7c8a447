"""Differences between ledgers, and movements that one ledger counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions import MONEY_SUM
from caudal.functions.hashing import packed_hash, unpacked_hash
from caudal.operators.normalize import SILVER_COLUMNS


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Movements of ``new`` that ``old`` lacks or holds differently.

    Adding or replacing them by ``row_hash`` turns ``old`` into ``new``.
    """
    values = F.struct(*(c for c in SILVER_COLUMNS if c != "row_hash"))
    both = packed_hash(new).join(packed_hash(old.select("row_hash", values.alias("old"))), "row_hash", "left")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("old.movement_type") != F.col("movement_type"), "relabelled")
        .otherwise("updated")
    )
    return unpacked_hash(both.where(~values.eqNullSafe(F.col("old")))).select(
        change.alias("change"), F.col("old.movement_type").alias("old_movement_type"), *SILVER_COLUMNS
    )


def surviving_duplicates(fact: DataFrame) -> DataFrame:
    """Movements that the fact table holds more than once under differently spelled descriptions.

    Spelling means case and white space; accents tell movements apart. All
    copies carry the same amounts and label, so one of them is the right count.
    """
    spaced = F.regexp_replace(F.coalesce("description", F.lit("")), r"[ \t\r\n\x{A0}]+", " ")
    return (
        fact.groupBy(
            "bank_code",
            "transaction_date",
            F.coalesce("reference_number", F.lit("")).alias("reference"),
            F.coalesce("debit_amount", F.lit(0)).alias("debit"),
            F.coalesce("credit_amount", F.lit(0)).alias("credit"),
            F.lower(F.trim(spaced)).alias("description"),
        )
        .agg(
            F.min("row_hash").alias("first_hash"),
            F.count("*").alias("copies"),
            (F.sum("income_amount") - F.max("income_amount")).cast(MONEY_SUM).alias("extra_income"),
            (F.sum("expense_amount") - F.max("expense_amount")).cast(MONEY_SUM).alias("extra_expense"),
        )
        .where("copies > 1")
        .select("first_hash", "bank_code", "transaction_date", "description", "copies", "extra_income", "extra_expense")
    )


def cashflow_difference(monthly: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """Income, expense and transfers of two monthly cash flows side by side, as ``*_default`` and ``*_<name>``."""
    keys = ["year_month", "bank_code"]
    measures = {"income": "income_month", "expense": "expense_month", "transfers": "internal_transfer_count"}
    sides = [
        df.select(*keys, *(F.col(c).alias(f"{m}_{side}") for m, c in measures.items()))
        for df, side in ((monthly, "default"), (other, name))
    ]
    return sides[0].join(sides[1], keys, "left").select(*keys, *(f"{m}_{side}" for m in measures for side in ("default", name)))
