"""How the monthly cash flow changed as statements arrived.

A movement counts from the first load that brought it. It counts as income or
expense until a load brings its counterpart at another bank, and as a transfer
from then on. Both instants follow from the first load of each movement and of
each transfer key, so all revisions come from one pass over the movements,
however many loads there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import MONEY_SUM, year_month
from caudal.operators.transfers import cents, movement_type, transfer_key_pairs
from caudal.sources.checkpoints import stored

MEASURES = ["income_month", "expense_month", "movements_count", "internal_transfer_count"]


def _key(side: str) -> dict[str, Column]:
    """Transfer key of a movement's debit or credit; its amount is NULL where it has none."""
    money = f"{side}_amount"
    return {f"{side}_bank": F.col("bank_code"), f"{side}_date": F.col("transaction_date"), "amount": F.when(F.col(money) > 0, cents(money))}


def _first_known(movements: DataFrame, side: str) -> DataFrame:
    keyed = movements.withColumns(_key(side)).where("amount is not null")
    return keyed.groupBy(*_key(side)).agg(F.min("known_from").alias(f"{side}_known"))


def _with_transfer_instant(movements: DataFrame) -> DataFrame:
    """Adds ``transfer_from``, the first load after which a movement is a transfer (NULL: it never is)."""
    pairs = transfer_key_pairs(movements)
    for side in ("debit", "credit"):
        pairs = pairs.join(_first_known(movements, side), [*_key(side)])
    for side, other in (("debit", "credit"), ("credit", "debit")):
        mirrored = pairs.groupBy(*_key(side)).agg(F.min(f"{other}_known").alias(f"{side}_mirrored"))
        movements = movements.withColumns(_key(side)).join(mirrored, [*_key(side)], "left").drop(*_key(side))
    mirrored = F.least("debit_mirrored", "credit_mirrored")
    return movements.withColumn("transfer_from", F.when(mirrored.isNotNull(), F.greatest("known_from", mirrored)))


def cashflow_revisions(rows: DataFrame) -> DataFrame:
    """Every state of each month's cash flow, numbered in time order.

    ``rows`` are the dated, hashed rows of all loads. A load that leaves a month's
    figures as they were gives it no revision; the last one is the present state.
    """
    identity = ("row_hash", "bank_code", "transaction_date", "debit_amount", "credit_amount")
    movements = stored(rows.groupBy(*identity).agg(F.min("ingested_at").alias("known_from")).drop("row_hash"))
    labelled = _with_transfer_instant(movements).withColumns({"credit_matched": F.lit(False), "debit_matched": F.lit(False)})
    income = F.when(movement_type() == "income", F.col("credit_amount")).otherwise(0)
    expense = F.when(movement_type() == "expense", F.coalesce("debit_amount", F.lit(0))).otherwise(0)

    def change(at: str, *amounts: Column) -> Column:
        return F.struct(F.col(at).alias("known_from"), *(a.cast(MONEY_SUM).alias(m) for a, m in zip(amounts, MEASURES)))

    appears = change("known_from", income, expense, F.lit(1), F.lit(0))
    moves = change("transfer_from", -income, -expense, F.lit(0), F.lit(1))
    changes = (
        labelled.select("bank_code", year_month("transaction_date").alias("year_month"), F.explode(F.array(appears, F.when(F.col("transfer_from").isNotNull(), moves))).alias("change"))
        .where("change is not null")
        .groupBy("year_month", "bank_code", "change.known_from")
        .agg(*(F.sum(f"change.{m}").alias(m) for m in MEASURES))
        .where(" or ".join(f"{m} <> 0" for m in MEASURES))
    )
    # at most one row per load and month is left to add up
    so_far = Window.partitionBy("year_month", "bank_code").orderBy("known_from")
    kinds = dict(zip(MEASURES, (MONEY_SUM, MONEY_SUM, "long", "long")))
    return changes.select(
        "year_month",
        "bank_code",
        F.row_number().over(so_far).cast("long").alias("revision"),
        "known_from",
        *(F.sum(m).over(so_far).cast(kind).alias(m) for m, kind in kinds.items()),
    )
