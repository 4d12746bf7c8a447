"""Identity of a movement: the hash of the fields a bank prints for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def movement_hash(
    bank: str = "bank_code",
    date: str = "transaction_date",
    reference: str = "reference_number",
    description: str = "description",
    debit: str = "debit_amount",
    credit: str = "credit_amount",
) -> Column:
    """Lower-case hex MD5 of ``bank|date|reference|description|debit|credit``.

    The date is written ``yyyy-MM-dd`` and the decimal(18,6) amounts with
    exactly six decimals; a NULL field is the empty string. Account, value
    date, balance and lineage are left out on purpose, so the same movement
    loaded twice (or re-exported with another balance) has one identity.
    """
    fields = [
        F.col(bank),
        F.date_format(F.col(date), "yyyy-MM-dd"),
        F.col(reference),
        F.col(description),
        F.col(debit).cast("string"),
        F.col(credit).cast("string"),
    ]
    return F.md5(F.concat_ws("|", *[F.coalesce(f, F.lit("")) for f in fields]))


def packed_hash(df: DataFrame) -> DataFrame:
    """``df`` with ``row_hash`` as 16 bytes instead of 32 digits, for shuffles."""
    return df.withColumn("row_hash", F.unhex("row_hash"))


def unpacked_hash(df: DataFrame) -> DataFrame:
    """Undoes :func:`packed_hash`."""
    return df.withColumn("row_hash", F.lower(F.hex("row_hash")))
