"""Transfers between the holder's own banks, and the income/expense labels.

A credit is a transfer when another bank shows a debit of the same amount
(rounded half up to cents) on the same day or up to ``window_days`` earlier;
a debit is a transfer when such a credit follows it.

The match only depends on (bank, date, rounded amount), so it is computed on
the distinct keys of each side rather than on rows. An amount has at most one
key per bank, day and side, however hot it is: labels look at the keys of the
days around each, and pairs come from a band join on 8-day bins. Full rows don't
move for that: they pick their flags up by the hashes of matched movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TRANSFER_WINDOW_DAYS = 7
CENTS = DecimalType(18, 2)
KEY_COLUMNS = ["bank_code", "transaction_date", "is_credit", "amount"]


def _amount_or_zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def cents(c: str) -> Column:
    """Amount rounded half up to 2 decimals."""
    return F.round(F.col(c), 2).cast(CENTS)


def _day_bin(d: Column, width: int) -> Column:
    return F.floor(F.unix_date(d) / F.lit(width)).cast("long")


def debit_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (bank, date, rounded amount) of rows with a debit."""
    return (
        ledger.filter(_amount_or_zero("debit_amount") > 0)
        .select(
            F.col("bank_code").alias("debit_bank"),
            F.col("transaction_date").alias("debit_date"),
            cents("debit_amount").alias("amount"),
        )
        .distinct()
    )


def credit_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (bank, date, rounded amount) of rows with a credit."""
    return (
        ledger.filter(_amount_or_zero("credit_amount") > 0)
        .select(
            F.col("bank_code").alias("credit_bank"),
            F.col("transaction_date").alias("credit_date"),
            cents("credit_amount").alias("amount"),
        )
        .distinct()
    )


def transfer_key_pairs(
    ledger: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS, amounts: DataFrame | None = None, credits_of: DataFrame | None = None
) -> DataFrame:
    """Every (debit key, credit key) pair the transfer rule links.

    Debits are those of ``ledger``, credits those of ``credits_of`` (by default, the same rows).

    Debit keys sit in one bin of ``window_days + 1`` days; a credit key looks
    into the (at most two) bins its window touches, so each pair is found once.
    ``amounts`` (a column ``amount``) optionally restricts the keys to those
    rounded amounts, for incremental relabelling.
    """
    width = window_days + 1
    dk, ck = debit_keys(ledger), credit_keys(ledger if credits_of is None else credits_of)
    if amounts is not None:
        dk = dk.join(amounts, "amount", "left_semi")
        ck = ck.join(amounts, "amount", "left_semi")
    d = dk.withColumn("bin", _day_bin(F.col("debit_date"), width))
    c = ck.withColumn(
        "bin",
        F.explode(
            F.array_distinct(
                F.array(
                    _day_bin(F.date_sub(F.col("credit_date"), window_days), width),
                    _day_bin(F.col("credit_date"), width),
                )
            )
        ),
    )
    return (
        c.join(d, ["amount", "bin"], "inner")
        .filter(
            (F.col("debit_bank") != F.col("credit_bank"))
            & (F.col("debit_date") >= F.date_sub(F.col("credit_date"), window_days))
            & (F.col("debit_date") <= F.col("credit_date"))
        )
        .select("debit_bank", "debit_date", "credit_bank", "credit_date", "amount")
    )


def _sides(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row with its credit and its debit, rounded, as rows of their own (``is_credit``, ``amount``)."""
    def side(name: str) -> Column:
        entry = F.struct(F.lit(name == "credit_amount").alias("is_credit"), cents(name).alias("amount"))
        return F.when(_amount_or_zero(name) > 0, entry)

    return rows.select(*columns, F.inline(F.array_compact(F.array(side("credit_amount"), side("debit_amount")))))


def matched_keys(rows: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS, amounts: DataFrame | None = None) -> DataFrame:
    """Distinct (bank, date, side, rounded amount) of ``rows`` that have a counterpart at another bank.

    The keys of one amount are few, a side and bank per day at most, so each
    looks at those of the days around it. ``amounts`` restricts the keys to those amounts.
    """
    keys = _sides(rows.filter(F.col("transaction_date").isNotNull()), *KEY_COLUMNS[:2]).distinct()
    if amounts is not None:
        keys = keys.join(amounts, "amount", "left_semi")
    by_day = Window.partitionBy("amount").orderBy(F.unix_date("transaction_date"))
    debits = F.collect_set(F.when(~F.col("is_credit"), F.col("bank_code"))).over(by_day.rangeBetween(-window_days, 0))
    credits = F.collect_set(F.when(F.col("is_credit"), F.col("bank_code"))).over(by_day.rangeBetween(0, window_days))
    banks = keys.withColumn("_debits", debits).withColumn("_credits", credits)
    others = F.array_remove(F.when(F.col("is_credit"), F.col("_debits")).otherwise(F.col("_credits")), F.col("bank_code"))
    return banks.filter(F.size(others) > 0).select(*KEY_COLUMNS)


def matched_sides(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Hash, bank, date, side and amount of the credits and debits of ``rows`` that are among ``keys``."""
    return _sides(rows, "row_hash", *KEY_COLUMNS[:2]).join(keys, KEY_COLUMNS, "left_semi")


def attach_transfer_flags(
    ledger: DataFrame,
    window_days: int = TRANSFER_WINDOW_DAYS,
    key_source: DataFrame | None = None,
    amounts: DataFrame | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """``ledger`` plus boolean ``credit_matched`` and ``debit_matched``.

    Matches are looked up among the keys of ``key_source`` (by default the
    ledger itself), optionally restricted to ``amounts``. Only the hashes of
    matched movements are joined to the ledger, once each, so no row is
    multiplied. ``loaded`` are the rows the ledger was de-duplicated from; with
    them, finding the matches needn't repeat the de-duplication.
    """
    rows = ledger if loaded is None else loaded
    keys = matched_keys(rows if key_source is None else key_source, window_days, amounts)
    matched = matched_sides(rows, keys).groupBy("row_hash").agg(
        F.max("is_credit").alias("credit_matched"), F.max(~F.col("is_credit")).alias("debit_matched")
    )
    flags = ("credit_matched", "debit_matched")
    return ledger.join(matched, "row_hash", "left").select(
        *(ledger[c] for c in ledger.columns), *(F.coalesce(c, F.lit(False)).alias(c) for c in flags)
    )


def income_or_expense() -> Column:
    """Label of a row that is no transfer: income when there is a credit and no
    debit; anything else (no amount at all, or both amounts) is an expense."""
    income = (_amount_or_zero("credit_amount") > 0) & (_amount_or_zero("debit_amount") == 0)
    return F.when(income, F.lit("income")).otherwise(F.lit("expense"))


def movement_type() -> Column:
    """Label of a row carrying ``credit_matched`` and ``debit_matched``, transfers first."""
    return F.when(
        ((_amount_or_zero("credit_amount") > 0) & F.col("credit_matched"))
        | ((_amount_or_zero("debit_amount") > 0) & F.col("debit_matched")),
        F.lit("internal_transfer"),
    ).otherwise(income_or_expense())


def classify_movements(
    ledger: DataFrame,
    window_days: int = TRANSFER_WINDOW_DAYS,
    key_source: DataFrame | None = None,
    amounts: DataFrame | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """``ledger`` plus ``movement_type`` (income, expense, internal_transfer).

    The other arguments are those of :func:`attach_transfer_flags`.
    """
    flagged = attach_transfer_flags(ledger, window_days, key_source, amounts, loaded)
    return flagged.withColumn("movement_type", movement_type()).drop("credit_matched", "debit_matched")


def flag_transfers(ledger: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS, loaded: DataFrame | None = None) -> DataFrame:
    """row_hash with both match flags, one row per ledger row."""
    return attach_transfer_flags(ledger, window_days, loaded=loaded).select("row_hash", "credit_matched", "debit_matched")


def match_transfer_credits(ledger: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS, loaded: DataFrame | None = None) -> DataFrame:
    """Distinct row_hash of credits mirrored by an earlier debit elsewhere."""
    return flag_transfers(ledger, window_days, loaded).filter("credit_matched").select("row_hash").distinct()


def match_transfer_debits(ledger: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS, loaded: DataFrame | None = None) -> DataFrame:
    """Distinct row_hash of debits mirrored by a later credit elsewhere."""
    return flag_transfers(ledger, window_days, loaded).filter("debit_matched").select("row_hash").distinct()


def transfer_pairs(ledger: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS, credits_of: DataFrame | None = None) -> DataFrame:
    """Every (debit row, credit row) pair the transfer rule links.

    Debits are those of ``ledger``, credits those of ``credits_of`` (by default,
    the same rows). Key pairs come from the bounded key-level band join; rows are
    then attached on their exact (bank, date, rounded amount).
    """
    credits_of = ledger if credits_of is None else credits_of
    pairs = transfer_key_pairs(ledger, window_days, credits_of=credits_of)
    debits = ledger.filter(_amount_or_zero("debit_amount") > 0).select(
        F.col("row_hash").alias("debit_hash"),
        F.col("bank_code").alias("debit_bank"),
        F.col("transaction_date").alias("debit_date"),
        cents("debit_amount").alias("amount"),
    )
    credits = credits_of.filter(_amount_or_zero("credit_amount") > 0).select(
        F.col("row_hash").alias("credit_hash"),
        F.col("bank_code").alias("credit_bank"),
        F.col("transaction_date").alias("credit_date"),
        cents("credit_amount").alias("amount"),
    )
    return (
        pairs.join(debits, ["debit_bank", "debit_date", "amount"])
        .join(credits, ["credit_bank", "credit_date", "amount"])
        .select(
            "debit_hash",
            "credit_hash",
            "debit_bank",
            "credit_bank",
            "amount",
            "debit_date",
            "credit_date",
            F.datediff("credit_date", "debit_date").alias("lag_days"),
        )
    )


def movement_amounts(rows: DataFrame) -> DataFrame:
    """Distinct rounded amounts (column ``amount``) of the credits and debits of ``rows``."""
    return _sides(rows).select("amount").distinct()
