"""From bronze rows to one canonical, de-duplicated row per movement.

All steps but de-duplication are narrow (per row, no shuffle). De-duplication
shuffles once on the movement hash; Spark's partial window-group limit keeps
only the best row per hash in each map task before that shuffle, so a hash
repeated in a third of the input still moves at most one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import MONEY, movement_hash, parse_amount, parse_date, parse_plain_number
from caudal.functions.hashing import packed_hash
from caudal.functions.membership import likely_among
from caudal.sources.bronze import Bronze
from caudal.sources.checkpoints import stored

# Endings that mark the opening and closing balance lines of itau statements.
BALANCE_LINE_SUFFIXES = ("SALDO ANTERIOR", "SALDO FINAL")

LEDGER_COLUMNS = [
    "bank_code",
    "account_id_raw",
    "transaction_date",
    "value_date",
    "description",
    "reference_number",
    "debit_amount",
    "credit_amount",
    "balance_amount",
    "currency",
    "source_file",
    "source_stream",
    "ingested_at",
]
HASHED_COLUMNS = [*LEDGER_COLUMNS, "row_hash"]
SILVER_COLUMNS = [*LEDGER_COLUMNS, "movement_type", "row_hash"]

CURRENCY = "UYU"


def is_balance_line(concepto: Column | str = "concepto") -> Column:
    """Case-sensitive, untrimmed test for a balance line; NULL is not one."""
    c = F.col(concepto) if isinstance(concepto, str) else concepto
    cond = F.lit(False)
    for suffix in BALANCE_LINE_SUFFIXES:
        cond = cond | c.endswith(suffix)
    return F.coalesce(cond, F.lit(False))


def drop_balance_rows(df: DataFrame, col: str = "concepto") -> DataFrame:
    """Remove itau opening and closing balance lines; NULL descriptions stay."""
    return df.filter(~is_balance_line(col))


def drop_blank_rows(df: DataFrame, col: str = "fecha") -> DataFrame:
    """Remove the all-NULL rows that blank lines of a CSV file produce."""
    return df.filter(F.col(col).isNotNull())


def _lineage() -> list[Column]:
    return [
        F.lit(CURRENCY).alias("currency"),
        F.col("_sdc_filename").alias("source_file"),
        F.col("_sdc_stream").alias("source_stream"),
        F.col("_sdc_batched_at").alias("ingested_at"),
    ]


def _carried(carry: dict[str, str] | None) -> list[Column]:
    return [F.col(src).alias(dst) for dst, src in (carry or {}).items()]


def standardize_itau(bronze: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """itau rows on the ledger columns; amounts are plain workbook numbers.

    ``carry`` maps extra output names to bronze columns passed through as they are.
    """
    return drop_balance_rows(bronze).select(
        F.lit("itau").alias("bank_code"),
        F.lit(None).cast("string").alias("account_id_raw"),
        parse_date("fecha").alias("transaction_date"),
        F.lit(None).cast("date").alias("value_date"),
        F.col("concepto").alias("description"),
        F.col("referencia").alias("reference_number"),
        F.abs(parse_plain_number("debito")).cast(MONEY).alias("debit_amount"),
        F.abs(parse_plain_number("credito")).cast(MONEY).alias("credit_amount"),
        parse_plain_number("saldo").alias("balance_amount"),
        *_lineage(),
        *_carried(carry),
    )


def standardize_scotia(bronze: DataFrame, carry: dict[str, str] | None = None, decimal_comma: bool = False) -> DataFrame:
    """scotia rows on the ledger columns, with branch code and value date."""
    return bronze.select(
        F.lit("scotia").alias("bank_code"),
        F.col("suc").alias("account_id_raw"),
        parse_date("fecha").alias("transaction_date"),
        parse_date("fecha_valor").alias("value_date"),
        F.col("descripcion").alias("description"),
        F.col("comprobante").alias("reference_number"),
        F.abs(parse_amount("debito", decimal_comma)).cast(MONEY).alias("debit_amount"),
        F.abs(parse_amount("credito", decimal_comma)).cast(MONEY).alias("credit_amount"),
        F.lit(None).cast(MONEY).alias("balance_amount"),
        *_lineage(),
        *_carried(carry),
    )


def standardize_bbva(bronze: DataFrame, carry: dict[str, str] | None = None, decimal_comma: bool = False) -> DataFrame:
    """bbva rows on the ledger columns, keeping the signed running balance."""
    return drop_blank_rows(bronze).select(
        F.lit("bbva").alias("bank_code"),
        F.lit(None).cast("string").alias("account_id_raw"),
        parse_date("fecha").alias("transaction_date"),
        F.lit(None).cast("date").alias("value_date"),
        F.col("concepto").alias("description"),
        F.col("referencia").alias("reference_number"),
        F.abs(parse_amount("debito", decimal_comma)).cast(MONEY).alias("debit_amount"),
        F.abs(parse_amount("credito", decimal_comma)).cast(MONEY).alias("credit_amount"),
        parse_amount("saldo", decimal_comma).alias("balance_amount"),
        *_lineage(),
        *_carried(carry),
    )


def unify_banks(frames: list[DataFrame]) -> DataFrame:
    """Bag union of standardized bank tables."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def standardize(bronze: Bronze, decimal_comma: tuple[str, ...] = ()) -> DataFrame:
    """All three banks on the ledger columns, repeats and undated rows kept.

    ``decimal_comma`` names the banks (scotia, bbva) whose amounts use a decimal comma.
    """
    return unify_banks([
        standardize_itau(bronze.itau),
        standardize_scotia(bronze.scotia, decimal_comma="scotia" in decimal_comma),
        standardize_bbva(bronze.bbva, decimal_comma="bbva" in decimal_comma),
    ])


def with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("row_hash", movement_hash())


def drop_undated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("transaction_date").isNotNull())


def row_hashes(bronze: Bronze, decimal_comma: tuple[str, ...] = ()) -> DataFrame:
    """Standardized rows of all banks with a parsed date, each with its hash."""
    return with_row_hash(drop_undated(standardize(bronze, decimal_comma))).select(*HASHED_COLUMNS)


# Which of several loads of one movement wins: the latest load, then the
# greatest file name, then the smallest account, value date and balance
# (NULL smallest). Rows still tied are identical in every column.
def latest_first() -> list[Column]:
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("account_id_raw").asc_nulls_first(),
        F.col("value_date").asc_nulls_first(),
        F.col("balance_amount").asc_nulls_first(),
    ]


def dedup_latest(df: DataFrame, key: str = "row_hash") -> DataFrame:
    """One row per ``key``: the most recently loaded one. Idempotent."""
    w = Window.partitionBy(key).orderBy(*latest_first())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def quarantine_rows(bronze: Bronze) -> DataFrame:
    """Every bronze row that does not reach the ledger, once per occurrence.

    Reasons: ``balance_row`` (itau balance lines), ``blank_row`` (bbva blank
    lines), ``bad_date`` (unparsable transaction date) and ``superseded``
    (another load of the same movement won de-duplication). Bronze rows
    therefore equal ledger rows plus quarantined rows, bank by bank.
    """
    def raw(df: DataFrame, bank: str, description: str, reason: str) -> DataFrame:
        return df.select(
            F.lit(bank).alias("bank_code"), F.lit(reason).alias("reason"),
            "_sdc_filename", "_sdc_batched_at", "fecha", F.col(description).alias("description"),
        )

    balance = raw(bronze.itau.filter(is_balance_line("concepto")), "itau", "concepto", "balance_row")
    blank = raw(bronze.bbva.filter(F.col("fecha").isNull()), "bbva", "concepto", "blank_row")
    carry = {"_raw_fecha": "fecha"}
    kept = unify_banks([
        standardize_itau(bronze.itau, carry),
        standardize_scotia(bronze.scotia, carry),
        standardize_bbva(bronze.bbva, carry),
    ])
    undated = kept.filter(F.col("transaction_date").isNull()).select(
        "bank_code", F.lit("bad_date").alias("reason"), F.col("source_file").alias("_sdc_filename"),
        F.col("ingested_at").alias("_sdc_batched_at"), F.col("_raw_fecha").alias("fecha"), "description",
    )
    # Only movements that occur more than once can have superseded rows. They
    # are found by their hashes, so that the other rows need not move at all.
    hashed = packed_hash(with_row_hash(drop_undated(kept)))
    repeated = stored(hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("row_hash"))
    # Copies of a movement are first counted per distinct (hash, ordering
    # keys, raw text) group, which collapses identical lines map-side; the
    # winning group per hash is found with the partial-limited window, and
    # every occurrence but the winner's is emitted again from the counts.
    # Rows tied on every ordering key carry equal ledger columns; the raw
    # date text (which may spell the same day differently) and a missing against
    # an empty description settle which
    # physical row counts as kept.
    keys = ["row_hash", "ingested_at", "source_file", "account_id_raw", "value_date", "balance_amount", "_raw_fecha", "description"]
    groups = (
        likely_among(hashed, repeated, "row_hash")
        .groupBy(*keys, "bank_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("row_hash").orderBy(*latest_first(), F.col("_raw_fecha").asc_nulls_first(), F.col("description").asc_nulls_first())
    winners = groups.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(
        *keys, F.lit(1).alias("_won")
    )
    # Null-safe keys: account, value date and balance may be NULL.
    won = groups.join(
        winners.select([F.col(k).alias(f"_w_{k}") for k in keys] + ["_won"]),
        [F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in keys],
        "left",
    )
    superseded = (
        won
        .withColumn("_k", F.col("_n") - F.coalesce(F.col("_won"), F.lit(0)))
        .filter(F.col("_k") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .select(
            "bank_code", F.lit("superseded").alias("reason"), F.col("source_file").alias("_sdc_filename"),
            F.col("ingested_at").alias("_sdc_batched_at"), F.col("_raw_fecha").alias("fecha"), "description",
        )
    )
    return balance.unionByName(blank).unionByName(undated).unionByName(superseded)
