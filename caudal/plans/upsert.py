"""The stored silver ledger, and merging new loads into it.

The ledger is stored as Parquet partitioned by ``bank_code`` and transaction
year (``txn_year``). A merge rewrites only the partitions it changes, with
dynamic partition overwrite, so the cost of a load follows the load, not the
ledger. The merge is exact: the result equals a full rebuild over all loads.

* De-duplication only concerns hashes the new load brings. A hash fixes bank
  and date, so its stored rows sit in the partitions of the new rows.
* Transfer labels depend only on keys of the same rounded amount within 7
  days, and a load only adds keys. So a stored row can only become a transfer,
  through a key of the load. Such rows are found among narrow columns; full rows
  are shuffled once, when stored and new ones are de-duplicated together.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caudal.functions import year_text
from caudal.functions.hashing import packed_hash, unpacked_hash
from caudal.operators.normalize import HASHED_COLUMNS, SILVER_COLUMNS, dedup_latest
from caudal.operators.transfers import TRANSFER_WINDOW_DAYS, cents, income_or_expense, matched_keys, matched_sides, movement_amounts
from caudal.plans.ledger import ledger_of
from caudal.sources.store import COMPRESSION, TableStore

PARTITION_COLUMNS = ["bank_code", "txn_year"]


SILVER_DDL = (
    "bank_code string, account_id_raw string, transaction_date date, value_date date, description string, "
    "reference_number string, debit_amount decimal(18,6), credit_amount decimal(18,6), "
    "balance_amount decimal(18,6), currency string, source_file string, source_stream string, "
    "ingested_at timestamp, movement_type string, row_hash string"
)


def silver_schema(spark: SparkSession) -> StructType:
    """Stored schema: the ledger columns plus the ``txn_year`` partition."""
    return StructType([*StructType.fromDDL(SILVER_DDL).fields, StructField("txn_year", StringType())])


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_year", year_text("transaction_date"))


class LedgerTable:
    """The silver ledger stored under ``store`` as ``layer/name``."""

    def __init__(self, store: TableStore, layer: str = "silver", name: str = "stg_movimientos"):
        self.store = store
        self.spark = store.spark
        self.layer = layer
        self.name = name
        self.path = store.path(layer, name)

    def exists(self) -> bool:
        return self.store.exists(self.layer, self.name)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(silver_schema(self.spark)).parquet(self.path)

    def read(self) -> DataFrame:
        """The ledger with its declared columns, in order."""
        return self._stored().select(*SILVER_COLUMNS)

    def replace(self, ledger: DataFrame) -> None:
        """Replace the whole ledger (a full rebuild).

        Each task writes one file per bank and year it holds rows of; a shuffle
        for fewer files would move every full row again.
        """
        _with_partition(ledger.select(*SILVER_COLUMNS)).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).option(
            "compression", COMPRESSION
        ).parquet(self.path)

    def _write_partitions(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).option(
            "compression", COMPRESSION
        ).parquet(self.path)

    def upsert(self, new_rows: DataFrame) -> DataFrame:
        """Merge hashed rows (``HASHED_COLUMNS``) into the stored ledger.

        Returns the (bank_code, txn_year) partitions that were rewritten, as
        a small DataFrame built from collected rows.
        """
        new_rows = new_rows.select(*HASHED_COLUMNS)
        self._finish_merges()
        if not self.exists():
            # Nothing stored yet: the merge is a build over the batch alone.
            self.replace(ledger_of(new_rows))
            touched = self.read().select("bank_code", year_text("transaction_date").alias("txn_year")).distinct().collect()
            return self.spark.createDataFrame(touched, "bank_code string, txn_year string")
        bounds = new_rows.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")).first()
        if bounds["lo"] is None:
            return self.spark.createDataFrame([], "bank_code string, txn_year string")
        reach = dt.timedelta(days=2 * TRANSFER_WINDOW_DAYS)
        lo, hi = bounds["lo"] - reach, bounds["hi"] + reach

        stored = self._stored()
        scope = stored.filter(
            F.col("txn_year").between(lo.strftime("%Y"), hi.strftime("%Y")) & F.col("transaction_date").between(F.lit(lo), F.lit(hi))
        )
        narrow = ["row_hash", "bank_code", "transaction_date", "debit_amount", "credit_amount"]
        keys = matched_keys(scope.select(*narrow).unionByName(new_rows.select(*narrow)), amounts=movement_amounts(new_rows))
        unmatched = scope.filter("movement_type <> 'internal_transfer'").select(*narrow).unionByName(new_rows.select(*narrow))
        transfers = packed_hash(_with_partition(matched_sides(unmatched, keys)).select("row_hash", *PARTITION_COLUMNS)).distinct().persist()
        try:
            # One row per (bank, year) touched: bounded by banks x years of
            # the load's date range, so it is collected and broadcast.
            touched = _with_partition(new_rows).select(*PARTITION_COLUMNS).union(transfers.select(*PARTITION_COLUMNS)).distinct().collect()
            parts = self.spark.createDataFrame(touched, "bank_code string, txn_year string")
            held = stored.join(F.broadcast(parts), PARTITION_COLUMNS, "left_semi").select(*SILVER_COLUMNS)
            latest = dedup_latest(packed_hash(held.unionByName(new_rows, allowMissingColumns=True)))
            labelled = latest.join(transfers.select("row_hash", F.lit("internal_transfer").alias("_transfer")), "row_hash", "left").withColumn(
                "movement_type", F.coalesce("_transfer", "movement_type", income_or_expense())
            )
            self._replace_partitions(_with_partition(unpacked_hash(labelled).select(*SILVER_COLUMNS)))
        finally:
            transfers.unpersist()
        return parts

    def _replace_partitions(self, rows: DataFrame) -> None:
        """Stage ``rows`` (which read the table) as Parquet, then overwrite
        their partitions from the staged copy, so the table is never read
        while it is replaced. The copy goes only once the table holds its
        rows; after a failure the next merge finishes the overwrite first."""
        name = f"{self.name}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        staging = self.store.path(f"_staging/{self.layer}", name)
        rows.write.partitionBy(*PARTITION_COLUMNS).option("compression", COMPRESSION).parquet(staging)
        self._apply(staging)
        self.store.remove_own(staging)

    def _apply(self, staging: str) -> None:
        self._write_partitions(self.spark.read.schema(silver_schema(self.spark)).parquet(staging))
        fs, done = self.store._folder(f"{staging}/_APPLIED")
        fs.create(done, True).close()

    def _finish_merges(self) -> None:
        """Overwrite from complete staged copies that an earlier merge left behind when it failed."""
        fs, folder = self.store._folder(self.store.path("_staging", self.layer))
        if fs.exists(folder):
            for name in sorted(s.getPath().getName() for s in fs.listStatus(folder)):
                staging = self.store.path(f"_staging/{self.layer}", name)
                has = lambda marker: fs.exists(self.store._folder(f"{staging}/{marker}")[1])
                if name.startswith(f"{self.name}-") and has("_SUCCESS") and not has("_APPLIED"):
                    self._apply(staging)


def rows_with_amounts(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """``rows`` whose rounded debit or credit is in ``amounts``."""
    credit = F.coalesce("credit_amount", F.lit(0))
    debit = F.coalesce("debit_amount", F.lit(0))
    per_row = rows.select(
        "row_hash",
        F.explode(
            F.array_compact(F.array(F.when(credit > 0, cents("credit_amount")), F.when(debit > 0, cents("debit_amount"))))
        ).alias("amount"),
    )
    hit = per_row.join(amounts, "amount", "left_semi").select("row_hash").distinct()
    return rows.join(hit, "row_hash", "left_semi")
