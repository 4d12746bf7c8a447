"""The silver ledger and the gold tables built on it, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caudal.functions.hashing import packed_hash, unpacked_hash
from caudal.operators import marts
from caudal.operators.normalize import SILVER_COLUMNS, dedup_latest, row_hashes
from caudal.operators.transfers import classify_movements
from caudal.sources.bronze import Bronze


def ledger_of(loaded: DataFrame) -> DataFrame:
    """De-duplicated, classified movements of hashed rows.

    Full rows are shuffled once, by the de-duplication. Transfer matches depend
    only on bank, date and amounts, which rows sharing a hash share, so they are
    found among the narrow columns of all loaded rows.
    """
    loaded = packed_hash(loaded)
    return unpacked_hash(classify_movements(dedup_latest(loaded), loaded=loaded)).select(*SILVER_COLUMNS)


def silver_ledger(bronze: Bronze, decimal_comma: tuple[str, ...] = ()) -> DataFrame:
    """De-duplicated, classified movements of all banks."""
    return ledger_of(row_hashes(bronze, decimal_comma))


@dataclass
class Layers:
    """Silver and gold tables of one build, lazily defined."""

    silver: DataFrame

    @property
    def fact(self) -> DataFrame:
        return marts.fact_transactions(self.silver)

    @property
    def monthly(self) -> DataFrame:
        return marts.monthly_cashflow(self.fact)

    @property
    def monthly_total(self) -> DataFrame:
        return marts.monthly_cashflow_total(self.monthly)

    @property
    def quarterly(self) -> DataFrame:
        return marts.quarterly_cashflow(self.fact)

    @property
    def semester(self) -> DataFrame:
        return marts.semester_cashflow(self.fact)

    @property
    def yearly(self) -> DataFrame:
        return marts.yearly_cashflow(self.fact)

    @property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.silver)

    def dim_bank(self, spark: SparkSession) -> DataFrame:
        return marts.dim_bank(spark)


def layers_from_bronze(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(silver=silver_ledger(Bronze.read(spark, source_dir)))
