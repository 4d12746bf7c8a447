"""Incremental loads (batch merge and streams) end where a full rebuild ends."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from caudal.operators.normalize import row_hashes
from caudal.plans.ledger import silver_ledger
from caudal.plans.upsert import LedgerTable
from caudal.sources.bronze import Bronze
from caudal.sources.store import TableStore
from sql_compare import rows_of_spark

UTC = dt.timezone.utc


def _store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}"))


@pytest.mark.parametrize("cutoff", [dt.datetime(2024, 7, 1, tzinfo=UTC), dt.datetime(2021, 1, 1, tzinfo=UTC)])
def test_upsert_equals_rebuild(spark, sf001, scratch, cutoff):
    bronze = Bronze.read(spark, sf001)
    before = bronze.filter(F.col("_sdc_batched_at") < F.lit(cutoff))
    after = bronze.filter(F.col("_sdc_batched_at") >= F.lit(cutoff))
    table = LedgerTable(_store(spark, scratch))
    table.replace(silver_ledger(before))
    table.upsert(row_hashes(after))
    assert rows_of_spark(table.read()) == rows_of_spark(silver_ledger(bronze))
    table.upsert(row_hashes(after))
    assert rows_of_spark(table.read()) == rows_of_spark(silver_ledger(bronze)), "merging a batch twice changed the ledger"


def test_late_credit_relabels_stored_debit(spark, scratch):
    # Made-up rows: an itau debit stored first, the mirroring scotia credit
    # arrives in a later load and must turn the stored debit into a transfer.
    from caudal.sources.bronze import BBVA, ITAU, SCOTIA, bronze_schema

    t1, t2 = dt.datetime(2024, 1, 10, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    itau = spark.createDataFrame([("05/01/2024", "TRASPASO", "R1", "500", None, None, "i1", "itau_debito", t1)], bronze_schema(ITAU))
    scotia_new = spark.createDataFrame(
        [("001", "09/01/2024", "09/01/2024", "TRANSFERENCIA", "C1", None, "500,00", "s1", "scotia_debito", t2)], bronze_schema(SCOTIA)
    )

    def empty(spec):
        return spark.createDataFrame([], bronze_schema(spec))

    first = Bronze(itau=itau, scotia=empty(SCOTIA), bbva=empty(BBVA))
    second = Bronze(itau=empty(ITAU), scotia=scotia_new, bbva=empty(BBVA))
    table = LedgerTable(_store(spark, scratch))
    table.replace(silver_ledger(first))
    assert [r.movement_type for r in table.read().collect()] == ["expense"]
    table.upsert(row_hashes(second))
    assert sorted(r.movement_type for r in table.read().collect()) == ["internal_transfer", "internal_transfer"]
