"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from caudal.operators import quality
from caudal.operators.changes import ledger_changes
from caudal.operators.normalize import dedup_latest, quarantine_rows, row_hashes
from caudal.operators.transfers import classify_movements
from caudal.plans.ledger import silver_ledger
from caudal.plans.upsert import LedgerTable
from caudal.sources.bronze import Bronze
from caudal.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_hash_before_the_shuffle(spark, sf001):
    plan = _plan(dedup_latest(row_hashes(Bronze.read(spark, sf001))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_labelling_transfers_moves_full_rows_once(spark, sf001):
    labelled = classify_movements(dedup_latest(row_hashes(Bronze.read(spark, sf001))))
    plan = spark._jvm.PythonSQLUtils.explainString(labelled._jdf.queryExecution(), "formatted")
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node.split("\n")[0] or "Exchange\nInput" in node]
    assert shuffles and sum("description#" in node for node in shuffles) == 1


def test_bronze_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(quality.bronze_totals(Bronze.read(spark, sf001)))
    assert "_sdc_filename" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_stored_ledger_prunes_bank_partitions(spark, sf001, scratch):
    table = LedgerTable(TableStore(spark, os.path.join(scratch, f"plan-{uuid.uuid4().hex[:8]}")))
    table.replace(silver_ledger(Bronze.read(spark, sf001)))
    plan = _plan(table.read().filter(F.col("bank_code") == "itau"))
    assert "PartitionFilters: [isnotnull(bank_code" in plan and "itau" in plan


def test_quarantine_moves_only_movements_that_may_repeat(spark, sf001):
    """Rows are tested against the repeated hashes before the first shuffle that holds their texts."""
    plan = _plan(quarantine_rows(Bronze.read(spark, sf001)))
    lines = plan.split("\n")
    moving = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "description" in line]
    assert moving and all(any("BroadcastHashJoin [part" in line for line in lines[i:]) for i in moving)
