"""Jobs that run at once share a store without disturbing each other."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from caudal.functions.parsing import raw_reading
from caudal.operators.normalize import quarantine_rows, row_hashes
from caudal.plans import jobs
from caudal.plans.ledger import silver_ledger
from caudal.plans.upsert import LedgerTable
from caudal.sources.bronze import Bronze
from caudal.sources.statements import parse_fields
from caudal.sources.store import TableStore
from caudal.sources.workbooks import number_text

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_builds_and_reports_at_once(spark):
    names = ["materialize_layers", "silver_totals", "build_silver_ledger", "filter_scope", "build_yearly_cashflow", "check_unique", "trailing_summary", "transfer_pairs"]
    alone = {n: getattr(jobs, n)(spark, SMALL).count() for n in names}
    with ThreadPoolExecutor(4) as pool:
        together = list(pool.map(lambda n: (n, getattr(jobs, n)(spark, SMALL).count()), names * 2))
    assert all(alone[n] == count for n, count in together)
    assert alone["silver_totals"] > 0


def test_two_applications_share_a_store(spark):
    code = (
        "import sys; from pyspark.sql import SparkSession; from caudal.plans import jobs\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '4')"
        ".config('spark.sql.session.timeZone', 'UTC').config('spark.sql.warehouse.dir', sys.argv[2]).getOrCreate()\n"
        "jobs.materialize_layers(s, sys.argv[1]); print('rows', jobs.silver_totals(s, sys.argv[1]).count())"
    )
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    other = subprocess.Popen([sys.executable, "-c", code, SMALL, warehouse], stdout=subprocess.PIPE, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    counts = {jobs.silver_totals(spark, SMALL).count() for _ in range(4)}
    assert f"rows {counts.pop()}" in other.communicate(timeout=300)[0]
    assert not counts


def test_a_merge_that_breaks_halfway_loses_nothing(spark, scratch, monkeypatch):
    bronze = Bronze.read(spark, SMALL)
    cutoff = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    table = LedgerTable(TableStore(spark, os.path.join(scratch, "broken-merge")))
    table.replace(silver_ledger(bronze.filter(F.col("_sdc_batched_at") < cutoff)))
    batch = row_hashes(bronze.filter(F.col("_sdc_batched_at") >= cutoff))
    write = LedgerTable._write_partitions

    def breaks(self, rows):
        write(self, rows.limit(0))
        year = next(p for p in os.listdir(os.path.join(table.path, "bank_code=scotia")) if p.startswith("txn_year"))
        folder = os.path.join(table.path, "bank_code=scotia", year)
        os.rename(folder, os.path.join(scratch, "lost-partition"))
        raise OSError("stopped halfway")

    monkeypatch.setattr(LedgerTable, "_write_partitions", breaks)
    with pytest.raises(OSError, match="halfway"):
        table.upsert(batch)
    monkeypatch.undo()
    table.upsert(batch)
    hashes = lambda df: sorted(tuple(r) for r in df.select("row_hash", "movement_type").collect())
    assert hashes(table.read()) == hashes(silver_ledger(bronze))


def test_a_missing_ledger_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        LedgerTable(TableStore(spark, os.path.join(scratch, "nothing-here"))).read().count()


def test_quarantine_and_ledger_add_up_for_null_and_empty_descriptions(spark):
    bronze = Bronze.read(spark, SMALL)
    some = bronze.scotia.where("fecha is not null").limit(1)
    rows = some.withColumn("descripcion", F.lit(None).cast("string")).union(some.withColumn("descripcion", F.lit(""))).union(some.withColumn("descripcion", F.lit("")))
    tiny = Bronze(itau=bronze.itau.limit(0), scotia=rows, bbva=bronze.bbva.limit(0))
    assert silver_ledger(tiny).count() + quarantine_rows(tiny).count() == 3


def test_long_lines_small_numbers_and_large_amounts(spark):
    line = ",".join(f"f{i}" for i in range(70)) + ',"a ""b"", c",'
    row = spark.createDataFrame([(line, 0.00012345678901234567, "2000000000000")], "line string, x double, amount string").select(
        parse_fields(F.col("line")).alias("fields"), number_text(F.col("x")).alias("text"), raw_reading("amount").alias("amount")
    ).first()
    assert row["fields"][69:] == ["f69", 'a "b", c', None]
    assert "E" not in row["text"] and float(row["text"]) == 0.00012345678901234567
    assert row["amount"] == 2 * 10**12
