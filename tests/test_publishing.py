"""Written tables reach later readers: single tables, tested releases, and statement files loaded one by one."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from caudal.operators import marts
from caudal.plans import jobs, layers
from caudal.sources.bronze import BBVA, FILE_MANIFEST_SCHEMA, SCOTIA, STATEMENT_FILES_SCHEMA, Bronze, bronze_schema
from caudal.sources.file_loads import FileLoads
from caudal.sources.store import TableStore

UTC = dt.timezone.utc


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, f"publishing-{uuid.uuid4().hex[:8]}"))


def test_a_second_reader_finds_each_written_table(spark, sf001):
    written = {
        ("bronze", "scotia_debito.parquet"): jobs.ingest_scotia_files,
        ("bronze", "itau_debito.parquet"): jobs.ingest_itau_workbooks,
        ("gold", "dim_bank"): jobs.build_dim_bank,
        ("gold", "agg_yearly_cashflow"): jobs.build_yearly_cashflow,
        ("quarantine", "rejected_rows"): jobs.quarantine_rejected_rows,
        ("silver", "stg_movimientos"): jobs.build_silver_ledger,
    }
    for (layer, name), job in written.items():
        rows = job(spark, sf001)
        found = TableStore.for_source(spark, sf001).live(layer, name).read(layer, name, rows.columns)
        assert found.exceptAll(rows).isEmpty() and found.count() == rows.count()


def test_a_table_replaces_its_predecessor_only(spark, store):
    for value, names in ((1, "ab"), (2, "b")):
        build = store.new_build()
        for name in names:
            build.write(spark.range(value), "gold", name)
        store.publish("tables", build)
    broken = store.new_build()
    broken.write(spark.range(9), "gold", "a")
    assert [store.live("gold", name).read("gold", name).count() for name in "ab"] == [1, 2]
    with pytest.raises(LookupError):
        store.live("gold", "c")


def test_a_failed_data_test_keeps_the_old_release(spark, sf001, store):
    bronze = Bronze.read(spark, sf001)
    assert layers.live_release(store) is None
    first = layers.release(spark, bronze.filter("_sdc_batched_at < '2022-01-01'"), store)
    second = layers.release(spark, bronze, store, banks=marts.dim_bank(spark).where("bank_code <> 'itau'"))
    assert first.published and not second.published
    assert [(r.column_name, r.check) for r in second.failed] == [("bank_code", "relationships")]
    assert layers.live_release(store).root == first.build.root == store.live("gold", "dim_bank").root


# Statement lines made up for the tests.
HEADER = "suc,fecha,fecha_valor,descripcion,comprobante,debito,credito"


def _listing(spark, files):
    rows = [(f"landing/scotia/debito/{name}", dt.datetime(2026, 1, day, tzinfo=UTC), 0, bytearray("\n".join([header, *lines]).encode())) for name, day, header, lines in files]
    return spark.createDataFrame(rows, STATEMENT_FILES_SCHEMA)


def _contents(loads):
    return sorted((r._sdc_filename, r.descripcion) for r in loads.rows(SCOTIA).collect())


def _loads(spark, store):
    loads = FileLoads(store)
    old = [("001", "01/01/2024", None, text, "1", None, "5", name, SCOTIA.table, dt.datetime(2024, 1, 1, tzinfo=UTC)) for name, text in (("a.csv", "old a"), ("a.csv", "old a"), ("z.csv", "old z"))]
    manifest = [("landing/scotia/debito/b.csv", None, dt.datetime(2026, 1, 5, tzinfo=UTC))]
    loads.start({SCOTIA.table: spark.createDataFrame(old, bronze_schema(SCOTIA)), BBVA.table: spark.createDataFrame([], bronze_schema(BBVA))}, spark.createDataFrame(manifest, FILE_MANIFEST_SCHEMA))
    return loads


def test_changed_files_replace_their_own_rows_even_after_a_stop(spark, store, monkeypatch):
    loads = _loads(spark, store)
    line = lambda text: f"001,02/01/2024,,{text},2,,7"
    listing = _listing(spark, [("a.csv", 3, HEADER, [line("new a")]), ("b.csv", 4, HEADER, [line("seen b")]), ("c.csv", 3, "suc,fecha", ["1,2"]), ("d.txt", 3, HEADER, [line("d")])])
    monkeypatch.setattr(TableStore, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped halfway")))
    with pytest.raises(OSError, match="halfway"):
        loads.load_changed(listing)
    monkeypatch.undo()
    assert _contents(loads) == [("a.csv", "old a"), ("a.csv", "old a"), ("z.csv", "old z")]
    build = loads.load_changed(listing)
    after = [("a.csv", "new a"), ("z.csv", "old z")]
    assert _contents(loads) == after
    assert [tuple(r) for r in build.read("quarantine", "scotia_debito_files").collect()] == [("landing/scotia/debito/c.csv", "fecha_valor,descripcion,comprobante,debito,credito")]
    entries = loads.manifest().count()
    assert loads.load_changed(listing).read("file_loads", SCOTIA.table).isEmpty()
    assert _contents(loads) == after and loads.manifest().count() == entries


def test_merged_loads_keep_rows_and_manifest(spark, store):
    loads = _loads(spark, store)
    empty_now = _listing(spark, [("a.csv", 3, HEADER, [])])
    loads.load_changed(empty_now)
    assert _contents(loads) == [("z.csv", "old z")]
    loads.start({b.table: loads.rows(b) for b in (SCOTIA, BBVA)}, loads.manifest())
    assert _contents(loads) == [("z.csv", "old z")]
    assert loads.load_changed(empty_now).read("file_loads", "file_manifest").isEmpty()
    later = empty_now.withColumn("modification_time", F.lit(dt.datetime(2028, 1, 1, tzinfo=UTC)))
    assert loads.load_changed(later).read("file_loads", "file_manifest").count() == 1
    assert loads.load_changed(later).read("file_loads", "file_manifest").isEmpty()
