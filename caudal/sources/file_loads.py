"""Bronze tables that take in statement files one by one and replace a file's rows when it changes.

Rows are never rewritten. Each load is a build of its own: the rows of the files
it loaded, a manifest with one entry for each of them, and the files it had to
quarantine. The manifest is written after the rows, and the load counts only once
it is published. So a load that broke off leaves nothing that a reader or the next
load could see, and the next load takes the same files again.

A row is current if no later load has an entry for its file. ``start`` lays down
the first state; called with the current rows and manifest it also merges many
small loads into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.sources.bronze import BBVA, FILE_MANIFEST_SCHEMA, SCOTIA, BankSpec, bronze_schema
from caudal.sources.landing import select_changed_files
from caudal.sources.statements import DEFAULT_LOAD_TIME, bank_files, file_lines, file_name, rejected_files_report, statement_rows
from caudal.sources.store import TableStore

LOADED_BANKS = (SCOTIA, BBVA)
LAYER, MANIFEST = "file_loads", "file_manifest"
#: Label of all loads, and of those that stand for everything before them.
LOADS, STARTS = "file_loads", "file_load_starts"
ENTRIES = f"{FILE_MANIFEST_SCHEMA}, table_name string, _sdc_filename string"


class FileLoads:
    """The loads kept in ``store``. Only one load may run at a time; readers don't matter."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def _builds(self) -> list[TableStore]:
        starts = [b.root for b in self.store.all_published(STARTS)]
        return [b for b in self.store.all_published(LOADS) if not starts or b.root >= starts[-1]]

    def _read(self, table: str, schema) -> DataFrame:
        """``table`` of all loads, with the name of the load; names sort by time."""
        paths = [b.path(LAYER, table) for b in self._builds()]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("load", F.lit(""))
        return self.spark.read.schema(schema).parquet(*paths).withColumn("load", F.regexp_extract("_metadata.file_path", "/builds/([^/]+)/", 1))

    def manifest(self) -> DataFrame:
        """Every processing of a file so far, as ``select_changed_files`` reads it."""
        return self._read(MANIFEST, ENTRIES).drop("load")

    def rows(self, bank: BankSpec) -> DataFrame:
        """The bank's current bronze rows."""
        last = self._read(MANIFEST, ENTRIES).where(F.col("table_name") == bank.table).groupBy("_sdc_filename").agg(F.max("load").alias("last"))
        rows = self._read(bank.table, bronze_schema(bank)).join(last, "_sdc_filename", "left")
        return rows.where("last is null or load >= last").select(*bronze_schema(bank).fieldNames())

    def start(self, tables: dict[str, DataFrame], manifest: DataFrame) -> None:
        """Make ``tables`` (bronze rows by table name) and ``manifest`` the state that later loads build on."""
        build = self.store.new_build()
        for bank in LOADED_BANKS:
            build.write(tables[bank.table].select(*bronze_schema(bank).fieldNames()), LAYER, bank.table)
        # entries without a file name replace nothing
        entries = manifest.withColumns({"table_name": F.lit(None).cast("string"), "_sdc_filename": F.lit(None).cast("string")})
        build.write(entries.select("path", "source_modified_at", "output_modified_at", "table_name", "_sdc_filename"), LAYER, MANIFEST)
        self.store.publish(LOADS, build)
        self.store.publish(STARTS, build)

    def load_changed(self, listing: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> TableStore:
        """Load the new and modified files of ``listing``; returns the build that holds the load.

        Files whose header lacks a field are quarantined in it and load nothing.
        Without a file to load nothing is published.
        """
        changed = select_changed_files(listing, self.manifest())
        files = listing.join(changed.select("path"), "path", "left_semi")
        build, entries = self.store.new_build(), None
        for bank in LOADED_BANKS:
            rows, rejected = statement_rows(files, bank, load_time)
            build.write(rows, LAYER, bank.table)
            build.write(rejected_files_report(rejected), "quarantine", f"{bank.table}_files")
            loaded = file_lines(bank_files(files, bank), bank).where(F.size("missing") == 0).select("path", F.lit(bank.table).alias("table_name"))
            entries = loaded if entries is None else entries.unionByName(loaded)
        # an output is never older than its source, whatever the clocks say
        output = F.greatest(F.lit(load_time).cast("timestamp"), "modification_time")
        entries = entries.join(listing.select("path", "modification_time"), "path").select(
            "path", F.col("modification_time").alias("source_modified_at"), output.alias("output_modified_at"), "table_name", file_name(F.col("path")).alias("_sdc_filename")
        )
        build.write(entries, LAYER, MANIFEST)
        if not build.read(LAYER, MANIFEST).isEmpty():
            self.store.publish(LOADS, build)
        return build
