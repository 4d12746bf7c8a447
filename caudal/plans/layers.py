"""Materialising the silver and gold layers as tables, in dependency order.

Silver is written first and gold is built from silver as read back, so every
gold table derives from one stored ledger and the costly de-duplication and
transfer matching run once per build. Reading a written table also cuts the
lineage: a lost executor later recomputes from the table, not from bronze.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caudal.operators import marts
from caudal.operators import quality as qa
from caudal.plans.ledger import silver_ledger
from caudal.plans.upsert import LedgerTable
from caudal.sources.bronze import Bronze
from caudal.sources.store import TABLES, TableStore

log = logging.getLogger(__name__)

SILVER_TABLE = "stg_movimientos"
#: Label of builds that passed all data tests.
RELEASES = "releases"

FACT_COLUMNS = marts.FACT_COLUMNS
DIM_BANK_COLUMNS = ["bank_code", "bank_name"]
DIM_DATE_COLUMNS = [
    "date_key", "date_value", "year", "month", "day", "year_month", "quarter",
    "month_of_semester", "semester", "year_semester", "is_weekend",
]
MONTHLY_COLUMNS = ["year_month", "bank_code", "income_month", "expense_month", "movements_count", "internal_transfer_count"]
MONTHLY_TOTAL_COLUMNS = ["year_month", "bank_scope", "income_month", "expense_month", "movements_count", "internal_transfer_count"]
QUARTERLY_COLUMNS = ["year", "quarter", "year_quarter", "bank_code", "income_quarter", "expense_quarter", "movements_count", "internal_transfer_count"]
SEMESTER_COLUMNS = ["year", "semester", "year_semester", "bank_code", "income_semester", "expense_semester", "movements_count", "internal_transfer_count"]
YEARLY_COLUMNS = ["year", "bank_code", "income_year", "expense_year", "movements_count", "internal_transfer_count"]

# Gold tables in build order: name, columns, and how each derives from the
# tables written before it.
GOLD_TABLES = [
    ("fact_transactions", FACT_COLUMNS),
    ("dim_bank", DIM_BANK_COLUMNS),
    ("dim_date", DIM_DATE_COLUMNS),
    ("agg_monthly_cashflow", MONTHLY_COLUMNS),
    ("agg_monthly_cashflow_total", MONTHLY_TOTAL_COLUMNS),
    ("agg_quarterly_cashflow", QUARTERLY_COLUMNS),
    ("agg_semester_cashflow", SEMESTER_COLUMNS),
    ("agg_yearly_cashflow", YEARLY_COLUMNS),
]
GOLD_COLUMNS = dict(GOLD_TABLES)


def _derive(spark: SparkSession, store: TableStore, name: str, banks: DataFrame | None) -> DataFrame:
    def gold(n: str) -> DataFrame:
        return store.read("gold", n)

    silver = LedgerTable(store, "silver", SILVER_TABLE).read()
    builders = {
        "fact_transactions": lambda: marts.fact_transactions(silver),
        "dim_bank": lambda: marts.dim_bank(spark) if banks is None else banks,
        "dim_date": lambda: marts.dim_date(silver),
        "agg_monthly_cashflow": lambda: marts.monthly_cashflow(gold("fact_transactions")),
        "agg_monthly_cashflow_total": lambda: marts.monthly_cashflow_total(gold("agg_monthly_cashflow")),
        "agg_quarterly_cashflow": lambda: marts.quarterly_cashflow(gold("fact_transactions")),
        "agg_semester_cashflow": lambda: marts.semester_cashflow(gold("fact_transactions")),
        "agg_yearly_cashflow": lambda: marts.yearly_cashflow(gold("fact_transactions")),
    }
    return builders[name]().select(*GOLD_COLUMNS[name])


def write_silver(spark: SparkSession, bronze: Bronze, store: TableStore) -> DataFrame:
    """Replace the silver ledger with a full rebuild from ``bronze``."""
    table = LedgerTable(store, "silver", SILVER_TABLE)
    table.replace(silver_ledger(bronze))
    return table.read()


def write_gold(spark: SparkSession, store: TableStore, banks: DataFrame | None = None) -> None:
    """Rebuild every gold table from the stored silver ledger, in order.

    ``banks`` is the bank dimension; without it, it holds the three banks under their usual names.
    """
    for name, _ in GOLD_TABLES:
        store.write(_derive(spark, store, name, banks), "gold", name)


def built_tables(store: TableStore) -> qa.BuiltTables:
    """The stored silver and gold tables, as the declared tests see them."""
    return qa.BuiltTables(
        stg_movimientos=LedgerTable(store, "silver", SILVER_TABLE).read(),
        dim_bank=store.read("gold", "dim_bank", DIM_BANK_COLUMNS),
        dim_date=store.read("gold", "dim_date", DIM_DATE_COLUMNS),
        fact_transactions=store.read("gold", "fact_transactions", FACT_COLUMNS),
        agg_monthly_cashflow=store.read("gold", "agg_monthly_cashflow", MONTHLY_COLUMNS),
        agg_monthly_cashflow_total=store.read("gold", "agg_monthly_cashflow_total", MONTHLY_TOTAL_COLUMNS),
    )


@dataclass(frozen=True)
class Release:
    """A build offered to readers, with the data tests it failed (model, column_name, check, failures)."""

    build: TableStore
    failed: list[Row]

    @property
    def published(self) -> bool:
        return not self.failed


def release(spark: SparkSession, bronze: Bronze, store: TableStore, banks: DataFrame | None = None) -> Release:
    """Write all silver and gold tables as a new build, test them, and publish them together if no test fails.

    A build is published by one marker file. Readers that take all tables from
    ``live_release(store)`` therefore see one build as a whole: this one, or the
    previous one where a test failed or the run broke off.
    """
    build = store.new_build()
    write_silver(spark, bronze, build)
    write_gold(spark, build, banks)
    found = Release(build, qa.run_quality_suite(built_tables(build)).filter(F.col("failures") > 0).collect())
    for row in found.failed:
        log.warning("not published, data test failed: %s.%s %s: %d rows", row.model, row.column_name, row.check, row.failures)
    if found.published:
        store.publish(RELEASES, build)
        store.publish(TABLES, build)
    return found


def live_release(store: TableStore) -> TableStore | None:
    """The newest build that passed its data tests, if any."""
    return store.published(RELEASES)


def table_counts(store: TableStore) -> DataFrame:
    """Row count of each silver and gold table of a build (layer, table_name, row_count), as read back."""
    counts = None
    for layer, name in [("silver", SILVER_TABLE)] + [("gold", name) for name, _ in GOLD_TABLES]:
        table = LedgerTable(store, layer, name).read() if layer == "silver" else store.read(layer, name)
        c = table.agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------- reading built layers

# Version of the stored layout; a change forces a rebuild of stored layers.
LAYOUT_VERSION = "layers-v2"


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Digest over name, size and modification time of every bronze input file."""
    from caudal.sources.bronze import BRONZE_TABLES, table_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [LAYOUT_VERSION]
    for table in BRONZE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, table))
        files = path.getFileSystem(conf).listStatus(path)
        parts += sorted(f"{table}:{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


_BUILD_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _build_lock(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _BUILD_LOCKS.setdefault(root, threading.Lock())


def ensure_built(spark: SparkSession, source_dir: str, store: TableStore) -> TableStore:
    """The newest complete build of ``source_dir``, built first where there is none for its present files.

    Reports read these tables, as they would read a warehouse, instead of
    re-deriving the ledger from bronze each time. Threads of one application
    wait for a single build; another application may build the same at once,
    and either result is complete.
    """
    label = source_fingerprint(spark, source_dir)
    with _build_lock(store.root):
        build = store.published(label)
        if build is None:
            build = store.new_build()
            write_silver(spark, Bronze.read(spark, source_dir), build)
            write_gold(spark, build)
            store.publish(label, build)
    return build


def gold_table(store: TableStore, name: str) -> DataFrame:
    return store.read("gold", name, GOLD_COLUMNS[name])
