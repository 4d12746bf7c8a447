"""From raw statement files and workbooks to tested layers in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import marts
from caudal.operators import quality as qa
from caudal.plans import layers as ly
from caudal.sources.bronze import BBVA, SCOTIA, Bronze
from caudal.sources.sinks import load_bronze
from caudal.sources.statements import rejected_files_report, statement_rows
from caudal.sources.store import TABLES, TableStore
from caudal.sources.workbooks import workbook_rows


def load_files(listing: DataFrame, cells: DataFrame, build: TableStore) -> Bronze:
    """Write the bronze tables of ``build`` from every listed file and workbook.

    Files whose header lacks a field are quarantined and load nothing. Balance
    and blank rows stay out of bronze.
    """
    rows = {}
    for bank in (SCOTIA, BBVA):
        rows[bank.bank_code], rejected = statement_rows(listing, bank)
        build.write(rejected_files_report(rejected), "quarantine", f"{bank.table}_files")
    load_bronze(Bronze(itau=workbook_rows(cells), **rows), build)
    return Bronze.read(build.spark, build.bronze_source())


def run_full_load(spark: SparkSession, listing: DataFrame, cells: DataFrame, bank_reference: DataFrame, store: TableStore) -> DataFrame:
    """Replace all layers by what the files hold; returns the monthly cash flow, each month with its reconciliation.

    The new bronze tables go live with the silver and gold tables made from them,
    and only if no data test fails. Until then readers keep the previous ones.
    """
    loaded = store.new_build()
    bronze = load_files(listing, cells, loaded)
    made = ly.release(spark, bronze, store, marts.dim_bank_from_reference(spark, bank_reference))
    if made.published:
        store.publish(TABLES, loaded)
    tables = ly.built_tables(made.build)
    status = qa.reconcile_layers(tables.stg_movimientos, tables.agg_monthly_cashflow).select("year_month", "bank_code", "status")
    return tables.agg_monthly_cashflow.join(status, ["year_month", "bank_code"])
