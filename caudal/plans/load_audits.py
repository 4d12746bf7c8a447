"""Layers that are audited after every load by rereading only what the load touched.

Each load is merged into the stored ledger, fact table and monthly cash flow. The
audit of every bank and month is kept; the next one counts bronze rows on from it
and reads silver and gold only for months that the load brought rows to or in which
it turned an older movement into a transfer.

Which months those are is written down before anything is merged. If a load breaks
off, repeat it before the next one: its months are then audited again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions import year_month, year_text
from caudal.operators import marts
from caudal.operators import quality as qa
from caudal.operators.normalize import row_hashes
from caudal.operators.transfers import TRANSFER_WINDOW_DAYS, transfer_key_pairs
from caudal.plans.upsert import PARTITION_COLUMNS, LedgerTable
from caudal.sources.bronze import Bronze
from caudal.sources.store import COMPRESSION, TableStore

#: Labels of builds that hold a finished audit, and of those that name the months of a load.
AUDITS, BEGUN = "load_audits", "load_audits_begun"
KEYS = ["bank_code", "year_month"]
AUDIT_COLUMNS = [*KEYS, "bronze_rows", "silver_rows", "fact_rows", "gold_rows", "warning", "status", "rechecked"]


def relabelled_months(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """Months of ``ledger`` in which the hashed rows of a load make a movement a transfer."""
    bounds = rows.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")).first()
    week = dt.timedelta(days=TRANSFER_WINDOW_DAYS)
    near = ledger.where("movement_type <> 'internal_transfer'")
    if bounds.lo is not None:
        near = near.where(F.col("transaction_date").between(F.lit(bounds.lo - week), F.lit(bounds.hi + week)))
    debits = transfer_key_pairs(near, credits_of=rows).select(F.col("debit_bank").alias("bank_code"), year_month("debit_date").alias("year_month"))
    credits = transfer_key_pairs(rows, credits_of=near).select(F.col("credit_bank").alias("bank_code"), year_month("credit_date").alias("year_month"))
    return debits.union(credits).distinct()


class AuditedLayers:
    """The layers and audits kept in ``store``. Only one load may run at a time."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self.ledger = LedgerTable(store)

    def audit(self) -> DataFrame:
        """The latest audit, one row per bank and month."""
        return self.store.published(AUDITS).read("audit", "months", AUDIT_COLUMNS)

    def _touched(self, counts: DataFrame, rows: DataFrame) -> list[tuple[str, str | None]]:
        """Banks and months to audit: those of this load and of loads that broke off. Bounded by the calendar."""
        months = counts.select(*KEYS)
        if self.ledger.exists():
            months = months.union(relabelled_months(self.ledger.read(), rows)).distinct()
        build, last = self.store.new_build(), self.store.published(AUDITS)
        build.write(months, "audit", "begun")
        self.store.publish(BEGUN, build)
        open_loads = [b for b in self.store.all_published(BEGUN) if last is None or b.root > last.root]
        return [tuple(r) for r in self.spark.read.parquet(*(b.path("audit", "begun") for b in open_loads)).distinct().collect()]

    def _write_facts(self, parts: DataFrame) -> None:
        ledger = self.ledger.read().withColumn("txn_year", year_text("transaction_date")).join(F.broadcast(parts), PARTITION_COLUMNS, "left_semi")
        # the ledger's files hold one bank and year each, so its rows needn't move to be written by bank and year
        facts = marts.fact_transactions(ledger).withColumn("txn_year", year_text("transaction_date"))
        facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(*PARTITION_COLUMNS).parquet(
            self.store.path("gold", "fact_transactions")
        )

    def load(self, bronze: Bronze) -> DataFrame:
        """Merge the bronze rows of a load into all layers and audit what it touched."""
        rows, counts = row_hashes(bronze), qa.bronze_row_counts(bronze)
        touched = self._touched(counts, rows)
        self._write_facts(self.ledger.upsert(rows))

        def among(month: Column) -> Column:
            return F.concat_ws("|", "bank_code", month).isin([f"{bank}|{ym}" if ym else bank for bank, ym in touched])

        years = sorted({ym[:4] for _, ym in touched if ym})
        in_years = F.col("transaction_date").between(F.lit(f"{years[0]}-01-01").cast("date"), F.lit(f"{years[-1]}-12-31").cast("date")) if years else F.lit(False)
        ledger = self.ledger.read().where(in_years & among(year_month("transaction_date")))
        facts = self.store.read("gold", "fact_transactions", marts.FACT_COLUMNS).where(in_years & among(year_month("transaction_date")))

        build, last = self.store.new_build(), self.store.published(AUDITS)
        monthly = marts.monthly_cashflow(facts)
        if last is not None:
            monthly = monthly.unionByName(last.read("gold", "agg_monthly_cashflow").where(~among(F.col("year_month"))))
        build.write(monthly, "gold", "agg_monthly_cashflow")
        monthly = build.read("gold", "agg_monthly_cashflow").where(among(F.col("year_month")))

        earlier = last.read("audit", "months", AUDIT_COLUMNS) if last is not None else None
        if earlier is not None:
            counts = counts.unionByName(earlier.where(among(F.col("year_month"))).select(*KEYS, "bronze_rows"))
        status = qa.reconcile_layers(ledger, monthly).select(*KEYS, "status")
        audit = qa.audit_counted_flow(counts, ledger, facts, monthly).join(status, KEYS, "left").withColumn("rechecked", F.lit(True)).select(*AUDIT_COLUMNS)
        if earlier is not None:
            audit = audit.unionByName(earlier.where(~among(F.col("year_month"))).withColumn("rechecked", F.lit(False)))
        build.write(audit, "audit", "months")
        self.store.publish(AUDITS, build)
        return self.audit()
