"""caudal: a bank-statement ledger built as Spark DataFrame jobs.

Raw statements from three banks (bronze) are normalised into one de-duplicated,
classified ledger (silver), which feeds a star schema with period cash-flow
rollups (gold), investment-cycle reports and data-quality checks.

Layout:

* ``caudal.functions``  column expressions: strict date and amount parsing,
  movement hashing, keyword sets and period labels.
* ``caudal.sources``    bronze schemas and readers, statement-file and workbook
  ingest, landing-file selection and the table store.
* ``caudal.operators``  DataFrame -> DataFrame operators: normalisation,
  transfer detection, band joins, marts, reports and quality checks.
* ``caudal.plans``      end-to-end jobs that chain the operators from the
  bronze tables, one function per named job.
* ``caudal.streaming``  Structured Streaming versions of ingest, ledger upsert
  and the monthly rollup.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
