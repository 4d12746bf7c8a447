"""Reports without an exact SQL statement, and file selection cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caudal.plans import jobs
from caudal.sources import landing


def test_approx_descriptions_within_five_percent(spark, sf01):
    approx = {r.year_month: r for r in jobs.approx_income_summary(spark, sf01).collect()}
    fact = jobs._fact(spark, sf01).filter(F.col("movement_type") == "income")
    exact = {
        r.year_month: r
        for r in fact.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"))
        .agg(F.count_distinct("description").alias("d"), F.count("*").alias("n"), F.count_distinct("bank_code").alias("b"))
        .collect()
    }
    assert set(approx) == set(exact)
    for ym, e in exact.items():
        a = approx[ym]
        assert a.income_rows == e.n and a.banks == e.b
        assert abs(a.descriptions - e.d) <= 0.05 * e.d


def test_changed_file_cases(spark):
    # Made-up listing and manifest covering new, modified, up-to-date,
    # repeated manifest rows and manifest rows of files no longer listed.
    t = dt.datetime(2024, 5, 1)
    listing = spark.createDataFrame(
        [("a.csv", t, 1, bytearray(b"x")), ("b.csv", t, 1, bytearray(b"x")), ("c.csv", t, 1, bytearray(b"x")),
         ("d.csv", t, 1, bytearray(b"x"))],
        "path string, modification_time timestamp, length long, content binary",
    )
    manifest = spark.createDataFrame(
        [("b.csv", None, t - dt.timedelta(days=1)), ("b.csv", t, t - dt.timedelta(hours=1)),
         ("c.csv", t, t), ("c.csv", t, t), ("d.csv", t, t + dt.timedelta(days=1)), ("d.csv", t, t - dt.timedelta(days=9)),
         ("gone.csv", t, t)],
        "path string, source_modified_at timestamp, output_modified_at timestamp",
    )
    got = {r.path: r.reason for r in landing.select_changed_files(listing, manifest).collect()}
    assert got == {"a.csv": "new", "b.csv": "modified"}
