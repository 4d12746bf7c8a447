"""Workbook statements: stored cells rendered to bronze text, then pivoted to rows.

Cells arrive one row per stored cell. Rendering is per cell, in JVM
expressions; rows are rebuilt with one aggregation
per (file, row), whose size is bounded by the sheet's column count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.normalize import drop_balance_rows
from caudal.sources.bronze import ITAU
from caudal.sources.statements import DEFAULT_LOAD_TIME

STATEMENT_SHEET = "Estado de Cuenta"
HEADER_ROW = 7


# Fractional digits that are tried before the double's own text is spelled out.
MAX_FRACTION_DIGITS = 17


def _without_exponent(text: Column) -> Column:
    """``1.25E-4`` as ``0.000125``: the point moves, the digits stay."""
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E-(\d+)$", i)
    zeros = F.repeat(F.lit("0"), part(4).try_cast("int") - 1)
    return F.when(text.contains("E-"), F.concat(part(1), F.lit("0."), zeros, part(2), F.regexp_replace(part(3), "^0$", ""))).otherwise(text)


def number_text(x: Column) -> Column:
    """Text of a numeric cell.

    Whole values give their integer digits (no fraction, no exponent); others
    give the shortest plain decimal that reads back as the same double, found
    by trying 1 to 17 fractional digits.
    """
    whole = F.when(x == 0, F.lit("0")).otherwise(F.format_string("%.0f", x))
    shortest = F.coalesce(
        *[
            F.when(F.format_string(f"%.{k}f", x).try_cast("double") == x, F.format_string(f"%.{k}f", x))
            for k in range(1, MAX_FRACTION_DIGITS + 1)
        ],
        _without_exponent(x.cast("string")),
    )
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string")).when(x == F.rint(x), whole).otherwise(shortest)


def cell_text(kind: Column, text: Column, number: Column, when: Column) -> Column:
    """Bronze text of a cell by its kind; empty and error cells give NULL."""
    midnight = F.date_format(when, "HH:mm:ss.SSSSSS") == "00:00:00.000000"
    return (
        F.when(kind == "text", text)
        .when(kind == "number", number_text(number))
        .when(
            kind == "datetime",
            F.when(midnight, F.date_format(when, "yyyy-MM-dd")).otherwise(F.date_format(when, "yyyy-MM-dd HH:mm:ss")),
        )
    )


def render_workbook_cells(cells: DataFrame) -> DataFrame:
    """Every cell with the text the bronze layer stores for it."""
    return cells.select(
        "file_name",
        "sheet_name",
        "row_number",
        "column_number",
        cell_text(F.col("cell_kind"), F.col("text_value"), F.col("number_value"), F.col("datetime_value")).alias("value"),
    )


def workbook_lines(cells: DataFrame, sheet: str = STATEMENT_SHEET) -> DataFrame:
    """Lines of the statement sheet of each workbook: file_name, row_number and the statement's columns as text.

    Rows above the header are skipped; the header row names the columns by
    position; each later row with at least one stored cell becomes a line.
    """
    rendered = render_workbook_cells(cells.filter(F.col("sheet_name") == sheet))
    header = (
        rendered.filter(F.col("row_number") == HEADER_ROW)
        .select("file_name", "column_number", F.lower(F.trim("value")).alias("name"))
        .filter(F.col("name").isin(*ITAU.columns))
        .groupBy("file_name", "name")
        .agg(F.min("column_number").alias("column_number"))
    )
    data = rendered.filter(F.col("row_number") > HEADER_ROW).join(header, ["file_name", "column_number"], "left")
    return data.groupBy("file_name", "row_number").agg(
        *[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in ITAU.columns]
    )


def workbook_rows(cells: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME, sheet: str = STATEMENT_SHEET) -> DataFrame:
    """Bronze itau rows from the lines of each workbook, without its balance lines."""
    out = workbook_lines(cells, sheet).select(
        *ITAU.columns,
        F.col("file_name").alias("_sdc_filename"),
        F.lit(ITAU.table).alias("_sdc_stream"),
        F.lit(load_time).cast("timestamp").alias("_sdc_batched_at"),
    )
    return drop_balance_rows(out)
