"""File sources checked against straightforward Python readers."""

from __future__ import annotations

import csv
import datetime as dt
import os
import unicodedata
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from caudal.sources import landing, workbooks
from caudal.sources.bronze import BBVA, ITAU, SCOTIA
from caudal.sources.statements import loaded_files, statement_rows

LISTING_SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _norm(name: str) -> str:
    s = unicodedata.normalize("NFD", name.strip().lower())
    return "".join(ch for ch in s if unicodedata.category(ch) != "Mn").replace(" ", "_")


def python_rows(files, spec):
    """Reference reader: the csv module over each file's decoded lines."""
    out, rejected = Counter(), set()
    for path, content in files:
        if not (path.startswith(spec.landing_prefix) and path.endswith(spec.file_suffix)):
            continue
        text = content.decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
        lines = text.replace("\r\n", "\n").split("\n")
        if len(lines) <= spec.preamble_lines:
            rejected.add(path)
            continue
        header = [_norm(h) for h in next(csv.reader([lines[spec.preamble_lines]]))]
        if any(c not in header for c in spec.columns):
            rejected.add(path)
            continue
        for line in lines[spec.preamble_lines + 1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            rec = {h: (v if v != "" else None) for h, v in reversed(list(zip(header, fields)))}
            row = tuple(rec.get(c) for c in spec.columns)
            if spec.preamble_lines and row[spec.columns.index("fecha")] is None:
                continue
            out[row + (path.rsplit("/", 1)[-1],)] += 1
    return out, rejected


def _listing_rows(source_dir):
    con = duckdb.connect()
    return con.execute(f"select path, content from '{source_dir}/statement_files.parquet'").fetchall()


@pytest.mark.parametrize("spec", [SCOTIA, BBVA], ids=["scotia", "bbva"])
def test_statement_files_match_python_reader(spark, sf01, spec):
    files = [(p, bytes(c)) for p, c in _listing_rows(sf01)]
    want, want_rejected = python_rows(files, spec)
    listing = spark.read.parquet(f"{sf01}/statement_files.parquet")
    rows, rejected = statement_rows(listing, spec)
    got = Counter(tuple(r[c] for c in spec.columns) + (r["_sdc_filename"],) for r in rows.collect())
    assert got == want
    assert {r.path for r in rejected.collect()} == want_rejected


def _made_up_listing(spark):
    # Statement files made up for the test: BOM, CRLF, quoted commas and
    # quotes, reordered and extra columns, a missing column, a blank line.
    scotia_ok = "﻿Fecha,Suc,Descripción,Comprobante,Débito,Crédito,Fecha Valor,Extra\r\n" \
                '05/03/2024,001,"PAGO, ""ONLINE""",0000001,"-1250,50",,05/03/2024,zz\r\n' \
                "06/03/2024,002,  spaced  ,0000002,,15,06/03/2024,\r\n\r\n"
    scotia_missing = "Fecha,Suc,Descripcion,Comprobante,Debito,Credito\n01/01/2024,001,X,1,2,\n"
    scotia_other_ext = "Suc,Fecha,Fecha Valor,Descripcion,Comprobante,Debito,Credito\n001,01/01/2024,01/01/2024,Y,1,,3\n"
    bbva = "Movimientos\nTitular: ****\nPeriodo,56\n\nMoneda: UYU\n" \
           "FECHA,Concepto,Referencia,Debito,Credito,Saldo\n" \
           '03/09/2023,PAGO,B1,322.59,,"3,948,829.00"\n,,,,,\n04/09/2023,COBRO,B2,,"1,234.56",10.00\n'
    bbva_empty = "a\nb\nc\nd\ne\nfecha,concepto,referencia,debito,credito,saldo\n"
    t = dt.datetime(2025, 1, 1)
    rows = [
        ("landing/scotia/debito/a.csv", t, 0, bytearray(scotia_ok.encode())),
        ("landing/scotia/debito/b.csv", t, 0, bytearray(scotia_missing.encode())),
        ("landing/scotia/debito/c.CSV", t, 0, bytearray(scotia_other_ext.encode())),
        ("landing/bbva/debito/d.csv", t, 0, bytearray(bbva.encode())),
        ("landing/bbva/debito/e.csv", t, 0, bytearray(bbva_empty.encode())),
    ]
    return rows, spark.createDataFrame(rows, LISTING_SCHEMA)


def test_made_up_statement_files(spark):
    rows, listing = _made_up_listing(spark)
    files = [(p, bytes(c)) for p, _, _, c in rows]
    for spec in (SCOTIA, BBVA):
        want, want_rejected = python_rows(files, spec)
        got_rows, rejected = statement_rows(listing, spec)
        got = Counter(tuple(r[c] for c in spec.columns) + (r["_sdc_filename"],) for r in got_rows.collect())
        assert got == want
        assert {r.path for r in rejected.collect()} == want_rejected
    scotia, _ = statement_rows(listing, SCOTIA)
    first = scotia.filter(F.col("comprobante") == "0000001").first()
    assert first.descripcion == 'PAGO, "ONLINE"' and first.credito is None and first.debito == "-1250,50"
    assert scotia.filter(F.col("comprobante") == "0000002").first().descripcion == "  spaced  "
    bbva_rows, _ = statement_rows(listing, BBVA)
    loads = {r._sdc_filename: r.rows_loaded for r in loaded_files(listing, BBVA, bbva_rows).collect()}
    assert loads == {"d.csv": 2, "e.csv": 0}


def python_cell_text(kind, text, number, when):
    if kind == "text":
        return text
    if kind == "number":
        if number is None:
            return None
        if float(number).is_integer():
            return str(int(number))
        r = repr(float(number))
        if "e" in r:
            from decimal import Decimal
            r = format(Decimal(r), "f")
        return r
    if kind == "datetime":
        if when is None:
            return None
        if when.time() == dt.time(0):
            return when.strftime("%Y-%m-%d")
        return when.strftime("%Y-%m-%d %H:%M:%S")
    return None


def test_workbook_cells_render_like_python(spark, data_dir):
    src = os.path.join(data_dir, "sf0.1", "itau_cells.parquet")
    cells = spark.read.parquet(src)
    got = {(r.file_name, r.sheet_name, r.row_number, r.column_number): r.value for r in workbooks.render_workbook_cells(cells).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"select file_name, sheet_name, row_number, column_number, cell_kind, text_value, number_value, datetime_value from '{src}'").fetchall()
    want = {(f, s, r, c): python_cell_text(k, t, n, w) for f, s, r, c, k, t, n, w in rows}
    assert got == want


def test_made_up_number_cells(spark):
    values = [1500.0, -3.0, 12.5, 1234.56, 0.1, 1e-7, 123456789.125, 2.675, -0.0, 1e20, 3611262.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(workbooks.number_text(F.col("x")).alias("t")).collect()]
    assert got == [python_cell_text("number", None, v, None) for v in values]


def test_workbook_rows_match_pivot(spark, data_dir):
    src = os.path.join(data_dir, "sf0.1", "itau_cells.parquet")
    cells = spark.read.parquet(src)
    got = Counter(tuple(r[c] for c in ITAU.columns) + (r._sdc_filename,) for r in workbooks.workbook_rows(cells).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"select file_name, row_number, column_number, cell_kind, text_value, number_value, datetime_value "
        f"from '{src}' where sheet_name = 'Estado de Cuenta'"
    ).fetchall()
    header, data = {}, {}
    for f, r, c, k, t, n, w in rows:
        v = python_cell_text(k, t, n, w)
        if r == 7 and v is not None and v.strip().lower() in ITAU.columns:
            header.setdefault(f, {}).setdefault(v.strip().lower(), c)
            header[f][v.strip().lower()] = min(header[f][v.strip().lower()], c)
        elif r > 7:
            data.setdefault((f, r), {})[c] = v
    want = Counter()
    for (f, r), byc in data.items():
        names = header.get(f, {})
        row = tuple(byc.get(names[c]) if c in names else None for c in ITAU.columns)
        concepto = row[1]
        if concepto is not None and (concepto.endswith("SALDO ANTERIOR") or concepto.endswith("SALDO FINAL")):
            continue
        want[row + (f,)] += 1
    assert got == want


def test_empty_listing_fails(spark):
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    manifest = spark.createDataFrame([], "path string, source_modified_at timestamp, output_modified_at timestamp")
    with pytest.raises(landing.EmptyListingError):
        landing.select_changed_files(empty, manifest)


def test_landing_folder_reads_like_the_listing(spark, scratch):
    from caudal.sources.statements import landing_listing

    rows, listing = _made_up_listing(spark)
    root = os.path.join(scratch, "landing-root")
    for path, _, _, content in rows:
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(bytes(content))
    from_folder = landing_listing(spark, root)
    assert sorted(r.path for r in from_folder.collect()) == sorted(p for p, *_ in rows)
    for spec in (SCOTIA, BBVA):
        a, _ = statement_rows(from_folder, spec)
        b, _ = statement_rows(listing, spec)
        assert sorted(a.drop("_sdc_batched_at").collect()) == sorted(b.drop("_sdc_batched_at").collect())
