"""Statement CSV files from the landing listing into bronze rows.

The listing (``path, modification_time, length, content``) is what Spark's
``binaryFile`` source yields for a landing folder, so the same code serves a
batch listing table and a stream of arriving files. Each file is decoded and
split into lines inside the task that holds it (no shuffle); lines are parsed
with the JVM CSV parser (``from_csv``), and columns are picked by their
normalised header names, so column order and extra columns do not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.sources.bronze import BankSpec

# Accented letters and their plain forms, for header-name normalisation.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñç"
PLAIN = "aaaaaaeeeeiiiiooooouuuunc"

DEFAULT_LOAD_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

# A comma and the field behind it: in double quotes, where a doubled quote stands for one, or up to the next comma.
_FIELD = r',(?:"[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'


def parse_fields(line: Column) -> Column:
    """Array of a line's comma-separated, double-quote-quoted fields, however
    many. Empty fields are NULL; other text is kept exactly."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))
    text = lambda f: F.substring(f, F.lit(2), F.length(f))
    plain = lambda f: F.replace(F.substring(f, F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(r'(?s)^,".*"$') & (F.length(f) > 2), plain(f)).otherwise(F.nullif(text(f), F.lit(""))))


def normalise_header(name: Column) -> Column:
    """Trimmed, lower-cased, accent-free header name with underscores for spaces."""
    return F.replace(F.translate(F.lower(F.trim(name)), ACCENTED, PLAIN), F.lit(" "), F.lit("_"))


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def landing_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Listing of the files under ``landing_root`` (the folder holding
    ``landing/``), shaped like the statement listing: ``path`` relative to
    the root, ``modification_time``, ``length`` and raw ``content``.

    Spark's ``binaryFile`` source reads each file as one row, in parallel.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root.rstrip("/"))
    return raw.select(
        F.regexp_extract("path", r"(landing/.*)$", 1).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def bank_files(listing: DataFrame, spec: BankSpec) -> DataFrame:
    """Listing rows of the bank's landing folder with its exact file suffix."""
    return listing.filter(F.col("path").startswith(spec.landing_prefix) & F.col("path").endswith(spec.file_suffix))


def file_lines(files: DataFrame, spec: BankSpec) -> DataFrame:
    """One row per file with its header fields and its data lines.

    Columns: ``path``, ``header`` (normalised names), ``missing`` (required
    names the header lacks) and ``lines`` (non-empty lines after the header).

    Parsed fields come out of a generator (``explode``), so later filters and
    projections refer to plain columns and never re-run the parser.
    """
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "^\ufeff", "")
    split = files.select("path", F.split(text, "\r?\n").alias("_lines"))
    header_line = F.try_element_at("_lines", F.lit(spec.preamble_lines + 1))
    per_file = split.select(
        "path",
        F.filter(F.slice("_lines", F.lit(spec.preamble_lines + 2), F.size("_lines")), lambda x: x != "").alias("lines"),
        F.explode(F.array(parse_fields(header_line))).alias("names"),
    )
    required = F.array(*[F.lit(c) for c in spec.columns])
    with_header = per_file.select("path", "lines", F.transform("names", normalise_header).alias("header"))
    return with_header.withColumn(
        "missing", F.filter(required, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)))
    )


def statement_rows(files: DataFrame, spec: BankSpec, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> tuple[DataFrame, DataFrame]:
    """Bronze rows of the bank's files, and the files rejected for their header.

    Returns ``(rows, rejected)``; ``rejected`` has ``path`` and ``missing``
    (array of required field names the header lacks).
    """
    parsed = file_lines(bank_files(files, spec), spec)
    rejected = parsed.filter(F.size("missing") > 0).select("path", "missing")
    good = parsed.filter(F.size("missing") == 0)
    # A file arrives as one value, so it is split into lines in one task;
    # the lines are then spread by (path, line number) before parsing, so a
    # file holding a large share of all rows is parsed by many tasks.
    lines = good.select("path", "header", F.posexplode("lines").alias("_pos", "line")).repartition("path", "_pos")
    exploded = lines.select("path", "header", F.explode(F.array(parse_fields(F.col("line")))).alias("fields"))
    cols = [
        F.try_element_at("fields", F.array_position("header", c).cast("int")).alias(c)
        for c in spec.columns
    ]
    rows = exploded.select(
        *cols,
        file_name(F.col("path")).alias("_sdc_filename"),
        F.lit(spec.table).alias("_sdc_stream"),
        F.lit(load_time).cast("timestamp").alias("_sdc_batched_at"),
    )
    if spec.preamble_lines:
        rows = rows.filter(F.col("fecha").isNotNull())
    return rows, rejected


def loaded_files(files: DataFrame, spec: BankSpec, rows: DataFrame) -> DataFrame:
    """Per file that passed header validation: stream, file name and the
    number of rows it loaded (0 for a valid file without data lines)."""
    good = file_lines(bank_files(files, spec), spec).filter(F.size("missing") == 0)
    counts = rows.groupBy("_sdc_filename").agg(F.count(F.lit(1)).cast("long").alias("rows_loaded"))
    return (
        good.select(file_name(F.col("path")).alias("_sdc_filename"))
        .join(counts, "_sdc_filename", "left")
        .select(
            F.lit(spec.table).alias("_sdc_stream"),
            "_sdc_filename",
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        )
    )


def rejected_files_report(rejected: DataFrame) -> DataFrame:
    """Quarantine form of header rejections: path and comma-joined missing fields."""
    return rejected.select("path", F.array_join("missing", ",").alias("missing_fields"))
