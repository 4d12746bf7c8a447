"""Web archives written behind an index and read back by byte ranges.

The index comes first: sizes of records follow from the pages alone, so every
record's archive, offset, length, URL and digest are known before a byte is
written. Spark's text writer then writes the archives in the same order, one
file per archive; a WARC record ends in two line ends, which the writer puts
between lines. Reading takes rows of the index, merges neighbouring byte ranges
of an archive into one read, and cuts the records out of it.

Of pages with equal payloads of at least ``MIN_REVISIT`` bytes, the one with the
smallest ``page_id`` is a response, the others are revisit records without a
payload that refer to it. Rows: null html is an empty payload; a null url leaves
its header out; line ends inside a url are percent-encoded. Repeated rows get
records of their own, and all rows with the smallest ``page_id`` are responses.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.common import read_table, shared_folder

MIN_REVISIT = 100
ARCHIVE_BYTES = 32 << 20
#: Records with no more than this between them are read at once, up to a range of RANGE_BYTES.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20
#: One task reads about this much of the archives.
TASK_BYTES = 4 * RANGE_BYTES
#: Says that a revisit record stands for a payload with the same digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: All records carry the time of one capture, so that the same pages give the same archives.
CAPTURED = "2000-01-01T00:00:00Z"
END = "\r\n\r\n"

INDEX = "page_id bigint, archive int, offset bigint, length bigint, url string, payload_digest string, payload_bytes bigint, record_type string, refers_to bigint"
READ = "page_id bigint, url string, payload_digest string, payload_bytes bigint, record_type string, refers_to bigint, payload binary"


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def record_header() -> Column:
    """Header of a page's record, from its columns in the index."""
    revisit = F.col("record_type") == "revisit"
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        _line("WARC-Date", F.lit(CAPTURED)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _line("X-Payload-Length", F.col("payload_bytes")),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
        F.lit("\r\n"),
    )


def _pages(pages: DataFrame, archives: int) -> DataFrame:
    html = F.coalesce("html", F.lit(""))
    return pages.select(
        "page_id",
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html.cast("binary"), 256).alias("payload_digest"),
        F.pmod(F.xxhash64("page_id"), F.lit(archives)).cast("int").alias("archive"),
    )


ORDER = ("archive", "page_id", "payload_digest", "url")


def build_index(pages: DataFrame, archives: int) -> DataFrame:
    """One row per page: where its record will lie and what it will hold."""
    rows = _pages(pages, archives).drop("html")
    first = (
        rows.where(F.col("payload_bytes") >= MIN_REVISIT)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    revisit = F.col("page_id") != F.col("first")
    sized = (
        rows.join(first, "payload_digest", "left")
        .withColumn("record_type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")))
        .withColumn("refers_to", F.when(revisit, F.col("first")))
    )
    length = F.octet_length(record_header()) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")) + len(END)
    before = Window.partitionBy("archive").orderBy(*ORDER[1:]).rowsBetween(Window.unboundedPreceding, -1)
    sized = sized.withColumn("length", length.cast("long"))
    return sized.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(*(x.split()[0] for x in INDEX.split(", ")))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``folder``/index and ``folder``/archives and returns the stored index."""
    spark = pages.sparkSession
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    archives = 1 + total // archive_bytes
    build_index(pages, archives).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # revisits are marked by rows without a page that travel to the same archive, so pages move once and need no join
    marks = index.where("record_type = 'revisit'").select("page_id", "payload_digest", "archive", "refers_to").distinct()
    rows = _pages(pages, archives).unionByName(marks.withColumn("mark", F.lit(True)), allowMissingColumns=True)
    same = Window.partitionBy("archive", "page_id", "payload_digest")
    revisit = F.col("refers_to").isNotNull()
    (
        rows.repartition(archives, "archive")
        .withColumn("refers_to", F.max("refers_to").over(same))
        .where("mark is null")
        .withColumn("record_type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")))
        .withColumn("record", F.concat(record_header(), F.when(revisit, F.lit("")).otherwise(F.col("html"))))
        .sortWithinPartitions(*ORDER)
        .select("archive", "record")
        .write.partitionBy("archive")
        .option("lineSep", END)
        .text(f"{folder}/archives")
    )
    return index


def _ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of index rows, sorted by offset, whose records one read covers."""
    start = 0
    offsets, ends = rows["offset"].to_numpy(), (rows["offset"] + rows["length"]).to_numpy()
    for i in range(1, len(rows) + 1):
        if i == len(rows) or offsets[i] - ends[i - 1] > GAP_BYTES or ends[i] - offsets[start] > RANGE_BYTES:
            yield rows.iloc[start:i]
            start = i


def _parse(record: bytes) -> tuple:
    head, _, payload = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", head.decode()))
    page = lambda name: int(m[1]) if (m := re.match(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    payload = payload[: int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), digest, int(fields["X-Payload-Length"]), fields["WARC-Type"], page("WARC-Refers-To"), payload


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that rows of the index point to, in coalesced byte-range reads; checks each response's digest."""
    spark = index.sparkSession
    files = (
        spark.read.format("binaryFile").load(f"{folder}/archives").select("path", F.regexp_extract("path", r"archive=(\d+)", 1).cast("int").alias("archive"))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path, rows in batch.groupby("path"):
                store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
                with store.open_input_file(name) as archive:
                    for run in _ranges(rows.sort_values("offset")):
                        at = int(run["offset"].iloc[0])
                        data = archive.read_at(int((run["offset"] + run["length"]).iloc[-1]) - at, at)
                        cut = [_parse(data[o - at : o - at + n]) for o, n in zip(run["offset"], run["length"], strict=True)]
                        frame = pd.DataFrame(cut, columns=[x.split()[0] for x in READ.split(", ")], dtype=object)
                        yield frame if payloads else frame.assign(payload=None)

    # the index is small beside what it points to, so its own size says nothing about the tasks needed
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (
        index.select("archive", "offset", "length")
        .join(F.broadcast(files), "archive")
        .repartitionByRange(tasks, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .select("path", "offset", "length")
        .mapInPandas(read, READ)
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages in a new shared folder and returns what the archives hold."""
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    index = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_records(index, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
