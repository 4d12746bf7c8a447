"""Removes passages that repeat anywhere in a corpus, byte for byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or before it in the same document.

Equal strings have to meet in one task without sending all text there. Every
string of ``LENGTH`` bytes has an anchor, the place in it whose short gram hashes
lowest, and equal strings have equal anchors. The strings around an anchor form a
short segment. Segments are compared by digest first, inside each task and then
by anchor: all but the earliest of equal ones are repeats as a whole. Only where
an anchor has different segments does their text move, once each, and a suffix
array shows which strings they share. Segments of anchors with very many different
ones are cut into single strings first, which spread by their own hashes.

Rows: null and empty texts have nothing to remove. Null ids count as the largest.
Rows with equal ids are ordered by a hash of their texts; fully equal rows are
one document and get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caudal.llm.common import read_table
from caudal.llm.suffix_array import equal_to_previous, suffix_array

LENGTH, GRAM = 100, 16
#: Segments of anchors with more different ones are cut into single strings.
FREQUENT = 20_000
#: Bytes of segments that go into one suffix array, about.
SHARD_BYTES = 4 << 20
#: Bytes of a document that are searched for anchors at once; a place has to fit into the low bits of a key.
STRETCH = 1 << 23
PLACE = np.uint64((1 << 24) - 1)
#: An odd number and its inverse modulo 2**64: the base of the segments' digests.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, digest of the segment, first and last start of each run of neighbouring strings with a common anchor."""
    parts = []
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        piece = np.ascontiguousarray(data[at : at + STRETCH + LENGTH - 1])
        words = np.ndarray(shape=(len(piece) - 7,), dtype="<u8", buffer=piece, strides=(1,))
        grams = words[: len(piece) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams = (grams ^ words[GRAM - 8 :][: len(grams)]) * np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        keys = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width = LENGTH - GRAM + 1
        # smallest key in each window: the lower of a block's tail and the next block's head
        blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
        blocks[: len(keys)] = keys
        blocks = blocks.reshape(-1, width)
        heads = np.minimum.accumulate(blocks, axis=1).ravel()
        tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keys) - width + 1
        lowest = (np.minimum(tails[:count], heads[width - 1 : width - 1 + count]) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        last = np.r_[first[1:], count] - 1
        # a polynomial over the segment's grams, from sums up to each place
        sums = np.cumsum(np.r_[np.uint64(0), grams * np.cumprod(np.full(len(grams), BASE, dtype=np.uint64))])
        digests = (sums[last + width] - sums[first]) * np.cumprod(np.full(count, INVERSE, dtype=np.uint64))[first]
        parts.append((grams[lowest[first]].view(np.int64), digests.view(np.int64), first + at, last + at))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, dtype=np.int64),) * 4


def keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """The columns behind id (null: the largest) and tie, which order documents and tell different ones apart."""
    return docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("tie"), *columns)


RUN = "anchor bigint, digest bigint, id bigint, tie bigint, first bigint, last bigint, known boolean"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of all texts; those whose segment came before in the same batch are known repeats, neighbours joined into one."""
    names = [x.split()[0] for x in RUN.split(", ")]
    for batch in batches:
        batch = batch[batch["data"].str.len() >= LENGTH].sort_values(["id", "tie"]).drop_duplicates(["id", "tie"])
        if not len(batch):
            continue
        found = [anchored_runs(np.frombuffer(data, dtype=np.uint8)) for data in batch["data"]]
        owner = np.repeat(np.arange(len(found)), [len(anchors) for anchors, *_ in found])
        rows = pd.DataFrame(dict(zip(("anchor", "digest", "first", "last"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
        rows = rows.assign(id=batch["id"].to_numpy()[owner], tie=batch["tie"].to_numpy()[owner])
        known = rows.duplicated(["anchor", "digest"]).to_numpy()
        goes_on = known[1:] & known[:-1] & (owner[1:] == owner[:-1])
        joined = rows[known & ~np.r_[False, goes_on]].assign(last=rows["last"].to_numpy()[known & ~np.r_[goes_on, False]], digest=0, known=True)
        yield rows[~known].assign(known=False)[names]
        # nothing is left to compare for these, so they spread by document
        yield joined.assign(anchor=joined["id"] ^ joined["first"])[names]


SEGMENT = "anchor bigint, id bigint, tie bigint, first bigint, last bigint, data binary"
KNOWN, TEXT, SINGLE = 0, 1, 2


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts around anchors whose segments differ; known repeats come without text."""
    for batch in batches:
        rows = []
        for doc, tie, data, kinds, anchors, firsts, lasts in batch.itertuples(index=False):
            for first, last, kind, anchor in sorted(zip(firsts.tolist(), lasts.tolist(), kinds.tolist(), anchors.tolist(), strict=True)):
                if kind == KNOWN:
                    # a repeat that goes on where the last one ended belongs to it
                    start = rows.pop()[3] if rows and rows[-1][5] is None and rows[-1][1:3] == (doc, tie) and rows[-1][4] == first - 1 else first
                    rows.append((doc ^ start, doc, tie, start, last, None))
                elif kind == TEXT:
                    rows.append((anchor, doc, tie, first, last, data[first : last + LENGTH]))
                else:
                    for i in range(first, last + 1):
                        text = data[i : i + LENGTH]
                        rows.append((int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True), doc, tie, i, i, text))
        yield pd.DataFrame(rows, columns=[x.split()[0] for x in SEGMENT.split(", ")])


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor, in frames that hold whole anchors and about SHARD_BYTES of text."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["data"].str.len().sum())
        if size >= SHARD_BYTES:
            rows = pd.concat(held, ignore_index=True)
            open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]
            yield rows[~open_anchor]
            held = [rows[open_anchor]]
            size = int(held[0]["data"].str.len().sum())
    if held:
        yield pd.concat(held, ignore_index=True)


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """id, tie, start and end of the bytes in each segment that repeat earlier ones."""
    names = ["id", "tie", "start", "end"]
    for shard in _shards(batches):
        known = shard[shard["data"].isna()]
        spans = [known.assign(start=known["first"], end=known["last"] + LENGTH)[names]]
        rows = shard[shard["data"].notna()].sort_values(["id", "tie", "first"])
        again = rows.duplicated(["anchor", "data"])
        # fully equal rows of the input bring the same segment twice
        repeats = rows[again & ~rows.duplicated(["id", "tie", "first"], keep="first")]
        spans.append(repeats.assign(start=repeats["first"], end=repeats["last"] + LENGTH)[names])
        rows = rows[~again]
        rows = rows[rows.duplicated("anchor", keep=False)]
        if len(rows):
            data = np.frombuffer(b"".join(x + b"\0" for x in rows["data"]) + bytes(8), dtype=np.uint8)
            sizes = rows["data"].str.len().to_numpy() + 1
            begins = np.cumsum(sizes) - sizes
            symbols = data[: len(data) - 8].astype(np.int16) + 1
            symbols[begins + sizes - 1] = 0
            whole = np.ones(len(symbols), dtype=bool)  # strings that end inside their segment
            for back in range(LENGTH):
                whole[begins + sizes - 1 - back] = False
            order = suffix_array(symbols, LENGTH)
            order = order[whole[order]]
            same = equal_to_previous(data, order, LENGTH)
            groups = np.flatnonzero(~same)
            earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.r_[groups, len(order)]))
            late = np.sort(order[order != earliest])
            if len(late):
                breaks = np.flatnonzero(np.diff(late) > 1) + 1
                first, last = late[np.r_[0, breaks]], late[np.r_[breaks - 1, len(late) - 1]]
                owner = np.searchsorted(begins, first, side="right") - 1
                at = rows["first"].to_numpy()[owner] - begins[owner]
                spans.append(pd.DataFrame({"id": rows["id"].to_numpy()[owner], "tie": rows["tie"].to_numpy()[owner], "start": first + at, "end": last + at + LENGTH}))
        yield pd.concat(spans)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """id, tie and the unordered, overlapping spans (start, end) of bytes that repeat earlier text, for documents of ``keyed``."""
    same = Window.partitionBy("anchor", "digest").orderBy("id", "tie", "first")
    runs = (
        docs.mapInPandas(_runs, RUN)
        .repartition("anchor")
        .withColumn("again", F.col("known") | (F.rank().over(same) > 1))
        .withColumn("different", F.count(F.when(~F.col("again"), 1)).over(Window.partitionBy("anchor")))
        .where("again or different > 1")
        .withColumn("kind", F.when(F.col("again"), KNOWN).when(F.col("different") <= FREQUENT, TEXT).otherwise(SINGLE))
    )
    run = F.struct("kind", F.when(F.col("again"), 0).otherwise(F.col("anchor")).alias("anchor"), "first", "last")
    around = runs.groupBy("id", "tie").agg(F.collect_set(run).alias("runs"))
    parts = [F.col("runs")[x].alias(x) for x in ("kind", "anchor", "first", "last")]
    segments = docs.join(around, ["id", "tie"]).select("id", "tie", "data", *parts).mapInPandas(_segments, SEGMENT)
    spans = segments.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_repeated, "id bigint, tie bigint, start bigint, end bigint")
    return spans.groupBy("id", "tie").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _cut(data: bytes, spans) -> tuple[bytes, int]:
    """What is left of a text without the spans, and how many stretches were cut out."""
    kept, at, cuts, end = [], 0, 0, -1
    for start, stop in sorted((s["start"], s["end"]) for s in spans):
        if start > end:
            kept.append(data[at:start])
            cuts += 1
        end = at = max(end, stop)
    return b"".join([*kept, data[at:]]), cuts


def without_repeats(docs: DataFrame) -> DataFrame:
    """The bytes that stay of each row's text (``kept``), n_bytes, n_spans, and the row itself as struct ``row``.

    In ``row``, texts other than null are left empty. Both joins with the texts
    read the same columns, so that Spark shuffles the texts once for the two. The
    texts are cut after the last join: behind a Python function Spark would shuffle
    them again.
    """

    @F.pandas_udf("kept binary, n_spans bigint")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(d, 0) if s is None else _cut(d, s) for d, s in zip(data, spans, strict=True)], columns=["kept", "n_spans"])

    texts = keyed(docs, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    found = texts.join(repeated_spans(texts), ["id", "tie"], "left").dropDuplicates(["id", "tie"])
    light = F.struct(*(F.when(docs[c].isNotNull(), "").alias(c) if c == "text" else docs[c] for c in docs.columns))
    rows = keyed(docs, light.alias("row")).join(found, ["id", "tie"])
    return rows.select("row", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "spans").alias("cut")).select("row", "n_bytes", "cut.*")


@F.pandas_udf(StringType())
def as_text(kept: pd.Series) -> pd.Series:
    """Bytes as text, without characters that were cut in two."""
    return kept.map(lambda data: data.decode("utf-8", "ignore"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once strings of 100 bytes that occur earlier are gone."""
    rest = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return rest.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
