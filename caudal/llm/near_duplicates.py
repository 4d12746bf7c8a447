"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation deals the shingles
to a circle of ``CIRCLE`` places; a second one, turned by one place more for each
coordinate, gives every coordinate of the signature as the smallest number that
a shingle meets. Documents that agree on a band of coordinates share a bucket.

Links are confirmed on the full sets. Documents with equal sets count as one.
In each bucket every document is first compared with one other, picked anew in
each round; documents already connected need no comparison. After the first round
the open documents move to new buckets, one for each of their rarest shingles, of
which similar sets always share one; so documents that only have common passages
part. What is left after that, the few outside a bucket's largest component, is
compared with the whole bucket: no link between components is lost, and groups of
thousands of copies don't turn into all their pairs.

Rows: null and empty texts, and texts without words, have no shingles and no
links. A text with fewer words than a shingle is one shingle. A null ``doc_id``
takes the component of its text but names none. Rows with equal ids are judged
each by its own text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.membership import likely_among
from caudal.llm.common import read_table, stored
from caudal.llm.graph import components

#: A pair at a similarity of 0.8 shares none of the bands about once in 80,000 times.
BANDS, BAND_ROWS = 48, 7
CIRCLE = 1 << 22
#: Comparisons with whole buckets start once they are this few for each entry in a bucket.
FEW, ROUNDS = 4, 6
#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED = 200_000
SEED = 20_240_601


class _WordHashes(dict):
    """64-bit hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def shingle_set(text: bytes, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    found = np.fromiter(map(hashes.__getitem__, text.lower().split()), dtype=np.uint64)
    if not len(found):
        return found
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ found[i : len(found) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _turned() -> np.ndarray:
    """Row i holds the numbers that a shingle at place i meets, one for each turn of the second permutation."""
    numbers = np.random.Generator(np.random.PCG64(SEED)).permutation(CIRCLE).astype(np.uint32)
    turns = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([numbers, numbers[: turns - 1]]), turns)


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    places = ((shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(42)).astype(np.int64)
    lowest = np.full(BANDS * BAND_ROWS, CIRCLE, dtype=np.uint32)
    for at in range(0, len(places), 1024):
        np.minimum(lowest, _turned()[places[at : at + 1024]].min(axis=0), out=lowest)
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in lowest.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        bands = (bands ^ column) * np.uint64(0x9E3779B97F4A7C15)
        bands ^= bands >> np.uint64(31)
    return bands.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, tie (a hash of the text), n_shingles, a digest of the shingle set (null without shingles) and its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(t, words, hashes) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "tie": batch["tie"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [signature_bands(s) if len(s) else None for s in sets],
                }
            )

    return _bytes(docs).mapInPandas(sketch, "doc_id bigint, tie bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _bytes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.xxhash64("text").alias("tie"))


def _node() -> Column:
    """What stands for a set: the smallest document that has it, told from other sets under the same id by its digest."""
    return F.struct("doc_id", F.hash("digest").alias("set")).alias("node")


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """node and shingles of the documents that stand for their sets."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(t, words, hashes) for t in batch["text"]]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests, "shingles": [s.view(np.int64) for s in sets]})

    ids = nodes.select("node.doc_id")
    wanted = likely_among(_bytes(docs), ids, "doc_id").join(ids, "doc_id", "left_semi")
    found = wanted.mapInPandas(build, "doc_id bigint, digest binary, shingles array<bigint>")
    # rows may have equal ids: each node stands for one of their sets
    found = found.select(_node(), "shingles")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets (node, n, shingles) may share at least ``percent`` of their union.

    Values that stand for several shingles of a set hide some that are shared. With
    whole hashes there are none, and the answer is exact.
    """
    a, b = (sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"in_{x}")) for x in "ab")
    hidden = F.least(F.col("n_a") - F.size("in_a"), F.col("n_b") - F.size("in_b"))
    both = pairs.join(a, "a").join(b, "b").withColumn("both", F.size(F.array_intersect("in_a", "in_b")) + hidden)
    return both.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, many: bool) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union.

    ``many`` pairs are first tried with 16 bits of each shingle, which moves a
    quarter and can't miss one.
    """
    pairs = stored(pairs)
    sets = likely_among(sets, pairs.select(F.explode(F.array("a", "b")).alias("node")), "node").withColumn("n", F.size("shingles"))
    if many:
        short = F.array_distinct(F.transform("shingles", lambda s: F.shiftright(s, 48).cast("smallint")))
        pairs = stored(_similar(pairs, sets.withColumn("shingles", short), percent))
    return _similar(pairs, sets, percent)


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """node, n, common, buckets and bucket: each set under those of its shingles that it must share one of with any similar set.

    Shingles are put in one order for all sets, those in the fewest sets first.
    Similar sets then share one of the first ``100 - percent`` percent and one
    more. Shingles that no other set has can't be shared, so they only take up
    places; ``common`` is the number of the others.
    """
    shingles = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle")
    shared = shared.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    shared = shared.withColumn("common", F.size("shared"))
    places = F.expr(f"n - ({percent} * n + 99) div 100 + 1 - (n - common)").cast("int")
    found = shared.withColumn("places", places).where("places > 0").withColumn("buckets", F.slice("shared", F.lit(1), F.col("places"))["shingle"])
    return found.select("node", "n", "common", "buckets", F.explode("buckets").alias("bucket"))


def _may_link(percent: int):
    """Whether sets of sizes n and n_a can be similar, if only ``common`` and ``common_a`` shingles of theirs are in other sets too."""
    most = F.least("common", "common_a")
    return 100 * most >= percent * (F.col("n") + F.col("n_a") - most)


def linked_sets(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """node and root for the nodes of ``classes`` (node, n, bands) that have a link."""
    posted = classes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    shared = stored(posted.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").drop("size"))
    sizes = classes.select("node", "n", F.col("n").alias("common"))
    members = stored(likely_among(posted, shared, "bucket").join(shared, "bucket").join(sizes, "node").withColumn("turn", F.pmod("bucket", F.lit(4))).withColumn("root", F.col("node")).withColumn("buckets", F.lit(None).cast("array<bigint>")))
    nodes = members.select("node").distinct()
    sets = stored(_sets(docs, nodes, words))
    links = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    roots = components(links)
    before = float("inf")
    for turn in range(ROUNDS + 1):
        parts = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        main = parts.groupBy("bucket").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main"))
        main = stored(main.where("all > most"))
        left = main.agg(F.sum((F.col("all") - F.col("most")) * F.col("all"))).first()[0] or 0
        if not left:
            break
        # buckets whose documents are all connected need no further look
        here = members.join(main.select("bucket", "main"), "bucket")
        if turn == 1:
            connected = here.select("node", "root").distinct()
            posted = _rarest(sets.join(connected, "node", "left_semi"), percent).join(connected, "node")
            members = stored(posted.withColumn("turn", F.pmod("bucket", F.lit(4))))
            continue
        last = turn == ROUNDS or left <= FEW * members.count() or (turn > 1 and left > before / 2)
        before = left
        if last:
            others = here.where("root <> main").select("bucket", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("common").alias("common_a"), F.col("buckets").alias("buckets_a"))
        else:
            pick = F.min(F.struct(F.xxhash64("node", F.col("turn") + 4 * turn), "node", "root", "n", "common"))
            others = here.groupBy("bucket").agg(pick.alias("p")).select(
                "bucket", F.col("p.node").alias("a"), F.col("p.root").alias("root_a"), F.col("p.n").alias("n_a"), F.col("p.common").alias("common_a"), F.lit(None).cast("array<bigint>").alias("buckets_a")
            )
        # a pair that meets in many buckets counts in the first of them
        once = F.coalesce(F.col("bucket") == F.array_min(F.array_intersect("buckets", "buckets_a")), F.lit(True))
        pairs = (
            here.join(others, "bucket")
            .where((F.col("root") != F.col("root_a")) & _may_link(percent) & once)
            .select(F.greatest("a", "node").alias("a"), F.least("a", "node").alias("b"))
            .distinct()
        )
        links = stored(links.union(_confirmed(pairs, sets, percent, many=last)))
        roots = stored(components(links))
        if last:
            break
        members = stored(here.drop("root", "main").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    return roots


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept, for each row of ``docs``."""
    rows = stored(sketches(docs, words))
    classes = rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    classes = stored(classes.select("digest", _node(), "n", "bands"))
    roots = linked_sets(docs, classes, words, percent)
    named = classes.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node")["doc_id"].alias("component"))
    return (
        rows.drop("bands")
        .join(named, "digest", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"), "tie")
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each component; of fully equal rows one stays."""
    order = (F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("tie"))
    kept = near_duplicates(docs, words, percent).where("kept").select(order[0], "tie")
    return docs.select(F.struct("*").alias("row"), *order).join(kept, ["id", "tie"], "left_semi").dropDuplicates(["id", "tie"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=4, percent=80).drop("tie")
