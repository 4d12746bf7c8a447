"""Merkle manifest of a dataset: one root for all records, and for each record a proof that leads to it.

A record's leaf is a SHA-256 over its framed values. The leaves of a tree (the
records of one source) stand in order; every ``FANOUT`` consecutive nodes become
one parent, level by level, until one node is left: the subroot. The subroots,
ordered by tree, become the root in the same way.

Each level is an equijoin of the nodes with themselves. Index arithmetic gives a
node its run and its slot in it; it meets its siblings under the run's index, their
slots tell which stand before and behind it, and the node in slot zero emits the
parent. A run holds 16 nodes at most, so a tree with a third of all records spreads
like any other, and the rows stay where the join has put them. On the way down every node takes over its
parent's proof.

Rows: a null value is framed as ``-`` and so differs from an empty one. Null
trees come first, as do null positions; equal positions are ordered by leaf.
Repeated rows are leaves of their own. A tree with one record has that leaf as
its subroot. No rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.common import stored

FANOUT = 16
#: One entry a level: the hashes before and behind the node in its run, concatenated.
PATH = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """Hash of a record's values, each framed by its number of bytes so that no two records run together alike."""
    framed = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*(framed(v.cast("string")) for v in values))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def proof_digest(path: Column) -> Column:
    """Hash of all siblings along ``path``, from the leaf's to the root's, left to right."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (tree, hash, row) with their index from 0 within the tree and the tree's size.

    Rows are sorted over all partitions and counted by tree and partition; only these counts are added up.
    """
    order = ("tree", *order, "hash")
    placed = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.expr("sum(n) over (partition by tree order by part) - n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.expr("sum(n) over (partition by tree)").alias("size"))
    return placed.join(parts, ["tree", "part"]).select("tree", (F.col("place") + F.col("shift")).alias("index"), "size", "hash", "row")


def _with_siblings(nodes: DataFrame, asking: Column) -> DataFrame:
    """The ``asking`` nodes with their run and the hashes in the slots before and after theirs."""
    slot = F.pmod("index", F.lit(FANOUT))
    dealt = nodes.withColumns({"slot": slot, "run": ((F.col("index") - slot) / FANOUT).cast("long")}).repartition("tree", "run")
    siblings = dealt.select("tree", "run", F.struct("slot", "hash").alias("sibling"))
    found = dealt.where(asking).join(siblings, ["tree", "run"]).groupBy("tree", "run", "slot")
    found = found.agg(*(F.first(c).alias(c) for c in ("index", "size", "hash", "row")), F.sort_array(F.collect_list("sibling")).alias("all"))
    side = lambda keep: F.array_join(F.filter("all", keep)["hash"], "")
    before, after = side(lambda s: s["slot"] < F.col("slot")), side(lambda s: s["slot"] > F.col("slot"))
    return found.withColumns({"before": before, "after": after}).drop("all", "slot")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and all levels above them; each tree ends with one node."""
    levels, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        heads = _with_siblings(levels[-1].where("size > 1"), F.col("slot") == 0)
        parent = digest(F.col("before"), F.col("hash"), F.col("after")).alias("hash")
        size = F.ceil(F.col("size") / FANOUT).alias("size")
        levels.append(stored(heads.select("tree", F.col("run").alias("index"), size, parent, F.lit(None).cast("string").alias("row"))))
        most = -(-most // FANOUT)
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """row, hash, subroot, path and root of the lowest level; ``tops`` has the path and root of each tree's last node."""
    proven = None
    for nodes in reversed(levels):
        ends = nodes.where("size = 1").withColumn("subroot", F.col("hash")).join(tops, "tree")
        columns = ["tree", "index", "row", "hash", "subroot", "path", "root"]
        if proven is None:
            proven = ends.select(*columns)
            continue
        above = proven.select("tree", F.col("index").alias("run"), "subroot", F.col("path").alias("rest"), "root")
        inner = _with_siblings(nodes.where("size > 1"), F.lit(True)).join(above, ["tree", "run"])
        inner = inner.withColumn("path", F.concat(F.array(F.struct("before", "after")), "rest"))
        proven = inner.select(*columns).unionByName(ends.select(*columns))
    return proven


def manifest(records: DataFrame, tree: str, position: str, leaf: Column) -> DataFrame:
    """row (all columns of ``records``), leaf, subroot, root and path for each record.

    ``tree`` names the text column whose values have trees of their own, ``position``
    the column that orders them, ``leaf`` is each record's hash.
    """
    # null comes before the empty text
    name = F.coalesce(F.concat(F.lit("="), tree), F.lit(""))
    leaves = stored(records.select(name.alias("tree"), F.col(position).alias("position"), leaf.alias("hash"), F.struct("*").alias("row")))
    levels = _levels(_numbered(leaves, "position"))
    subroots = None
    for nodes in levels:
        ends = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("row"), "hash")
        subroots = ends if subroots is None else subroots.union(ends)
    upper = _levels(_numbered(subroots, "row"))
    end = upper[-1].select("tree", F.lit(None).cast(PATH).alias("path"), F.col("hash").alias("root"))
    end = end.withColumn("path", F.coalesce("path", F.array().cast(PATH)))
    tops = stored(_with_proofs(upper, end).select(F.col("row").alias("tree"), "path", "root"))
    return _with_proofs(levels, tops).select("row", F.col("hash").alias("leaf"), "subroot", "root", "path")
