"""The dataset manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from caudal.llm import manifest as mf

SCHEMA = "id long, source string, text string, path int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))


def tree(nodes):
    """Root and, for each node, its siblings from the bottom up."""
    siblings, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + mf.FANOUT, len(nodes))) for k in range(0, len(nodes), mf.FANOUT)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    siblings[m] += "".join(nodes[j] for j in run if j != i)
        nodes, members = [sha(*(nodes[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return nodes[0], siblings


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    grown = []
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        grown.append((ordered, *tree([leaf(r) for r in ordered])))
    root, upper = tree([subroot for _, subroot, _ in grown])
    return [
        (str(row[0]), leaf(row), subroot, root, sha(own + above))
        for (ordered, subroot, siblings), above in zip(grown, upper)
        for row, own in zip(ordered, siblings)
    ]


def manifest(spark, rows):
    return mf.manifest(spark.createDataFrame(rows, SCHEMA), "source", "id", mf.record_digest(F.col("id"), F.col("text")))


def check(spark, rows):
    found = manifest(spark, rows).select(F.coalesce(F.col("row.id").cast("string"), F.lit("None")), "leaf", "subroot", "root", mf.proof_digest(F.col("path")))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows))


def test_trees_of_all_sizes_with_nulls_ties_and_a_clashing_column(spark):
    hot = [(i, "hot", f"text {i}", i) for i in range(600)]
    odd = [(None, "hot", "no id", 0), (None, None, None, 0), (7, None, "é", 0), (1, "", "", 0), (5, "z", "tie", 0), (5, "z", "other", 0), (5, "z", "tie", 0)]
    many = [(i, f"s{i % 40}", "x", 0) for i in range(60)]
    check(spark, hot + odd + many)


def test_one_record_is_its_own_root(spark):
    check(spark, [(1, "a", "text", 0)])


def test_no_records(spark):
    assert manifest(spark, []).collect() == []


def test_only_the_recorded_leaf_folds_to_the_root(spark):
    proven = manifest(spark, [(i, "ab"[i % 2], "same", 0) for i in range(50)])
    folded = proven.select((mf.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("kept"), (mf.fold(F.sha2(F.lit(b"x"), 256), F.col("path")) == F.col("root")).alias("forged"))
    assert {tuple(r) for r in folded.collect()} == {(True, False)}
