"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that links (a, b) reach from it; nodes without a link aren't listed.

    Alternates two steps that keep the components and shorten the paths: each
    node points its larger neighbours, then its smaller ones and itself, to the
    smallest node it knows. It ends when all point straight to their root.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    sign = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    before = sign(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(low, both.a == low.n).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("root"))
        small = large.join(low, large.a == low.n)
        small = small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(low.select("n", "root")).where("a <> b").distinct()
        edges = stored(small)
        after = sign(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
