"""Approximate nearest neighbours by permutation index.

A vector is represented by the order in which it sees its ``SEEN`` nearest of
``PIVOTS`` pivots. Index rows lie in blocks; each block posts its vectors in
inverted files, one per pivot, with the place the pivot takes. A query adds up
the footrule distance to every vector of a block over the inverted files of its
own pivots, and the ``RERANKED`` closest are ranked again by exact cosine.

Queries also come in blocks, so a task holds one block of each. Of equal vectors
only the first ``k + 1`` by id are indexed, as no further copy can be among the
nearest: a vector that fills a third of the table costs no more than any other.

Rows: vectors that are null, empty, zero or hold null or non-finite components
take no part, nor do rows without an id or with another number of components
than most. Ties go to the smaller id. Repeated rows count once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.common import read_table, stored

PIVOTS, SEEN = 512, 64
BLOCK_ROWS, BLOCK_QUERIES, RERANKED = 16_384, 1024, 3000


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that take part, as doubles, each once."""
    wide = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", wide.alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.dropDuplicates(["vec_id"])
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("embedding") == (width["width"] if width else 0))


def _units(column: pd.Series) -> np.ndarray:
    rows = np.stack(column.to_numpy()).astype(np.float64)
    return rows / np.abs(rows).max(axis=1, keepdims=True)


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    near = -(vectors @ pivots.T)
    seen = min(SEEN, len(pivots))
    some = np.argpartition(near, seen - 1, axis=1)[:, :seen]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest rows of ``index`` for each query but itself.

    Both tables hold vec_id and embedding, as ``usable`` returns them.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = index.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    index = stored(index)
    picked = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in picked], dtype=np.float64).reshape(len(picked), len(picked[0]["embedding"]) if picked else 0)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
    blocks, groups = 1 + index.count() // BLOCK_ROWS, 1 + queries.count() // BLOCK_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    side = lambda df, own, n, other, m: df.select(F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), "vec_id", "embedding").withColumn(other, every(m))

    def nearest(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id")
            ids, vectors, wanted = rows["vec_id"].to_numpy(), _units(rows["embedding"]), _units(asked["embedding"])
            lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            orders = _orders(vectors / lengths[:, None], pivots)
            seen = orders.shape[1]
            by_pivot = np.argsort(orders, axis=None, kind="stable")
            ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
            members, places = by_pivot // seen, (seen - by_pivot % seen).astype(np.float32)
            for query, vector, order in zip(asked["vec_id"], wanted, _orders(wanted, pivots), strict=True):
                # over two truncated orders, the footrule distance falls as this sum grows
                common = np.zeros(len(ids), dtype=np.float32)
                for place, pivot in enumerate(order):
                    posted = slice(ends[pivot], ends[pivot + 1])
                    common[members[posted]] += np.minimum(places[posted], seen - place)
                common[ids == query] = -1
                n = min(RERANKED, len(ids))
                best = np.sort(np.argpartition(-common, n - 1)[:n])
                best = best[ids[best] != query]
                cosines = np.einsum("ij,j->i", vectors[best], vector) / (lengths[best] * np.sqrt(np.einsum("i,i->", vector, vector)))
                top = np.lexsort((ids[best], -cosines))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best[top]], "score": cosines[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (
        side(index, "block", blocks, "group", groups)
        .groupBy("block", "group")
        .cogroup(side(queries, "group", groups, "block", blocks).groupBy("block", "group"))
        .applyInPandas(nearest, "query_id bigint, vec_id bigint, score double")
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = usable(read_table(spark, sf_dir, "embeddings"))
    return search(vectors, vectors.where("vec_id % 50 = 0"))
