"""Mixes document sources to token targets by entropy balancing.

Of all ways to weigh documents so that each source meets its token target, the
one closest to the original corpus (least relative entropy) gives a document of
``size`` words the rate ``exp(tilt * size)``, stopped at ``cap`` copies. The
tilt of each source solves a convex dual, found here by Newton steps that run
over a histogram of sizes per source. Rates become whole copies by carrying the
rounding error on from size to size, so a source's words meet its target almost
exactly, and the same input always gives the same copies.

Rows: a null source is a source of its own. A null or empty text has size 0 and
keeps one copy. Repeated rows count one by one. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.common import WORD, read_table, stored, text_or_empty

#: Newton or halving steps at most, and the relative distance to the target that ends them.
STEPS, CLOSE = 60, 1e-6
#: The smallest tilt that halving reaches.
TINY = 1e-9
#: Documents of one source and size that one task ranks; larger cells are split.
CELL_ROWS = 10_000
#: Sizes of one source over which one array carries the rounding error.
BLOCK_SIZES = 1024


def sized(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """source, size in words, the kept columns as struct ``row``, and a stable order among rows."""
    return docs.select(
        F.struct(*(docs[c] for c in keep or docs.columns)).alias("row"),
        "source",
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )


def shared_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """A target per source: ``share`` of all words dealt by repeating ``weights``, none above ``cap`` times its size.

    Sources are weighed in code-point order, null last. The sources that stop at
    their cap are those with the smallest cap per weight, so one pass in that
    order finds the level at which the rest share what is left.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    before = Window.orderBy("ratio", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights)).cast("int")))
        .withColumn("most", F.col("source_size") * float(cap))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        # the first source that isn't capped sets the level for all behind it
        .withColumn("level", F.min_by("level", F.when(F.col("ratio") > F.col("level"), F.col("ratio"))).over(every))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def tilts(cells: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """source and tilt: the solution of each source's dual, by Newton steps kept inside a shrinking bracket."""
    total = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("total"))
    state = total.join(targets.select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s"))).select(
        "source",
        "target",
        "total",
        # where every document has to reach the cap, one that holds for a single word does
        F.when(F.col("target") >= F.col("total") * cap, F.log(F.lit(float(cap)))).otherwise(0.0).alias("tilt"),
        (-F.log(F.greatest(F.col("total") / F.greatest("target", F.lit(1e-6)), F.lit(1.0)))).alias("low"),
        F.log(F.lit(float(cap))).alias("high"),
    )
    state = stored(state)
    for _ in range(STEPS):
        rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(cap)))
        words = F.col("n") * F.col("size") * rate
        sums = (
            cells.join(F.broadcast(state.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
            .groupBy("source", "target", "total", "tilt", "low", "high")
            .agg(F.sum(words).alias("got"), F.sum(F.when(rate < cap, words * F.col("size")).otherwise(0.0)).alias("slope"))
        )
        over = F.col("got") > F.col("target")
        step = F.col("tilt") - (F.col("got") - F.col("target")) / F.nullif("slope", F.lit(0.0))
        # halves the bracket by magnitude, as tilts of sources differ by powers of ten
        middle = F.when(
            F.col("target") > F.col("total"), F.sqrt(F.greatest("low", F.lit(TINY)) * F.greatest("high", F.lit(TINY)))
        ).otherwise(-F.sqrt(F.least("low", F.lit(-TINY)) * F.least("high", F.lit(-TINY))))
        done = F.abs(F.col("got") - F.col("target")) <= CLOSE * F.greatest("target", F.lit(1.0))
        state = stored(
            sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .select(
                "source",
                "target",
                "total",
                F.when(done, F.col("tilt"))
                .when((step > F.col("low")) & (step < F.col("high")), step)
                .otherwise(middle)
                .alias("tilt"),
                "low",
                "high",
                done.alias("done"),
            )
        )
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.drop("done")
    return state.select("source", "tilt")


def cell_copies(cells: DataFrame, solved: DataFrame, cap: int) -> DataFrame:
    """source, size, n and the copies that the n documents of this source and size get together."""
    rated = cells.join(F.broadcast(solved.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "size", "n", F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(cap))).alias("rate")
    )
    place = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("size"))) - 1
    blocks = (
        rated.withColumn("block", F.floor(place / BLOCK_SIZES))
        .groupBy("source", "block")
        .agg(F.sort_array(F.collect_list(F.struct("size", "n", "rate")), asc=False).alias("cells"))
    )

    def carry_on(state, cell):
        due = state["carry"] + cell["n"] * cell["rate"] * cell["size"]
        copies = F.greatest(F.lit(0), F.least(cell["n"] * cap, F.round(due / cell["size"]).cast("long")))
        return F.struct(
            (due - copies * cell["size"]).alias("carry"),
            F.concat(state["out"], F.array(F.struct(cell["size"].alias("size"), cell["n"].alias("n"), copies.alias("copies")))).alias("out"),
        )

    start = F.struct(F.lit(0.0).alias("carry"), F.expr("cast(array() as array<struct<size:bigint,n:bigint,copies:bigint>>)").alias("out"))
    return blocks.select("source", F.inline(F.aggregate("cells", start, carry_on)["out"]))


def mix(sizes: DataFrame, targets: DataFrame, cap: int = 2) -> DataFrame:
    """Adds ``copies`` (0 to ``cap``), ``source_size`` and ``target`` to the rows of ``sized``."""
    cells = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    shares = cell_copies(cells, tilts(cells, targets, cap), cap)
    parts = F.ceil(F.col("n") / CELL_ROWS)
    cell = Window.partitionBy("source", "size", "part")
    here = F.count("*").over(cell)
    extra = F.floor((F.col("copies") % F.col("n") * here + F.floor(F.col("n") / 2)) / F.col("n"))
    dealt = (
        sizes.join(
            shares.select(F.col("source").alias("s"), F.col("size").alias("z"), "n", "copies"),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")),
            "left",
        )
        .withColumn("part", F.coalesce(F.pmod("tie", parts), F.pmod("tie", F.lit(1024))))
        .withColumn("rank", F.row_number().over(cell.orderBy("tie")))
        .withColumn("copies", F.coalesce(F.floor(F.col("copies") / F.col("n")) + (F.col("rank") <= extra).cast("long"), F.lit(1)))
    )
    return dealt.join(F.broadcast(targets.withColumnRenamed("source", "t")), F.col("source").eqNullSafe(F.col("t"))).select(
        "row", "source", "size", "source_size", "target", "copies"
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus, weighed 3:1:2 by source, takes of each document."""
    sizes = sized(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    targets = stored(shared_targets(sizes, weights=(3, 1, 2), share=1.5, cap=2))
    return mix(sizes, targets).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
