"""Turns a document table into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it
as Parquet and hands it on. All stages but the last return the columns of the
documents they got. Labels come from ``sf_dir``, the tokenizer from the folder
in TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import mixing, near_duplicates, packing, repeats, toxicity
from caudal.llm.common import read_table, shared_folder, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that their nearest labelled examples call toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id"))))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, model, keep=("row",)).where("score < 0.5").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that occur earlier in the corpus."""
    text = repeats.as_text("kept")
    rest = repeats.without_repeats(docs).select("row", text.alias("rest"))
    changed = {"text": F.when(F.col("row")["text"].isNotNull(), F.col("rest")), "n_chars": F.length("rest").cast(docs.schema["n_chars"].dataType)}
    return rest.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until each source has its share of words."""
    sizes = mixing.sized(docs)
    targets = stored(mixing.shared_targets(sizes, weights=(3, 1, 2), share=1.5, cap=2))
    copies = mixing.mix(sizes, targets, cap=2).where("copies > 0")
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the documents' tokens out in training sequences; each piece holds its token ids."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
