r"""Finds secrets in texts and remembers in a ledger what was scanned.

Every version of a text is addressed by the SHA-256 of its content (its blob).
The ledger, a Parquet folder, has a row for each blob and rule version that was
scanned, with the spans found, if any. A scan reads the ledger first and looks
only at pairs that it lacks: new contents under all rules, old ones under rules
that are new or have a new version. The findings are then joined back to all
paths that hold the blob, however many copies there are.

Ledger rows depend on blob and rule version alone. So a scan that broke off left
only right rows, and repeated ones do no harm.

Rows: a null text is the empty one and holds no secrets. Each row of the input,
repeated or not, returns once with its findings. No rows give no rows.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.membership import likely_among
from caudal.llm.common import read_table, shared_folder, stored, text_or_empty

LEDGER = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"
FINDINGS = "array<struct<start:int,kind:string,end:int>>"
#: Rows with the same content are dealt over so many keys when findings return to them.
SALT = 32


class Rule(NamedTuple):
    """A kind of secret: a match counts if its last group has ``least`` characters. A change of these needs a new version."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, "[0-9a-f]{24,}"),
)


def spans(text: Column, rule: Rule) -> Column:
    """(start, end) in code points, end exclusive, of the rule's matches from left to right."""
    found = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    # what lies between the matches tells where they are
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found(0).alias("match"), found(rule.group).alias("value"))
    steps = F.filter(parts, lambda p: p["match"].isNotNull())
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(steps, nothing, add)["spans"]).otherwise(nothing["spans"])


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER).parquet(ledger) if there else spark.createDataFrame([], LEDGER)


def extend(texts: DataFrame, blobs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> int:
    """Scans the pairs of ``blobs`` and ``rules`` that the ledger lacks and adds them to it; returns the number of contents read.

    ``texts`` has the columns blob and text and holds every blob.
    """
    known = _read(texts.sparkSession, ledger).select("blob", "rule", "version")
    keys = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    pairs = blobs.select("blob").distinct().select("blob", F.inline(keys))
    unseen = stored(pairs.join(known, ["blob", "rule", "version"], "left_anti").groupBy("blob").agg(F.collect_set("rule").alias("rules")))
    count = unseen.count()
    if count:
        once = likely_among(texts, unseen, "blob").groupBy("blob").agg(F.first("text").alias("text")).join(unseen, "blob")
        found = F.array(
            *(
                F.when(
                    F.array_contains("rules", r.name),
                    F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans")),
                )
                for r in rules
            )
        )
        once.select("blob", F.inline(F.array_compact(found))).write.mode("append").parquet(ledger)
    return count


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns of ``versions`` but text, with findings: an array of (start, kind, end), by start and then by the order of ``rules``."""
    blob = F.sha2(text_or_empty().cast("binary"), 256).alias("blob")
    paths = stored(versions.select(F.struct(*(c for c in versions.columns if c != "text")).alias("row"), blob))
    extend(versions.select(blob, text_or_empty().alias("text")), paths, ledger, rules)
    kinds = F.array(*(F.lit(r.name) for r in rules))
    current = " or ".join(f"rule = '{r.name}' and version = {r.version}" for r in rules)
    hits = _read(versions.sparkSession, ledger).where(current).where(F.size("spans") > 0).join(paths.select("blob").distinct(), "blob", "left_semi")
    hits = hits.dropDuplicates(["blob", "rule"]).select("blob", F.array_position(kinds, F.col("rule")).alias("kind"), F.inline("spans"))
    hits = hits.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("hits"))
    named = F.transform("hits", lambda h: F.struct(h["start"], F.get(kinds, (h["kind"] - 1).cast("int")), h["end"])).cast(FINDINGS)
    hits = hits.select("blob", named.alias("findings"), F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))).alias("salt"))
    salted = paths.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALT)).cast("int"))
    return salted.join(hits, ["blob", "salt"], "left").select("row.*", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets of each kind a document holds and where they are (kind:start:end), from a ledger that starts empty."""
    found = scan(read_table(spark, sf_dir, "documents").select("doc_id", "text"), f"{shared_folder(spark)}/secrets-{uuid.uuid4().hex}")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", *(count(r.name) for r in RULES), F.sha2(places.cast("binary"), 256).alias("base_sha256"), places.alias("spans"))
