r"""Renders conversations in a chat template from which every turn can be read back.

A turn is rendered as ``### Role:``, its text and ``</turn>``, each on a line of
its own. A text may hold such control strings itself. Each turn is therefore
parsed again after rendering; if what comes back isn't the text, a backslash goes
before every control string in it (one more, where backslashes stand there
already), and reading takes one away. The parser is a regular expression without
choices: a control string counts only without a backslash before it.

Rows: turns are ordered by ``turn``, then role and text; repeated rows are turns
of their own. A null text is empty, a null role is an empty role. A null
``conv_id`` is a conversation of its own. One conversation becomes one string,
so it has to fit into one value of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLE = r"[A-Za-z0-9.*_+%-]*"
CONTROL = rf"(?:### {ROLE}:|</turn>)"
#: A whole rendered turn: its role and its text.
TURN = rf"(?s)(?<!\\)### ({ROLE}):\n(.*?)\n(?<!\\)</turn>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*)({CONTROL})", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{CONTROL})", "$1")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(":\n"), text, F.lit("\n</turn>\n"))


def parsed(formatted: Column) -> Column:
    """Array of (role, text, loss_start, loss_length) of the turns in a rendered string.

    The loss mask covers the escaped text of the assistant's turns: the span is
    null for other roles. Spans count code points from 0.
    """
    turns = F.transform(
        F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)),
        lambda t: F.struct(
            F.url_decode(F.regexp_extract(t, rf"^### ({ROLE}):\n", 1)).alias("role"),
            F.regexp_replace(t, rf"^### {ROLE}:\n|\n</turn>\n\z", "").alias("raw"),
            F.length(t).alias("whole"),
        ),
    )
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), unescape(t["raw"]).alias("text"), F.length(t["raw"]).alias("inside"), t["whole"].alias("whole")))


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and the turns read back from it; fails on a conversation that doesn't come back identical."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    plain = rendered(role, text)
    back = parsed(plain)
    same = (F.size(back) == 1) & (F.get(back, 0)["text"] == text)
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.when(same, plain).otherwise(rendered(role, escape(text))).alias("piece"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "piece"))).alias("source"))
        .withColumn("formatted", F.array_join(F.col("source")["piece"], ""))
        .withColumn("turns", parsed(F.col("formatted")))
        .withColumn(
            "formatted",
            F.when((F.col("turns")["text"] == F.col("source")["text"]) & (F.col("turns")["role"] == F.col("source")["role"]), F.col("formatted")).otherwise(
                F.raise_error(F.concat(F.lit("conversation doesn't read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
            ),
        )
        .select("conv_id", "formatted", "turns")
    )


def loss_spans(turns: Column) -> Column:
    """(start, length) in code points of each assistant text inside the formatted string."""
    tail = len("\n</turn>\n")
    ends = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + t["whole"]).alias("at"),
            F.when(
                t["role"] == LEARNT_ROLE,
                F.concat(s["spans"], F.array(F.struct((s["at"] + t["whole"] - tail - t["inside"]).alias("start"), t["inside"].alias("length")))),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
    )
    return ends["spans"]


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the learnt text, both read back from the formatted string."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    chats = format_chats(turns).withColumn("loss_spans", loss_spans(F.col("turns")))
    learnt = learnt_text(F.col("formatted"), F.col("loss_spans"))
    return chats.withColumn("learnt", learnt).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        sha(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
