"""Packs tokenised documents into training sequences of equal length.

A document's token ids, closed by an end id, are cut into pieces of ``LENGTH``;
full pieces are sequences of their own. What remains of each document goes,
longest first, into the first open sequence with enough room (first-fit
decreasing). A tournament tree over the open sequences' free room finds that
sequence in logarithmic time. Documents are dealt at random, but repeatably, to
groups that are packed on their own, so work spreads and memory stays bounded.

Rows: a null or empty text has only the end id. Null and repeated ``doc_id`` are
packed row by row. An empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table, stored

LENGTH = 1024
END_ID = 0
#: Documents in a group, about.
GROUP_DOCS = 4000
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 200_000
#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, `group` int, tie bigint"


def encoder(path: str) -> Callable[[str], bytes]:
    """Text to its token ids as little-endian unsigned 32-bit integers.

    ``path`` is a byte-level vocabulary whose ids follow the order of its merges,
    which lets the faster of two libraries do the merging. Tokens never cross the
    splits of a text, and the same words come again and again, so their ids are
    remembered. Words are found at single spaces; a text with longer gaps is
    encoded as a whole, as is one that holds a special token's string.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    specials = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    special = re.compile("|".join(map(re.escape, specials)) or r"(?!)").search
    long_gap = re.compile(r"\s \s|\s \Z|\0").search
    # the vocabulary writes each byte as a printable character: itself, or the next one from 256 on
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shown = {**{b: b for b in printable}, **dict(zip(range(256, 512), (b for b in range(256) if b not in printable), strict=False))}
    ranks = {bytes(shown[ord(c)] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in specials}
    merge = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found = array("I", merge(word)).tobytes()
            return found

    known = Known()

    def encode(text: str) -> bytes:
        if special(text):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if long_gap(text):
            return array("I", merge(text)).tobytes()
        # a space between words belongs to the word behind it
        return b"".join(map(known.__getitem__, text.replace(" ", "\0 ").split("\0")))

    return encode


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, groups: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``LENGTH`` ids; ``with_ids`` adds the ids themselves as little-endian bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        end = np.uint32(END_ID).tobytes()
        for batch in batches:
            rows = []
            for doc, text, group, tie in batch.itertuples(index=False):
                ids = encode(text) + end
                for at in range(0, len(ids), 4 * LENGTH):
                    piece = ids[at : at + 4 * LENGTH]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, group, tie, piece)[: 8 if with_ids else 7])
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "group", "tie", "ids"][: 8 if with_ids else 7])
            yield frame.astype({"doc_id": "Int64"})

    tie = F.xxhash64("doc_id", "text")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.pmod(tie, F.lit(groups)).cast("int").alias("group"), tie.alias("tie")).mapInPandas(
        cut, PIECES + (", ids binary" if with_ids else "")
    )


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items come longest first.

    ``room`` is a tournament tree: leaf i holds the free room of bin i, each inner
    node the larger of its two children.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i, need in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def _pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "tie", "doc_id", "start"], ascending=[False, True, True, True], kind="stable")
    bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), LENGTH)
    return pieces.assign(sequence_id=pieces["group"].to_numpy().astype("int64") * 2**32 + bins, offset=offsets)


def pack(pieces: DataFrame) -> DataFrame:
    """Adds ``sequence_id`` and the piece's ``offset`` in its sequence.

    Full pieces need no search: they take ids of their own below zero. Only
    remainders, at most one per document, reach a group's task.
    """
    full = F.col("length") == LENGTH
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"
    return alone.unionByName(pieces.where(~full).groupBy("group").applyInPandas(_pack_group, schema))


def packed(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    groups = 1 + docs.count() // GROUP_DOCS
    # kept, as full pieces and remainders are read apart from each other
    return pack(stored(tokenised_pieces(docs, tokenizer_path, groups, with_ids))).drop("group", "tie")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packed(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
