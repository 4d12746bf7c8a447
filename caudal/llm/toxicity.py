"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Every word of the labelled examples is a term. Its weight is its inverse document
frequency, from all documents, times how surely it tells toxic examples from
others: the likelihood-ratio statistic G of its counts. No word is left out, so a
few labels or a rare insult are enough, while the many words that say nothing
about toxicity can't drown the few that do. A text's nearest examples vote, nearer
ones more, and are the evidence.

The nearest examples are exact. An inverted index is read in full for the rarer
terms. The ``COMMON`` most frequent ones are in nearly every example; for them the
index knows the largest value in each block of examples, and blocks whose bound
stays below the nearest examples found so far are skipped. Examples are ordered by
length, which makes the bounds tight. The examples are at
most ``EXAMPLES`` labelled rows with ``WORDS`` distinct words together, picked by a
hash of their ids, so the index can be sent to every task. Words are 64-bit hashes.

Rows: texts without any term, null and empty ones too, score as such examples
do on average. Labels that are null, or whose document is missing, are left out;
of repeated labels the toxic one counts. Without labels every score is 0.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table, stored

EXAMPLES, COMMON, NEIGHBOURS = 20_000, 512, 15
#: The examples have so many distinct words at most, each counted once per example: what the driver holds and sends out.
WORDS = 4_000_000
#: Words whose hashes a task remembers before it starts afresh; the frequent ones are soon back.
REMEMBERED = 100_000
#: Examples of one block, and blocks that each text meets first.
BLOCK, FIRST = 16, 8
#: Sums differ in their last digits, which must not part ties or close a block.
SLACK = 1e-5
#: Texts that are compared with the examples at once.
TOGETHER = 64
#: An example at cosine 1 weighs 1 / CLOSEST.
CLOSEST = 0.05

#: Everything in ASCII but letters and digits parts words.
_PARTS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


class Words:
    """Reads texts as distinct 64-bit word hashes with their counts; remembers hashes while there is room."""

    def __init__(self) -> None:
        self.hashes: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        found = self.hashes.get(word)
        if found is None:
            if len(self.hashes) >= REMEMBERED:
                self.hashes.clear()
            found = self.hashes[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little", signed=True)
        return found

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = (text or "").lower().encode("utf-8", "replace").translate(_PARTS).split()
        return np.unique(np.fromiter(map(self._hash, words), dtype=np.int64, count=len(words)), return_counts=True)


def places(words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Where each word stands in the sorted ``terms``; -1 for others."""
    if not len(terms):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[at] == words, at, -1)


class Neighbours:
    """Index over the labelled examples: of term t, ``examples[starts[t]:starts[t + 1]]`` hold it, with these ``values``.

    Terms are numbered by frequency, the most frequent first; ``numbers`` has the number of each of the sorted ``hashes``.
    """

    def __init__(
        self, hashes: np.ndarray, numbers: np.ndarray, weights: np.ndarray, ids: np.ndarray, toxic: np.ndarray, prior: float, postings: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> None:
        """``postings`` are the terms, examples and counts of all words in the examples, by term."""
        self.hashes, self.numbers, self.weights, self.ids, self.toxic, self.prior = hashes, numbers, weights, ids, toxic, prior
        term, self.examples, counts = postings
        values = counts * weights[term]
        lengths = np.sqrt(np.bincount(self.examples, values * values, minlength=len(ids)))
        self.values = (values / lengths[self.examples]).astype(np.float32)
        self.starts = np.r_[0, np.cumsum(np.bincount(term, minlength=len(hashes)))]

    @cached_property
    def common(self) -> np.ndarray:
        """The values of the first COMMON terms: for each block, a row a term and a column an example."""
        found = np.zeros((COMMON, -(-len(self.ids) // BLOCK) * BLOCK), dtype=np.float32)
        for t in range(min(COMMON, len(self.hashes))):
            here = slice(self.starts[t], self.starts[t + 1])
            found[t, self.examples[here]] = self.values[here]
        return np.ascontiguousarray(found.reshape(COMMON, -1, BLOCK).swapaxes(0, 1))

    @cached_property
    def block_max(self) -> np.ndarray:
        """The largest value of each common term in each block."""
        return np.ascontiguousarray(self.common.max(axis=2).T)

    @cached_property
    def words(self) -> Words:
        return Words()

    def cosines(self, texts: list[str | None]) -> np.ndarray:
        """Cosine of each text with each example, or 0 for examples in blocks that can't hold one of its nearest."""
        queries = np.zeros((len(texts), COMMON), dtype=np.float32)
        found = np.zeros((len(texts), len(self.common) * BLOCK), dtype=np.float32)
        for row, text in enumerate(texts):
            words, counts = self.words.counts(text)
            at = places(words, self.hashes)
            if (at >= 0).any():
                terms = self.numbers[at[at >= 0]]
                values = counts[at >= 0] * self.weights[terms]
                values /= np.sqrt(values @ values)
                often = terms < COMMON
                queries[row, terms[often]] = values[often]
                self._add_rare(found[row], terms[~often], values[~often].astype(np.float32))
        blocks = found.reshape(len(texts), -1, BLOCK)
        bounds = queries @ self.block_max + blocks.max(axis=2)
        few = min(FIRST, bounds.shape[1])
        first = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(first, np.argpartition(-bounds, few - 1, axis=1)[:, :few], True, axis=1)
        # what the most promising blocks hold is the least that others have to reach
        self._add_common(blocks, queries, first)
        most = min(NEIGHBOURS, few * BLOCK)
        best = np.where(first[:, :, None], blocks, 0).reshape(found.shape)
        least = np.partition(best, -most, axis=1)[:, -most]
        rest = ~first & (bounds >= least[:, None] - SLACK)
        self._add_common(blocks, queries, rest)
        blocks[~(first | rest)] = 0
        return found[:, : len(self.ids)]

    def _add_rare(self, found: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Adds the share of one text's rarer terms. The postings of many texts at once would take more memory than the index."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        np.add.at(found, self.examples[at], np.repeat(values, sizes) * self.values[at])

    def _add_common(self, found: np.ndarray, queries: np.ndarray, wanted: np.ndarray) -> None:
        """Adds the common terms' share to the ``wanted`` (text, block) cells of ``found``."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            rows = np.flatnonzero(wanted[:, block])
            found[rows, block] += queries[rows] @ self.common[block]

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[int], list[float]]]:
        """Score, nearest examples and their cosines of each text; nearest first, ties to the smaller position."""
        if not len(self.ids):
            yield from ((self.prior, [], []) for _ in texts)
            return
        most = min(NEIGHBOURS, len(self.ids))
        for start in range(0, len(texts), TOGETHER):
            found = self.cosines(texts[start : start + TOGETHER])
            least = np.partition(found, -most, axis=1)[:, -most] - SLACK
            for cosines, floor in zip(found, least.tolist(), strict=True):
                near = np.flatnonzero(cosines > max(floor, 0))
                close = np.minimum(cosines[near].astype(float).round(5), 1)
                order = np.argsort(-close, kind="stable")[:most]
                near, close = near[order], close[order]
                votes = close / (CLOSEST + 1 - close)
                # the prior has the weight of one example at a cosine of about a half
                yield float((votes @ self.toxic[near] + self.prior) / (votes.sum() + 1)), self.ids[near].tolist(), close.tolist()


def told_apart(with_word: np.ndarray, toxic_with_word: np.ndarray, n: int, toxic: int) -> np.ndarray:
    """G of each word: twice the log of how much likelier its counts are if it depends on toxicity than if it doesn't."""

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    found = np.zeros(len(with_word))
    for of_word, toxic_of_word in ((with_word, toxic_with_word), (n - with_word, toxic - toxic_with_word)):
        found += part(toxic_of_word, of_word * toxic / max(n, 1)) + part(of_word - toxic_of_word, of_word * (n - toxic) / max(n, 1))
    return np.maximum(2 * found, 0)


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and toxic of at most EXAMPLES labelled documents; only their ids and labels are broadcast."""
    some = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(EXAMPLES)
    )
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = Words()
    for batch in batches:
        found = [words.counts(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "tie": batch["tie"], "words": [w for w, _ in found], "counts": [n for _, n in found]})


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted word hashes occurs; behind them, the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = Words(), np.zeros(len(shared.value) + 1, dtype=np.int64)
        for batch in batches:
            found[-1] += len(batch)
            # one text at a time: as strings, a batch takes up to four times its bytes
            for text in batch.column("text"):
                at = places(words.counts(text.as_py())[0], shared.value)
                found[at[at >= 0]] += 1
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(found).astype(np.int32), "n": found[found > 0]})

    counts = docs.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms) + 1)
    found[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return found


def _bounded(examples: DataFrame) -> DataFrame:
    """The first examples, by a hash of their ids, that have WORDS distinct words together."""
    sizes = examples.select(F.xxhash64("doc_id").alias("place"), F.size("words").alias("n")).toArrow().sort_by("place")
    fit = np.searchsorted(np.cumsum(sizes["n"].to_numpy()), WORDS, side="right")
    return examples if fit == len(sizes) else examples.where(F.xxhash64("doc_id") < sizes["place"][int(fit)].as_py())


def fit(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """The index over labelled rows of ``docs``, with document frequencies of all of them."""
    examples = labelled_examples(docs, labels).withColumn("tie", F.xxhash64("text"))
    examples = stored(examples.mapInPandas(_counted, "doc_id bigint, toxic int, tie bigint, words array<bigint>, counts array<int>"))
    rows = _bounded(examples).withColumn("size", F.size("words")).toArrow()
    rows = rows.sort_by([(c, "ascending") for c in ("size", "doc_id", "tie")]).combine_chunks()
    toxic, ids = rows["toxic"].to_numpy().astype(float), rows["doc_id"].to_numpy()
    flat = lambda column: (pa.concat_arrays([c.flatten() for c in rows[column].chunks]) if len(rows) else pa.array([], pa.int64())).to_numpy()
    sizes = np.array(rows["words"].combine_chunks().value_lengths() if len(rows) else [], dtype=np.int64)
    hashes, term = np.unique(flat("words"), return_inverse=True)
    # the most frequent terms come first
    numbers = np.empty(len(hashes), dtype=np.int32)
    often = np.argsort(-np.bincount(term, minlength=len(hashes)), kind="stable")
    numbers[often] = np.arange(len(hashes), dtype=np.int32)
    term = numbers[term]
    order = np.argsort(term, kind="stable")
    term, example, counts = term[order], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order], flat("counts")[order]
    frequencies = document_frequencies(docs, hashes)
    told = told_apart(np.bincount(term, minlength=len(hashes)), np.bincount(term, toxic[example], minlength=len(hashes)), len(ids), toxic.sum())
    weights = (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1][often])) + 1) * (1 + told**1.5)
    silent = toxic[sizes == 0]
    prior = float((silent.sum() + toxic.sum() / max(len(ids), 1)) / (len(silent) + 1))
    return Neighbours(hashes, numbers, weights, ids, toxic, prior, (term, example, counts))


def score(docs: DataFrame, model: Neighbours, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns with ``score``, and the nearest examples and their cosines as evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, examples array<bigint>, cosines array<double>")
    def near(texts: pa.Array) -> pa.Array:
        # a few texts at a time: as strings, a batch would be in memory twice
        some = (texts.slice(at, TOGETHER).to_pylist() for at in range(0, len(texts), TOGETHER))
        found = [row for part in some for row in shared.value.score(part)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = {"score": pa.float64(), "examples": pa.list_(pa.int64()), "cosines": pa.list_(pa.float64())}
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    return docs.select(*keep, near("text").alias("near")).select(*keep, "near.*")


def held_out(doc_id):
    """Every fifth document by checksum of its id: its label is never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "examples", "cosines")
