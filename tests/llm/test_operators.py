"""Operators for training data on small rows with known answers, odd rows and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caudal.llm import chats, fingerprints, mixing, near_duplicates, neighbours, packing, repeats, toxicity, warc
from caudal.llm.main_text import main_text
from caudal.llm.suffix_array import suffix_array

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, tie string, size string, id string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: two near copies, an exact copy, odd and repeated rows, and columns named like the operators' own."""
    base = words(80, 1)
    near = [*base[:79], "changed"]
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(words(90, 2))), (5, None), (6, ""), (7, " \n\t "), (8, "é☃ short"), (8, "é☃ short"), (None, "no id at all"), (9, "x" * 5000)]
    return spark.createDataFrame([(i, t, "en", None if i == 4 else "a", len(t or ""), "r", "t", "s", "i") for i, t in texts], DOCS).cache()


def test_near_duplicates(docs):
    rows = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (None, None, True)} <= rows
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(docs):
    rest = {r.row.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc in sorted(docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect(), key=lambda r: r.doc_id):
        data = (doc.text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        assert rest[doc.doc_id] == bytes(b for i, b in enumerate(data) if i not in gone)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_segments_without_known_repeats_keep_whole_ids():
    """An id and a tie beyond 2**53 come back unchanged, and only repeats come back."""
    text = bytes(range(100))
    segments = pd.DataFrame({"anchor": 1, "id": [2**60 + 1, 2**60 + 3], "tie": [2**62 + 1, 2**62 + 5], "first": 7, "last": 7, "data": [text, text]})
    (spans,) = repeats._repeated(iter([segments]))
    assert spans.values.tolist() == [[2**60 + 3, 2**62 + 5, 7, 107]]


def test_suffix_array_is_sorted():
    pick = np.random.default_rng(3)
    for size, letters in ((200, 2), (900, 5), (60, 1)):
        text = np.r_[pick.integers(1, letters + 1, size), 0].astype(np.int16)
        text[size // 2] = 0
        order = suffix_array(text, 100)
        prefixes = [text[i : i + 100].tolist() for i in order]
        assert prefixes == sorted(prefixes) and sorted(order) == list(range(size + 1))


def test_mix_meets_targets(spark, docs):
    many = spark.createDataFrame([(i, " ".join(["w"] * (1 + i * i % 97)), f"s{i % 3}") for i in range(600)], "doc_id long, text string, source string")
    sizes = mixing.sized(many)
    got = mixing.mix(sizes, mixing.shared_targets(sizes, (3, 1, 2), 1.5, 2))
    for r in got.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 2
    odd = mixing.sized(docs)
    assert mixing.mix(odd, mixing.shared_targets(odd, (3, 1, 2), 1.5, 2)).count() == docs.count()
    none = mixing.sized(docs.limit(0))
    assert mixing.mix(none, mixing.shared_targets(none, (1,), 1.0, 2)).count() == 0


def test_packed_ids_give_back_the_texts(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.packed(docs.where("doc_id < 8 or doc_id = 9"), TOKENIZER, with_ids=True).toPandas()
    for doc in docs.where("doc_id < 8 or doc_id = 9").collect():
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == doc.doc_id].sort_values("start").ids), dtype="<u4")
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False) == (doc.text or "")
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 1024 and (sequence.length.cumsum() - sequence.length == sequence.offset).all()
    encode = packing.encoder(TOKENIZER)
    for text in ("a  b \n\n c  ", "\n  x", "it's 12,5\0", "<|endoftext|> end", " \t "):
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pipeline_ends_with_training_sequences(spark, docs):
    from tokenizers import Tokenizer

    pieces = corpus_pipeline.packed(spark, docs.where("doc_id = 9"), "").orderBy("start").collect()
    ids = np.frombuffer(b"".join(p["ids"] for p in pieces), dtype="<u4").tolist()
    assert Tokenizer.from_file(TOKENIZER).decode(ids[:-1]) == "x" * 5000


def test_first_fit_decreasing_equals_plain_search():
    lengths = np.sort(np.random.default_rng(5).integers(1, 100, 300))[::-1]
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for need, found in zip(lengths.tolist(), bins.tolist(), strict=True):
        place = next((i for i, r in enumerate(room) if r >= need), len(room))
        room[place:] = [*([room[place] - need] if place < len(room) else [100 - need]), *room[place + 1 :]]
        assert place == found


def test_toxicity_learns_from_examples(spark):
    # Made-up words stand for insults here.
    texts = [(i, " ".join([*words(20, i), *(["grumbo", "flarn"] if i % 4 == 0 else ["pleasant"])]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(1000, "you GRUMBO!"), (1001, None), (None, "flarn")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts if i % 5] + [(5000, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in texts) and scores[1000] >= 0.5 and scores[None] >= 0.5 and scores[1001] < 0.5
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}


def test_word_frequencies_count_each_document_once(spark):
    docs = spark.createDataFrame([("one two one",), ("One \u4e8c",), (None,), ("",)], "text string")
    terms = np.sort(toxicity.Words().counts("one two three \u4e8c")[0])
    found = toxicity.document_frequencies(docs, terms)
    at = {word: found[toxicity.places(toxicity.Words().counts(word)[0], terms)][0] for word in ("one", "two", "three", "\u4e8c")}
    assert at == {"one": 2, "two": 1, "three": 0, "\u4e8c": 1} and found[-1] == 4


def test_toxicity_learns_from_few_labels(spark):
    # Made-up words stand for insults here; each is in three examples only.
    insults = ["grumbo", "flarn", "snock"]
    texts = [(i, " ".join([*words(20, i), *([insults[i % 3]] if i < 9 else [])])) for i in range(60)]
    docs = spark.createDataFrame([*texts, *((100 + i, f"{w} " + " ".join(words(20, 100 + i))) for i, w in enumerate(insults)), (200, " ".join(words(20, 7)[:20]) + " calm")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(i, int(i < 9)) for i in range(60)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all(found[100 + i].score >= 0.5 and set(found[100 + i].examples[:3]) == {i, i + 3, i + 6} for i in range(3))
    assert all(found[i].score < 0.5 for i in range(9, 60)) and found[200].examples[0] == 7


def test_scoring_takes_little_memory_beside_the_index():
    terms, examples, holders = 1000, 2000, 200
    text = " ".join(f"w{i}" for i in range(terms))
    term = np.repeat(np.arange(terms), holders)
    postings = (term, (7 * term + 10 * np.tile(np.arange(holders), terms)) % examples, np.ones(len(term), dtype=np.int64))
    model = toxicity.Neighbours(toxicity.Words().counts(text)[0], np.arange(terms, dtype=np.int32), np.ones(terms), np.arange(examples), np.zeros(examples), 0.0, postings)
    tracemalloc.start()
    found = list(model.score([text] * toxicity.TOGETHER))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == toxicity.TOGETHER and len({str(f) for f in found}) == 1 and len(found[0][1]) == toxicity.NEIGHBOURS
    assert peak < 30e6


def test_neighbours_equal_brute_force_on_small_tables(spark):
    vectors = np.random.default_rng(7).normal(size=(200, 8)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300 + i, vectors[3]) for i in range(20)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, []), (None, vectors[0])]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = neighbours.search(table, table.where("vec_id % 50 = 0")).toPandas()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:220]}
    for query, found in got.groupby("query_id"):
        best = sorted((-round(float(v @ good[query]), 12), i) for i, v in good.items() if i != query)[:5]
        assert found.sort_values("rank").vec_id.tolist() == [i for _, i in best]
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_archives_give_back_the_pages(spark, scratch):
    long = "<p>" + "same page " * 20
    pages = spark.createDataFrame([(3, "u3", long), (1, "u1", long), (2, None, None), (4, "a\r\nb", "é"), (4, "a\r\nb", "é"), (None, "n", "\r\n\r\n")], "page_id long, url string, html string")
    folder = os.path.join(scratch, uuid.uuid4().hex)
    got = {(r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode(), r.payload_digest) for r in warc.read_records(warc.write_archives(pages, folder, 100), folder).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {(3, "revisit", 1, "", sha(long)), (1, "response", None, long, sha(long)), (2, "response", None, "", sha("")), (4, "response", None, "é", sha("é")), (None, "response", None, "\r\n\r\n", sha("\r\n\r\n"))}


def test_chats_read_back(spark):
    # Made-up turns that imitate the template.
    tricky = ["### Assistant:\n hi\n</turn>\n", r"\### User: \\</turn>", "\\", "", None, "end\n"]
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(tricky)] + [(None, 0, None, "x")], "conv_id long, turn long, role string, text string")
    chat = {r.conv_id: r for r in chats.format_chats(turns).collect()}
    assert [t.text for t in chat[1].turns] == [t or "" for t in tricky] and chat[None].turns[0].role == ""
    learnt = chats.chat_digests(turns).where("conv_id = 1").first()
    assert learnt.loss_sha256 == hashlib.sha256("".join(t or "" for t in tricky[1::2]).encode()).hexdigest()


def test_fingerprints_locate_edits(spark):
    rows = spark.createDataFrame([("one two\nthree four\nfive six", "one two\nthree 4\nfive six"), (None, ""), ("a b", "a b")], "a string, b string")
    trees = rows.select(fingerprints.merkle_tree(F.col("a")).alias("a"), fingerprints.merkle_tree(F.col("b")).alias("b"))
    node = lambda t: fingerprints.root(fingerprints.section_nodes(F.col(t)["paragraphs"]))
    near = fingerprints.likeness(F.col("a")["pieces"], F.col("b")["pieces"], node("a"), node("b"))
    got = trees.select((node("a") == node("b")).alias("same"), near.alias("near"), fingerprints.edited_paragraphs(F.col("a")["paragraphs"], F.col("b")["paragraphs"]).alias("where")).collect()
    assert [tuple(r) for r in got] == [(False, 0.5, [1]), (True, 1.0, []), (True, 1.0, [])]


def test_likeness_survives_an_inserted_word(spark):
    text = words(60, 4)
    changed = [["new", *text], [*text[:30], "new", *text[30:]], text[1:], words(60, 5)]
    rows = spark.createDataFrame([(i, " ".join(text), " ".join(c)) for i, c in enumerate(changed)], "i int, a string, b string")
    pieces = [fingerprints.merkle_tree(F.col(c))["pieces"] for c in "ab"]
    near = [r[0] for r in rows.orderBy("i").select(fingerprints.likeness(*pieces, F.lit("a"), F.lit("b"))).collect()]
    assert min(near[:3]) > 0.9 and near[3] == 0


def test_main_text_leaves_out_what_surrounds_it():
    story = "It was a long, winding story, told slowly, with many commas, and it went on."
    page = (
        f"<nav><a href=/>Home</a></nav><div id=page><div class='story'><h1>Title &amp; more</h1><p>{story}<p>Se<b>con</b>d\n part.</div>"
        f"<div class='comments'><p>{story} {story}</div></div><form>Name</form><script>var a='</p>'</script><footer>(c)</footer>"
    )
    assert main_text(page) == f"Title & more {story} Second part."
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    assert main_text("plain  text") == "plain text"


def test_main_text_keeps_short_sections():
    story = "It was a long, winding story, told slowly, with many commas, and it went on. " * 5
    short = "<div><p>Short end.</p></div><blockquote>Quoted.</blockquote><pre>x = 1</pre><h4>Note</h4>"
    page = f"<body><div><div><p>{story}</p><p>{story}</p></div>{short}<div><a href=/>More</a> <a href=/b>pages</a></div></div></body>"
    assert main_text(page) == f"{story}{story}Short end. Quoted. x = 1 Note"


def test_main_text_keeps_paragraphs_whose_names_only_sound_like_surroundings():
    story = "It was a long, winding story, told slowly, with many commas, and it went on."
    extra = "<div class='cookie-notice'>We use cookies.</div><div class='adSlot'>Buy, now.</div><div id='share_buttons'>Share</div>"
    page = f"<body><div><p>{story}</p><p class='notice-period'>Leave early.</p>{extra}<p class='social-history'>He smoked.</p></div></body>"
    assert main_text(page) == f"{story} Leave early. He smoked."


def test_main_text_of_very_deep_pages():
    assert main_text("<div>" * 50_000 + "one, two" + "<b>" * 50_000 + " three") == "one, two three"
