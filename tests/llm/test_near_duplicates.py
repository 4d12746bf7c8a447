"""Near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from caudal.llm.near_duplicates import near_duplicates, one_of_each


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    size = min(words, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def components(rows, words, percent):
    """(doc_id, text) to the smallest id that links reach."""
    sets = [shingles(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return [smallest.get(find(i)) for i in range(len(rows))]


def corpus():
    """Copies with ever more changed words, documents around one common passage, and repeated ids."""
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(3000)}"
    passage = [word() for _ in range(60)]
    rows = []
    for doc in range(12):
        text = [word() for _ in range(120)]
        for _ in range(draw.randrange(1, 14)):
            rows.append(" ".join(text))
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = word()
    rows += [" ".join(passage + [word() for _ in range(draw.randrange(4, 30))]) for _ in range(60)]
    rows += [None, "", " \t", "one", "ONE", "one two", "É é", "é é"]
    draw.shuffle(rows)
    # every tenth id stands for two texts
    return [(i - (i % 10 == 1), text) for i, text in enumerate(rows)] + [(None, rows[0])]


def test_components_equal_those_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, text, "kept") for i, text in rows], "doc_id long, text string, node string")
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_duplicates(docs, words=4).collect())
    want = sorted((str(i), len(shingles(text, 4)), str(i if not shingles(text, 4) else c)) for (i, text), c in zip(rows, components(rows, 4, 80)))
    assert found == want
    left = [tuple(r)[:2] for r in one_of_each(docs, words=4).collect()]
    assert len(left) == len(set(left)) and {i for i, _ in left} >= {c for c in components(rows, 4, 80) if c is not None}
