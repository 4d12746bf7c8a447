"""The secret scan against Python's re, and what its ledger saves. All credentials here are made up for the tests."""

from __future__ import annotations

import re

from caudal.llm import secret_scan as ss

KEY, HEX = "AKIA" + "Z9" * 9, "0123456789abcdef" * 2
TEXTS = [
    (1, f'é🙂 token = "{HEX}" and PassWord:hunter2000, {KEY}'),
    (2, f'é🙂 token = "{HEX}" and PassWord:hunter2000, {KEY}'),
    (3, "secret=token: abcdefgh"),  # the short value takes the second keyword with it
    (4, "api_key='short' apikey=longer_value AKIA123 abcdef"),
    (5, None),
    (6, ""),
    (None, "secret: \n nothing"),
    (7, (HEX + " ") * 400 + "x" * 50_000),
    (7, "token=another1"),
]


def expected(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def scanned(spark, texts, ledger, rules=ss.RULES):
    df = spark.createDataFrame([(*t, "kept") for t in texts], "id long, text string, blob string")
    key = lambda r: (str(r[0]), r[1])
    return sorted(((r.id, [tuple(f) for f in r.findings]) for r in ss.scan(df, ledger, rules).collect()), key=key)


def test_spans_equal_a_plain_search(spark, tmp_path):
    want = sorted(((i, expected(text)) for i, text in TEXTS), key=lambda r: (str(r[0]), r[1]))
    assert scanned(spark, TEXTS, str(tmp_path / "ledger")) == want


def test_only_new_contents_and_new_rule_versions_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    texts = lambda rows: spark.createDataFrame(rows, "blob string, text string")
    first = texts([("a", f"token={HEX}"), ("b", "clean"), ("a", f"token={HEX}")])
    assert ss.extend(first, first, ledger) == 2
    assert ss.extend(first, first, ledger) == 0
    more = texts([("a", f"token={HEX}"), ("c", "clean too")])
    assert ss.extend(more, more, ledger) == 1
    stricter = (ss.RULES[0]._replace(version=2, least=40), *ss.RULES[1:])
    assert ss.extend(more, more, ledger, stricter) == 2
    added = ss._read(spark, ledger).where("version = 2")
    assert sorted((r.blob, r.rule, len(r.spans)) for r in added.collect()) == [("a", "assign", 0), ("c", "assign", 0)]


def test_old_findings_return_to_new_paths_and_old_versions_do_not_count(spark, tmp_path):
    ledger, text = str(tmp_path / "ledger"), "token=abcdefgh"
    assert scanned(spark, [(1, text)], ledger) == [(1, [(0, "assign", 14)])]
    assert scanned(spark, [(2, text)], ledger) == [(2, [(0, "assign", 14)])]
    stricter = (ss.RULES[0]._replace(version=2, least=9),)
    assert scanned(spark, [(2, text)], ledger, stricter) == [(2, [])]


def test_no_texts(spark, tmp_path):
    assert scanned(spark, [], str(tmp_path / "ledger")) == []
