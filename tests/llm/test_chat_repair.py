"""Chat repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from heapq import heappop, heappush

from caudal.llm import chat_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns):
    """Cost, audit and hash by Dijkstra's search, smallest (cost, audit) first. ``turns``: role, text, fault."""
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, state) in done:
            continue
        done.add((i, state))
        push = lambda c, edit, at, role, line: (state, role) in NEXT and heappush(heap, (cost + c, audit + edit, at, NEXT[state, role], (*out, line)))
        for role in ("user", "assistant"):
            push(2, "I", i, role[0], role + ":")
        if i < len(turns):
            role, text, fault = turns[i]
            heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                push(extra, "K", i + 1, role[:1], f"{role}:{text}")
                for other in ("user", "assistant"):
                    push(2 + extra, "R", i + 1, other[0], f"{other}:{text}")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def expected(turns):
    plain = [(role or "", text or "") for _, role, text in turns]
    found, numbers = faults(plain), [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *cheapest([(r, t, f) for (r, t), f in zip(plain, found)]))


def repaired(spark, chats):
    rows = [(conv, *turn, "extra") for conv, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in cr.repaired_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    return found


def test_random_chats_are_repaired_at_least_cost(spark):
    draw = random.Random(7)
    texts = ["yes.", "no", "why?", "", " \t", "Off, then on.", "é!", "cut off"]
    chats = {c: [(t, draw.choice(["system", "user", "assistant", "tool", "user", "assistant"]), draw.choice(texts) + " " * draw.randrange(2)) for t in range(0, draw.randrange(1, 14) * 2, 2)] for c in range(300)}
    assert repaired(spark, chats) == {c: expected(turns) for c, turns in chats.items()}


def test_nulls_and_repeated_rows(spark):
    chats = {
        None: [(0, "user", "hi."), (1, "assistant", "ho.")],
        1: [(None, None, None), (None, "user", "hi."), (3, "assistant", "ho."), (3, "assistant", "ho."), (9, "user", None)],
        2: [(0, "user", "cut"), (0, "user", "cut")],
        3: [(None, "user", " ")],
    }
    assert repaired(spark, chats) == {c: expected(turns) for c, turns in chats.items()}


def test_a_long_chat_streams(spark):
    turns = [(i, ("user", "assistant")[i % 2 if i % 97 else 0], f"{i}." if i % 11 else f"{i}") for i in range(3000)]
    assert repaired(spark, {5: turns}) == {5: expected(turns)}


def test_no_turns(spark):
    assert repaired(spark, {}) == {}
