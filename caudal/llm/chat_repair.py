r"""Repairs the structure of conversations at the least cost.

A conversation has an optional system turn and then pairs of a user's and an
assistant's turn, or no turn at all. Its turns are parsed with the LR tables of
that grammar. Where a turn doesn't fit, the parser goes on with all ways to mend
it: keep, change the role, delete, or insert an empty turn. The ways share a
graph-structured stack. What may follow depends on the top of a stack alone, so
of stacks with equal tops only the one with the smallest (cost, audit) goes on,
the audit being the initials of its edits.

The beginning that all stacks agree on is settled: it goes into the result's hash
and is forgotten. So a conversation streams through its task in sorted order, and
its length costs no memory but one letter of audit for each edit.

Rows: turns are ordered by ``turn``, null first, then role and text. A null role or
text is an empty one. Repeated rows are duplicates, which are deleted. A null
``conv_id`` is a conversation of its own. No rows give no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.common import text_or_empty

# chat: (empty) | turns | s turns;  turns: pair | turns pair;  pair: u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
#: State: the symbol that is complete there and its number of parts.
REDUCE = {4: ("turns", 1), 6: ("pair", 2), 7: ("turns", 2)}
GOTO = {(0, "pair"): 4, (1, "pair"): 4, (3, "pair"): 7, (5, "pair"): 7, (0, "turns"): 3, (1, "turns"): 5}
ACCEPT = {0, 3, 5}

DELETE = 3
REROLE = INSERT = 2
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}
#: Edits that wait until it is tried to settle them.
PENDING = 256

Stack = tuple[int, ...]


@lru_cache(maxsize=None)
def after(stack: Stack, role: str) -> Stack | None:
    """The stack once a turn with this initial is read, or nothing where the grammar has no place for it."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        symbol, parts = REDUCE[stack[-1]]
        stack = stack[:-parts]
        stack += (GOTO[stack[-1], symbol],)
    return stack


class Repair:
    """The stacks of one conversation while its turns arrive."""

    def __init__(self) -> None:
        self.tops: dict[int, tuple[int, str, Stack]] = {0: (0, "", (0,))}
        self._insert()
        self.waiting: deque[tuple[str, str]] = deque()
        self.settled: list[str] = []
        self.stack: Stack = (0,)
        self.hash, self.first = hashlib.sha256(), True

    @staticmethod
    def _push(tops: dict, cost: int, audit: str, stack: Stack | None) -> bool:
        if stack is None or (stack[-1] in tops and tops[stack[-1]][:2] <= (cost, audit)):
            return False
        tops[stack[-1]] = (cost, audit, stack)
        return True

    def _insert(self) -> None:
        found = list(self.tops.values())
        while found:
            cost, audit, stack = found.pop()
            for role in ROLES:
                new = after(stack, role)
                if self._push(self.tops, cost + INSERT, audit + "I", new):
                    found.append(self.tops[new[-1]])

    def add(self, role: str, text: str, unusable: bool, truncated: bool) -> None:
        tops: dict[int, tuple[int, str, Stack]] = {}
        for cost, audit, stack in self.tops.values():
            self._push(tops, cost + DELETE, audit + "D", stack)
            if not unusable:
                self._push(tops, cost + truncated * TRUNCATED, audit + "K", after(stack, role[:1]))
                for other in ROLES:
                    self._push(tops, cost + REROLE + truncated * TRUNCATED, audit + "R", after(stack, other))
        self.tops = tops
        self._insert()
        self.waiting.append((role, text))
        if len(self.waiting) % PENDING == 0:
            self._settle(os.path.commonprefix([audit for _, audit, _ in self.tops.values()]))

    def _settle(self, audit: str) -> None:
        """Carries out edits that no stack can change any more."""
        for edit in audit:
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                continue
            if edit != "K":
                role = next(name for initial, name in ROLES.items() if after(self.stack, initial))
            self.stack = after(self.stack, role[:1])
            self.hash.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
            self.first = False
        self.settled.append(audit)
        self.tops = {top: (cost, rest[len(audit) :], stack) for top, (cost, rest, stack) in self.tops.items()}

    def end(self) -> tuple[int, str, str]:
        """Cost, audit and the hash of the repaired turns (``role:text`` lines)."""
        cost, audit, _ = min(self.tops[top][:2] + (top,) for top in ACCEPT & self.tops.keys())
        self._settle(audit)
        return cost, "".join(self.settled), self.hash.hexdigest()


RESULT = pa.schema(
    [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)
LEGAL = {"su", "ua", "au"}


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a partition whose rows are sorted by conversation and turn."""
    current, report, repair = None, None, None
    lowest = highest = last = None
    turns = 0

    def finish() -> dict:
        report["gaps"] = highest - lowest + 1 - turns if turns else 0
        report["cost"], report["audit"], report["repaired_sha256"] = repair.end()
        return report

    for batch in batches:
        done = []
        for conv_id, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if report is None or conv_id != current:
                if report is not None:
                    done.append(finish())
                current, repair, last = conv_id, Repair(), None
                report = {"conv_id": conv_id, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                lowest, highest, turns = None, None, 0
            if turn is not None and turn != highest:
                lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
            if fault:
                report[fault] += 1
            report["illegal"] += last is not None and last + role[:1] not in LEGAL
            last = role[:1]
            repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        if done:
            yield pa.RecordBatch.from_pylist(done, RESULT)
    if report is not None:
        yield pa.RecordBatch.from_pylist([finish()], RESULT)


def repaired_chats(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a hash of the repaired turns for each conversation of ``turns`` (conv_id, turn, role, text).

    The first fault of a turn counts: blank, duplicate (role and text came before) or truncated (no full stop,
    exclamation or question mark at its end). gaps are turn numbers that are missing in between, illegal are
    neighbours whose roles can't follow each other.
    """
    rows = turns.select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate"))
    return rows.mapInArrow(_repaired, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
