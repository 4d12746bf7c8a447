"""One-to-one settlement, counted pairs, streamed transfer matches and proven balances against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from decimal import Decimal
from caudal.operators.balances import prove_balances
from caudal.operators.settlement import settle_transfers
from caudal.operators.transfers import transfer_pairs

SCHEMA = "row_hash string, bank_code string, transaction_date date, description string, debit_amount decimal(18,6), credit_amount decimal(18,6)"


def _ledger(spark, n, seed, amounts=("100", "100", "100.004", "250"), days=12, hot=0):
    """Invented movements; ``hot`` more have one amount and one day."""
    draw, day = random.Random(seed), dt.date(2024, 1, 1)
    rows = []
    for i in range(n + hot):
        debit, credit = draw.choice([(1, 0), (0, 1), (1, 1)]) if i < n else (i % 2, 1 - i % 2)
        amount, when = (Decimal(draw.choice(amounts)), day + dt.timedelta(draw.randrange(days))) if i < n else (Decimal(100), day)
        rows.append((f"{draw.getrandbits(64):016x}", draw.choice(["itau", "scotia", "bbva"]), when, "x", amount if debit else None, amount if credit else None))
    return spark.createDataFrame(rows, SCHEMA)


def _settled(pairs):
    debits, credits = {}, {}
    for p in sorted(pairs, key=lambda p: (p.lag_days, p.debit_date, p.debit_hash, p.credit_hash)):
        if p.debit_hash not in debits and p.credit_hash not in credits:
            debits[p.debit_hash], credits[p.credit_hash] = p.credit_hash, p.debit_hash
    return {("debit", p.debit_hash, debits.get(p.debit_hash)) for p in pairs} | {("credit", p.credit_hash, credits.get(p.credit_hash)) for p in pairs}


def test_settlement_equals_going_through_all_pairs(spark):
    for ledger in (_ledger(spark, 150, 1), _ledger(spark, 60, 2, hot=300), _ledger(spark, 0, 3)):
        found = settle_transfers(ledger).select("side", "row_hash", "partner_hash").collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == _settled(transfer_pairs(ledger).collect())


def test_a_missing_line_shows_at_the_next_balance(spark):
    draw, balance, lines = random.Random(4), Decimal(1000), [("a", 8, None, None, "1000")]
    for row in range(9, 60):
        debit, credit = (Decimal(draw.randrange(1, 9999)) / 100 * d for d in draw.choice([(1, 0), (0, 1)]))
        balance += credit - debit
        lines.append(("a", row, str(-debit) if debit else None, str(credit) if credit else "", str(balance) if row % 3 else "n/a"))
    prove = lambda rows: prove_balances(spark.createDataFrame(rows, "file_name string, row_number int, debito string, credito string, saldo string")).collect()
    whole = prove([*lines, ("no balance", 8, "1", None, None)])
    assert [(r.file_name, r.lines, r.difference, r.gap_rows) for r in whole] == [("a", 52, 0, [])]
    cut = prove([line for line in lines if line[1] != 30])[0]
    assert cut.gap_rows == [31] and abs(cut.difference) == Decimal((lines[22][2] or lines[22][3]).lstrip("-"))
    assert prove([]) == []
