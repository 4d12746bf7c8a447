"""Settles transfers one to one: each debit with at most one credit of another bank.

The transfer rule links a debit with every equal credit of the following days.
Here pairs are settled in the order of their lag, debit date, debit hash and
credit hash, each unless one of its members is settled already.

Pairs with different lags are settled in turn. At one lag, a debit of a given
amount and day competes only with those of the same amount and day, for credits
of one later day. So each amount and day is settled on its own, however often an
amount occurs, and no list of all pairs is made: debits go by in the order of
their hashes and take the first free credit of another bank.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.transfers import TRANSFER_WINDOW_DAYS, cents, transfer_key_pairs
from caudal.sources.checkpoints import stored

KEY = ["bank_code", "transaction_date", "amount"]


def _members(ledger: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Movements that the transfer rule links on one side."""
    keys = pairs.select(*(F.col(c).alias(k) for c, k in zip((f"{side}_bank", f"{side}_date", "amount"), KEY))).distinct()
    money = F.col(f"{side}_amount")
    rows = ledger.where(money > 0).select("row_hash", "bank_code", "transaction_date", cents(f"{side}_amount").alias("amount"))
    return rows.join(keys, KEY, "left_semi").select(F.lit(side).alias("side"), "row_hash", *KEY)


def _take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds partner_hash to rows sorted by amount, day, side (credits first) and hash."""
    cell, free = None, {}
    for batch in batches:
        partners: dict[str, list] = {"side": [], "row_hash": [], "partner_hash": []}

        def settle(side: str, row_hash: str, partner: str | None) -> None:
            for column, value in zip(partners.values(), (side, row_hash, partner)):
                column.append(value)

        for amount, day, side, row_hash, bank in zip(*(batch.column(c).to_pylist() for c in ("amount", "day", "side", "row_hash", "bank_code"))):
            if (amount, day) != cell:
                cell, free = (amount, day), {}
            if side == "credit":
                free.setdefault(bank, deque()).append(row_hash)
                continue
            heads = [(credits[0], other) for other, credits in free.items() if credits and other != bank]
            if heads:
                credit, other = min(heads)
                free[other].popleft()
                settle("debit", row_hash, credit)
                settle("credit", credit, row_hash)
        yield pa.RecordBatch.from_pydict(partners, pa.schema([(c, pa.string()) for c in partners]))


def settle_transfers(ledger: DataFrame, window_days: int = TRANSFER_WINDOW_DAYS) -> DataFrame:
    """Every linked debit and credit with the hash of the one movement it settles, or null where none was left."""
    pairs = stored(transfer_key_pairs(ledger, window_days))
    members = stored(_members(ledger, pairs, "debit").unionByName(_members(ledger, pairs, "credit")))
    waiting, settled = members, None
    for lag in range(window_days + 1):
        day = F.when(F.col("side") == "credit", F.date_sub("transaction_date", lag)).otherwise(F.col("transaction_date"))
        cells = waiting.withColumn("day", day).repartition("amount", "day").sortWithinPartitions("amount", "day", "side", "row_hash")
        found = stored(cells.mapInArrow(_take, "side string, row_hash string, partner_hash string"))
        settled = found if settled is None else settled.unionByName(found)
        waiting = stored(waiting.join(found, ["side", "row_hash"], "left_anti"))
    return members.join(settled, ["side", "row_hash"], "left").select("side", "row_hash", *KEY, "partner_hash")
