"""Parsing rules against plain Python versions, on many generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from caudal.functions import parse_amount, parse_date

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def py_amount(text):
    if text is None:
        return None
    if "," in text and "." in text:
        text = text.replace(",", "")
    elif "," in text:
        text = text.replace(",", ".")
    text = text.strip(" ")
    if not PLAIN.fullmatch(text):
        return None
    value = Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return None if abs(value) >= Decimal(10) ** 12 else value


def py_date(text):
    if text is None:
        return None
    for shape, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _amount_texts(rng: random.Random, n: int) -> list[str]:
    alphabet = "0123456789,.- +"
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.5:
            units = rng.randint(0, 10**rng.randint(1, 13))
            cents = rng.randint(0, 99)
            sep = rng.choice([",", "."])
            s = f"{units}{sep}{cents:02d}"
            if rng.random() < 0.3:
                s = f"{units:,}".replace(",", rng.choice([",", "."])) + rng.choice(["", ".50", ",50"])
            if rng.random() < 0.3:
                s = "-" + s
            if rng.random() < 0.2:
                s = " " * rng.randint(1, 2) + s + " " * rng.randint(0, 2)
        else:
            s = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))
        out.append(s)
    return out


def _date_texts(rng: random.Random, n: int) -> list[str]:
    out = []
    for _ in range(n):
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        s = rng.choice([f"{y:04d}-{m:02d}-{d:02d}", f"{d:02d}/{m:02d}/{y:04d}", f"{d}/{m}/{y}", f"{y}/{m:02d}/{d:02d}"])
        if rng.random() < 0.1:
            s = " " + s
        if rng.random() < 0.05:
            s = s + " 10:30:00"
        out.append(s)
    return out


def test_amount_rule_on_generated_texts(spark):
    texts = _amount_texts(random.Random(7), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_amount(F.col("t")).alias("v")).collect()}
    bad = [(t, got[t], py_amount(t)) for t in texts if got[t] != py_amount(t)]
    assert not bad, bad[:5]


def test_date_rule_on_generated_texts(spark):
    texts = _date_texts(random.Random(11), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_date(F.col("t")).alias("v")).collect()}
    bad = [(t, got[t], py_date(t)) for t in texts if got[t] != py_date(t)]
    assert not bad, bad[:5]


def test_hot_hash_keeps_latest_copy(spark):
    # Made-up rows: one movement loaded many times (a third of the rows).
    from caudal.operators.normalize import HASHED_COLUMNS, dedup_latest

    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        rows.append(("itau", None, dt.date(2024, 1, 5), None, "HOT", "R", Decimal("10"), None, Decimal(i % 7), "UYU",
                     f"f{i % 13:02d}", "itau_debito", base + dt.timedelta(hours=i % 50), "hot"))
    for i in range(1200):
        rows.append(("itau", None, dt.date(2024, 1, 5), None, "X", str(i), Decimal("1"), None, None, "UYU",
                     "f", "itau_debito", base, f"h{i}"))
    schema = ("bank_code string, account_id_raw string, transaction_date date, value_date date, description string, "
              "reference_number string, debit_amount decimal(18,6), credit_amount decimal(18,6), balance_amount decimal(18,6), "
              "currency string, source_file string, source_stream string, ingested_at timestamp, row_hash string")
    df = spark.createDataFrame(rows, schema).select(*HASHED_COLUMNS).repartition(8)
    out = dedup_latest(df)
    hot = out.filter(F.col("row_hash") == "hot").collect()
    assert out.count() == 1201 and len(hot) == 1
    latest = max(r[12] for r in rows[:600])
    want = min((r for r in rows[:600] if r[12] == latest), key=lambda r: (tuple(-ord(c) for c in r[10]), r[8]))
    assert (hot[0].ingested_at, hot[0].source_file, hot[0].balance_amount) == (want[12], want[10], want[8])
