"""Histories built from a log, and breaches of a limit through time."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from ledgerline.operators.backfill import history_from_log, undated_versions
from ledgerline.operators.positions import breach_periods
from ledgerline.sources.tables import read_table

LOG = "version_id long, trade_id long, trade_ref string, amount decimal(18,2), status string, updated_at timestamp_ntz"


def backfilled(log):
    return history_from_log(log, "trade_id", "updated_at", "version_id", ["amount", "status"], carry="trade_ref")


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def test_history_on_worked_rows(spark):
    def version(i, trade, amount, status, at):
        return i, trade, f"R{i}", None if amount is None else Decimal(amount), status, at

    log = [
        version(1, 1, 10, "NEW", dt.datetime(2024, 1, 1, 9)),
        version(2, 1, 11, "NEW", dt.datetime(2024, 1, 1, 17)),  # the day's last
        version(3, 1, 11, "NEW", dt.datetime(2024, 1, 2, 9)),  # no change, no row
        version(4, 1, None, "NEW", dt.datetime(2024, 1, 4, 9)),  # NULL is a value
        version(6, 1, 12, "SETTLED", dt.datetime(2024, 1, 6, 9)),
        version(5, 1, 13, "SETTLED", dt.datetime(2024, 1, 6, 9)),  # same time: the greater version
        version(6, 1, 12, "SETTLED", dt.datetime(2024, 1, 6, 9)),  # delivered twice
        version(7, 1, 99, "LOST", None),
        version(8, 2, 5, None, dt.datetime(2024, 1, 3, 9)),
        version(9, 3, 5, "NEW", None),  # never dated: no history
    ]
    random.Random(3).shuffle(log)
    rows = sorted(tuple(r) for r in backfilled(spark.createDataFrame(log, LOG)).collect())
    assert rows == [
        (1, "R2", Decimal(11), "NEW", False, day(1), day(4)),
        (1, "R4", None, "NEW", False, day(4), day(6)),
        (1, "R6", Decimal(12), "SETTLED", True, day(6), None),
        (2, "R8", Decimal(5), None, True, day(3), None),
    ]
    undated = undated_versions(spark.createDataFrame(log + log, LOG), "updated_at", "version_id")
    assert sorted(r.version_id for r in undated.collect()) == [7, 9]


def periods_by_hand(rows, limit):
    moved = defaultdict(lambda: defaultdict(Decimal))
    for name, on, direction, amount in rows:
        if on is not None:
            moved[name][on] += (amount or 0) * (1 if direction == "BUY" else -1)
    found = set()
    for name, days in moved.items():
        position, run = Decimal(0), None
        for on in sorted(days):
            position += days[on]
            if position > limit:
                run = (run[0], max(run[1], position)) if run else (on, position)
            elif run:
                found.add((name, run[0], on, run[1]))
                run = None
        if run:
            found.add((name, run[0], None, run[1]))
    return found


def test_breach_periods_match_following_each_day(spark):
    chance = random.Random(11)
    rows = [
        (
            # One name holds most rows, as one commodity may.
            chance.choice(["oil"] * 6 + ["Oil", "tin ", None]),
            chance.choice([None, *(day(n) for n in range(1, 29))]),
            chance.choice(["BUY", "BUY", "SELL", "buy", None]),
            chance.choice([None, Decimal(chance.randrange(-3000, 9000)) / 100]),
        )
        for _ in range(600)
    ]
    frame = spark.createDataFrame(rows, "commodity string, trade_date date, direction string, amount decimal(18,2)")
    for limit in (0, 50, 200):
        found = breach_periods(frame, "commodity", "trade_date", limit=limit)
        assert {tuple(r) for r in found.collect()} == periods_by_hand(rows, limit)
        assert found.count() == len(periods_by_hand(rows, limit))
    one = [("tin", day(1), "BUY", Decimal(50)), ("tin", day(3), "BUY", Decimal("0.01")), ("tin", day(5), "SELL", Decimal(1))]
    exact = breach_periods(spark.createDataFrame(one, frame.schema), "commodity", "trade_date", limit=50)
    assert [tuple(r) for r in exact.collect()] == [("tin", day(3), day(5), Decimal("50.01"))]
