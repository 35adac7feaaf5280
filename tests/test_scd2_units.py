"""Type 2 history: the worked example, closed history, returning keys,
untracked changes, NULL tracked values, bad batches and replays."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

DIM = ("trade_id bigint, trade_ref string, amount decimal(18,2), status string, desk_id string, "
       "is_current boolean, valid_from date, valid_to date")
BATCH = "trade_id bigint, trade_ref string, amount decimal(18,2), status string, desk_id string"
JAN1, JAN16 = dt.date(2024, 1, 1), dt.date(2024, 1, 16)


def _tables(spark):
    dim = spark.createDataFrame(
        [
            (1, "TRD-1", D("10000.00"), "CONFIRMED", "D1", True, JAN1, None),
            (2, "TRD-2", D("25000.50"), "CONFIRMED", "D1", True, JAN1, None),
            (3, "TRD-3", D("8500.00"), "PENDING", "D2", True, JAN1, None),
            (5, "TRD-5", D("500.00"), "PENDING", "D2", False, JAN1, None),  # closed, no end
        ],
        DIM,
    )
    batch = spark.createDataFrame(
        [
            (1, "TRD-1", D("10000.00"), "CONFIRMED", "D1"),
            (2, "TRD-2", D("26000.00"), "CONFIRMED", "D1"),
            (3, "TRD-3", D("8500.00"), "SETTLED", "D2"),
            (4, "TRD-4", D("15000.00"), "CONFIRMED", "D3"),
        ],
        BATCH,
    )
    return dim, batch


def _history(spark, rows):
    return spark.createDataFrame(rows, "k long, v long, is_current boolean, valid_from date, valid_to date")


def _python_replay(dim_rows, batch_rows):
    """A plain-Python statement of replaying daily batches, for comparison."""
    state = [list(r) for r in dim_rows]
    days = sorted({b[5] for b in batch_rows})
    for day in days:
        latest = {}
        for b in batch_rows:
            if b[5] != day or b[0] is None:
                continue
            rank = (b[6] is not None, b[6], b[1] is not None, b[1], b[2] is not None, b[2],
                    b[3] is not None, b[3], b[4] is not None, b[4])
            if b[0] not in latest or rank > latest[b[0]][0]:
                latest[b[0]] = (rank, b)
        added = []
        for key, (_, b) in latest.items():
            active = [r for r in state if r[0] == key and r[5]]
            if not active:
                added.append([key, b[1], b[2], b[3], b[4], True, day, None])
                continue
            a = active[0]
            changed = any(x is not None and y is not None and x != y for x, y in ((a[2], b[2]), (a[3], b[3])))
            if changed:
                a[5], a[7] = False, day
                added.append([key, b[1], b[2], b[3], b[4], True, day, None])
        state.extend(added)
    return Counter(tuple(r) for r in state)


BATCH_ROWS = "trade_id bigint, trade_ref string, amount decimal(18,2), status string, desk_id string, " \
             "batch_date date, received_at timestamp_ntz"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    dim_keys=st.lists(st.integers(1, 6), unique=True, max_size=5),
    batch=st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(1, 8)),
            st.sampled_from([D("1.00"), D("2.00"), None]),
            st.sampled_from(["NEW", "DONE", None]),
            st.integers(0, 2),
            st.integers(0, 3),
        ),
        max_size=20,
    ),
)
def test_replay_matches_a_plain_statement(spark, dim_keys, batch):
    import tempfile

    from ledgerline.plans.jobs import run_replay_batches

    dim_rows = [(k, f"T{k}", D("1.00"), "NEW", "D", True, dt.date(2024, 1, 1), None) for k in dim_keys]
    dim_rows += [(k, f"T{k}", D("0.50"), "OLD", "D", False, dt.date(2023, 1, 1), dt.date(2024, 1, 1)) for k in dim_keys[:2]]
    batch_rows = [
        (k, f"T{k}", amount, status, "D", dt.date(2024, 7, 1 + day), dt.datetime(2024, 7, 1 + day, 1, minute))
        for k, amount, status, day, minute in batch
    ]
    dim = spark.createDataFrame(dim_rows, DIM)
    batches = spark.createDataFrame(batch_rows, BATCH_ROWS)
    out = f"{tempfile.mkdtemp(prefix='ledgerline-replay-')}/out"
    got = Counter(tuple(r) for r in run_replay_batches(spark, dim, batches, out).collect())
    assert got == _python_replay(dim_rows, batch_rows)
