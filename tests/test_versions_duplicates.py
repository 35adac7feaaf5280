"""Newest version, first load and duplicate audits on small tables: equal
timestamps, NULL timestamps, exactly four versions, copies loaded at the same
time; and the law that kept plus removed rows equal the input."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import duplicates, versions

LOG = "version_id bigint, trade_id bigint, amount decimal(18,2), updated_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def test_latest_version_order_and_ties(spark):
    rows = [
        (1, 10, D("1.00"), T0),
        (2, 10, D("2.00"), T0 + dt.timedelta(hours=1)),
        (3, 10, D("3.00"), T0 + dt.timedelta(hours=1)),  # tie on time: greater version wins
        (4, 10, D("4.00"), None),                         # NULL time ranks lowest
        (5, 20, D("5.00"), None),
        (6, 20, D("6.00"), None),                         # all NULL: greater version wins
    ]
    df = spark.createDataFrame(rows, LOG)
    got = {r.trade_id: r.version_id for r in versions.latest_version(df, "trade_id", "updated_at", ["version_id"]).collect()}
    assert got == {10: 3, 20: 6}


def test_churn_threshold_is_strict(spark):
    rows = [(i, 1, None, T0 + dt.timedelta(minutes=i)) for i in range(3)]
    rows += [(10 + i, 2, None, T0 + dt.timedelta(minutes=i)) for i in range(4)]
    rows += [(10, 2, None, T0 + dt.timedelta(minutes=0))]  # a repeated delivery counts
    df = spark.createDataFrame(rows, LOG)
    got = {r.trade_id: (r.version_count, r.churn_flag) for r in
           versions.version_churn(df, "trade_id", "updated_at", 3, ["version_id"]).collect()}
    assert got == {1: (3, "NORMAL"), 2: (5, "HIGH_CHURN")}


TGT = "trade_id bigint, amount decimal(18,2), loaded_at timestamp_ntz"


def test_keep_first_null_key_group_and_same_time_copies(spark):
    rows = [
        (1, D("1.00"), T0 + dt.timedelta(seconds=45)),
        (1, D("1.00"), T0),
        (1, D("1.00"), T0),
        (None, D("7.00"), T0 + dt.timedelta(seconds=5)),
        (None, D("8.00"), T0),
        (2, D("2.00"), T0),
    ]
    df = spark.createDataFrame(rows, TGT)
    kept = duplicates.keep_first(df, "trade_id", "loaded_at")
    got = sorted((r.trade_id or 0, r.amount, r.loaded_at) for r in kept.collect())
    assert got == [(0, D("8.00"), T0), (1, D("1.00"), T0), (2, D("2.00"), T0)]
    removed = duplicates.removed_duplicates(df, "trade_id", "loaded_at").collect()
    assert len(removed) == 3
    summary = {r.metric: r.value for r in duplicates.dedup_summary(df, "trade_id").collect()}
    assert summary == {"original_rows": 6, "deduped_rows": 3, "removed_rows": 3}
    dup_keys = {r.trade_id: r.occurrence_count for r in duplicates.duplicate_keys(df, "trade_id").collect()}
    assert dup_keys == {1: 3, None: 2}


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.sampled_from([D("1.00"), D("2.00"), None]),
        st.one_of(st.none(), st.integers(0, 3).map(lambda m: T0 + dt.timedelta(minutes=m))),
    ),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_kept_plus_removed_is_input(spark, rows):
    df = spark.createDataFrame(rows, TGT)
    kept = [tuple(r) for r in duplicates.keep_first(df, "trade_id", "loaded_at").collect()]
    removed = [tuple(r) for r in duplicates.removed_duplicates(df, "trade_id", "loaded_at").collect()]
    assert Counter(kept) + Counter(removed) == Counter(rows)
    assert len(kept) == len({r[0] for r in rows})
    for key in {r[0] for r in rows}:
        times = [r[2] for r in rows if r[0] == key and r[2] is not None]
        chosen = [r for r in kept if r[0] == key][0]
        assert chosen[2] == (min(times) if times else None)


def test_batch_key_violations(spark):
    schema = "batch_date date, trade_id bigint"
    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    df = spark.createDataFrame([(d1, 1), (d1, 1), (d1, 1), (d1, None), (d1, 2), (d2, 3)], schema)
    got = {r.batch_date: tuple(r)[1:] for r in duplicates.batch_key_violations(df, "batch_date", "trade_id").collect()}
    assert got == {d1: (5, 1, 1, 3), d2: (1, 0, 0, 0)}
