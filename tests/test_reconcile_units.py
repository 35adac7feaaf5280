"""Small hand-built cases for reconciliation, including NULL keys, NULL
values, keys repeated on both sides, composite keys and empty sides."""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import reconcile

SCHEMA = "k bigint, k2 string, v decimal(18,2), ref string"


def test_missing_rows_null_key_is_missing(spark):
    src = spark.createDataFrame([(1, "a", D("1.00"), "r1"), (None, "a", D("2.00"), "r2"), (3, "a", None, "r3")], SCHEMA)
    tgt = spark.createDataFrame([(1, "a", D("1.00"), "t1"), (None, "a", D("2.00"), "t2")], SCHEMA)
    got = sorted(r.ref for r in reconcile.missing_rows(src, tgt, "k").collect())
    assert got == ["r2", "r3"]
    assert reconcile.missing_rows(src, tgt, "k").columns == src.columns


def test_extra_rows_include_null_target_keys(spark):
    src = spark.createDataFrame([(1, "a", D("1.00"), "r1")], SCHEMA)
    tgt = spark.createDataFrame([(1, "a", D("1.00"), "t1"), (None, "a", None, "t2"), (2, "a", None, "t3")], SCHEMA)
    assert sorted(r.ref for r in reconcile.extra_rows(src, tgt, "k").collect()) == ["t2", "t3"]


def test_value_mismatches_fan_out_and_nulls(spark):
    src = spark.createDataFrame([(1, "a", D("10.00"), "r1"), (2, "a", None, "r2"), (3, "a", D("5.00"), "r3")], SCHEMA)
    tgt = spark.createDataFrame(
        [(1, "a", D("11.00"), "x"), (1, "a", D("11.00"), "x"), (2, "a", D("1.00"), "y"), (3, "a", None, "z")], SCHEMA
    )
    plain = reconcile.value_mismatches(src, tgt, "k", "v", carry=["ref"]).collect()
    assert [(r.k, r.difference) for r in plain] == [(1, D("1.00")), (1, D("1.00"))]
    safe = reconcile.value_mismatches(src, tgt, "k", "v", carry=["ref"], null_safe=True).collect()
    assert sorted((r.k, r.difference) for r in safe) == [(1, D("1.00")), (1, D("1.00")), (2, None), (3, None)]


def test_composite_keys(spark):
    src = spark.createDataFrame([(1, "a", D("1.00"), "r1"), (1, "b", D("2.00"), "r2")], SCHEMA)
    tgt = spark.createDataFrame([(1, "a", D("1.50"), "t1")], SCHEMA)
    assert [r.ref for r in reconcile.missing_rows(src, tgt, ["k", "k2"]).collect()] == ["r2"]
    mism = reconcile.value_mismatches(src, tgt, ["k", "k2"], "v").collect()
    assert [(r.k, r.k2, r.difference) for r in mism] == [(1, "a", D("0.50"))]


def test_summary_counts_pairs_and_empty_sides(spark):
    src = spark.createDataFrame([(1, "a", D("10.00"), "r1"), (2, "a", D("3.00"), "r2"), (None, "a", D("1.00"), "r3")], SCHEMA)
    tgt = spark.createDataFrame([(1, "a", D("11.00"), "x"), (1, "a", D("12.00"), "x"), (1, "a", D("10.00"), "x")], SCHEMA)
    got = {r.metric: r.value for r in reconcile.reconciliation_summary(src, tgt, "k", "v").collect()}
    assert got == {"source_rows": 3, "target_rows": 3, "missing_in_target": 2, "v_mismatches": 2}
    empty = spark.createDataFrame([], SCHEMA)
    got = {r.metric: r.value for r in reconcile.reconciliation_summary(src, empty, "k", "v").collect()}
    assert got == {"source_rows": 3, "target_rows": 0, "missing_in_target": 3, "v_mismatches": 0}
    got = {r.metric: r.value for r in reconcile.reconciliation_summary(empty, tgt, "k", "v").collect()}
    assert got == {"source_rows": 0, "target_rows": 3, "missing_in_target": 0, "v_mismatches": 0}


def test_table_reconciles_with_itself(spark):
    rows = [(i, "a", D(i) / 4, f"r{i}") for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.metric: r.value for r in reconcile.reconciliation_summary(df, df, "k", "v").collect()}
    assert got == {"source_rows": 50, "target_rows": 50, "missing_in_target": 0, "v_mismatches": 0}


def test_column_mismatch_counts(spark):
    src = spark.createDataFrame([(1, "a", D("1.00"), "x"), (2, None, D("2.00"), "y")], SCHEMA)
    tgt = spark.createDataFrame([(1, "b", None, "x"), (2, "c", D("2.00"), "Y")], SCHEMA)
    got = {r.column_name: (r.mismatched_pairs, r.null_vs_value_pairs) for r in
           reconcile.column_mismatch_counts(src, tgt, "k").collect()}
    assert got == {"k2": (1, 1), "v": (0, 1), "ref": (1, 0)}


def test_reconcile_tables_bundle(spark):
    src = spark.createDataFrame([(1, "a", D("1.00"), "x"), (2, "b", D("2.00"), "y"), (3, "c", None, "z")], SCHEMA)
    tgt = spark.createDataFrame([(1, "a", D("1.50"), "X"), (2, "b", D("2.00"), "y"), (9, "q", None, "w")], SCHEMA)
    result = reconcile.reconcile_tables(src, tgt, "k", ["v", "ref"])
    assert [r.k for r in result.missing.collect()] == [3]
    assert [r.k for r in result.extra.collect()] == [9]
    assert [tuple(r) for r in result.mismatches["v"].collect()] == [(1, D("1.00"), D("1.50"), D("0.50"))]
    assert [tuple(r) for r in result.mismatches["ref"].collect()] == [(1, "x", "X")]
    summary = {r.metric: r.value for r in result.summary.collect()}
    assert summary == {"source_rows": 3, "target_rows": 3, "missing_in_target": 1, "v_mismatches": 1, "ref_mismatches": 1}
    assert {r.column_name for r in result.columns.collect()} == {"k2", "v", "ref"}


side = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from([D("1.00"), D("2.00"), None])),
    max_size=15,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src_rows=side, tgt_rows=side)
def test_reconciliation_matches_a_plain_statement(spark, src_rows, tgt_rows):
    src = spark.createDataFrame([(k, None, v, f"s{i}") for i, (k, v) in enumerate(src_rows)], SCHEMA)
    tgt = spark.createDataFrame([(k, None, v, f"t{i}") for i, (k, v) in enumerate(tgt_rows)], SCHEMA)
    target_keys = {k for k, _ in tgt_rows if k is not None}
    missing = sorted(f"s{i}" for i, (k, _) in enumerate(src_rows) if k not in target_keys)
    pairs = [(k, a, b) for k, a in src_rows for k2, b in tgt_rows
             if k is not None and k == k2 and a is not None and b is not None and a != b]
    assert sorted(r.ref for r in reconcile.missing_rows(src, tgt, "k").collect()) == missing
    got_pairs = [(r.k, r.source_v, r.target_v) for r in reconcile.value_mismatches(src, tgt, "k", "v").collect()]
    assert sorted(got_pairs) == sorted(pairs)
    summary = {r.metric: r.value for r in reconcile.reconciliation_summary(src, tgt, "k", "v").collect()}
    assert summary == {"source_rows": len(src_rows), "target_rows": len(tgt_rows),
                       "missing_in_target": len(missing), "v_mismatches": len(pairs)}
