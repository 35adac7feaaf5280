"""Row-count validation: empty tables still give a row, equal counts pass
even with different content, and distinct-key estimates ignore NULLs."""

from __future__ import annotations

from ledgerline.operators.validate import approx_distinct_keys, validate_row_counts, validation_failures


def test_row_counts(spark):
    empty = spark.createDataFrame([], "k bigint")
    three = spark.createDataFrame([(1,), (None,), (1,)], "k bigint")
    other = spark.createDataFrame([(7,), (8,), (9,)], "k bigint")
    report = validate_row_counts({"a": (empty, three), "b": (three, other), "c": (empty, empty)})
    got = {r.table_name: (r.source_rows, r.target_rows, r.difference, r.status) for r in report.collect()}
    assert got == {"a": (0, 3, -3, "FAIL"), "b": (3, 3, 0, "PASS"), "c": (0, 0, 0, "PASS")}
    assert [r.table_name for r in validation_failures(report).collect()] == ["a"]


def test_distinct_key_estimates(spark):
    empty = spark.createDataFrame([], "k bigint")
    keys = spark.range(5000).selectExpr("id % 1000 AS k").union(spark.createDataFrame([(None,)], "k bigint"))
    got = approx_distinct_keys({"t": (empty, keys, "k")}).collect()[0]
    assert got.source_distinct_keys == 0.0
    assert abs(got.target_distinct_keys - 1000) <= 20
