"""Correction lists, orphaned references and multi-table checks on worked rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.corrections import corrected, corrections, orphaned_references
from ledgerline.plans import cutover, jobs
from ledgerline.plans.migration import SETTLEMENTS, TRADES, migration_report
from ledgerline.sources.csv import read_csv

ORDER = ["loaded_at", "amount"]


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


@pytest.fixture(scope="module")
def tables(spark):
    source = [(1, Decimal(10), "a"), (2, Decimal(20), "b"), (3, None, "c"), (4, Decimal(40), "d"), (5, None, "e"), (6, Decimal(60), "f")]
    target = [
        (1, Decimal(10), "a", at(1)),  # agrees
        (2, Decimal(21), "b", at(1)), (2, Decimal(20), "b", at(2)),  # the first load is wrong
        (3, Decimal(30), "c", at(1)),  # the source has no amount
        (4, Decimal(40), "d", at(3)), (4, Decimal(41), "d", at(3)), (4, None, "d", at(3)),  # same time: smallest amount
        (5, None, "e", None),  # agrees on NULL
        (9, Decimal(90), "x", at(2)), (9, Decimal(91), "x", at(1)),  # not in the source
        (None, Decimal(7), "y", at(2)), (None, Decimal(8), "z", at(1)),  # without an id
    ]
    return (
        spark.createDataFrame(source, "trade_id long, amount decimal(18,2), ref string").withColumn(
            "loaded_at", F.lit(at(9))
        ),
        spark.createDataFrame(target, "trade_id long, amount decimal(18,2), ref string, loaded_at timestamp"),
    )


def test_corrections_on_worked_rows(tables):
    source, target = tables
    found = {r[0]: tuple(r)[1:] for r in corrections(source, target, "trade_id", "amount", ORDER).collect()}
    assert found == {
        2: ("UPDATE", Decimal(20), Decimal(21), 1),
        3: ("UPDATE", None, Decimal(30), 0),
        4: ("DEDUPLICATE", Decimal(40), Decimal(40), 2),
        6: ("INSERT", Decimal(60), None, 0),
        9: ("DELETE", None, Decimal(91), 2),
        None: ("DELETE", None, Decimal(8), 2),
    }


def test_a_corrected_target_equals_the_source(tables):
    source, target = tables
    edits = corrections(source, target, "trade_id", "amount", ORDER)
    after = corrected(source, target, edits, "trade_id", "amount", ORDER)
    assert after.columns == target.columns
    assert sorted(map(tuple, after.select("trade_id", "amount", "ref").collect()), key=str) == sorted(
        map(tuple, source.select("trade_id", "amount", "ref").collect()), key=str
    )
    assert corrections(source, after, "trade_id", "amount", ORDER).isEmpty()


def test_the_correction_job_refuses_a_target_it_cannot_mend(spark, data_root, monkeypatch):
    monkeypatch.setattr(cutover, "corrected", lambda source, target, *_: target)
    with pytest.raises(RuntimeError, match="does not reconcile"):
        cutover.run_target_correction(spark, f"{data_root}/sf0.001", f"{tempfile.mkdtemp(prefix='ledgerline-job-')}/out")


def test_orphans_count_every_row(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "trade_id long")

    present = ids(1, 1, None)
    found = orphaned_references({"a": ids(1, 2, 2, None), "b": ids(2, 3), "c": ids()}, present, "trade_id")
    assert sorted(map(tuple, found.collect())) == [(2, 2, 1, 0), (3, 0, 1, 0)]


def test_table_plans_write_one_report(spark, data_root):
    data, out = f"{data_root}/odd", f"{tempfile.mkdtemp(prefix='ledgerline-job-')}/out"
    report = jobs.run_table_plans(spark, data, out, [TRADES, SETTLEMENTS])
    rows = {(r.table_name, r.metric): r.value for r in report.collect()}
    alone = {r.metric.replace("unmatched_commodity_codes", "unmatched_codes"): r.value for r in migration_report(spark, data).collect()}
    assert {metric: rows["trades", metric] for metric in alone} == alone
    assert len(rows) == 10
    for table in ("trades", "settlements"):
        for name in ("enriched", "unmatched", "missing", "mismatches"):
            assert os.path.isdir(f"{out}/{table}/{name}")
    missing = spark.read.parquet(f"{out}/settlements/missing.parquet")
    assert missing.count() == rows["settlements", "missing_in_target"]
    assert read_csv(spark, f"{out}/report", report.schema).count() == 10
