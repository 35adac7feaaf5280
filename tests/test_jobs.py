"""Batch jobs write every output they promise, derive them from one pass,
and replaying the change batches matches merging them one by one in SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.plans.cleaning import clean_rejects
from ledgerline.sources.csv import read_csv
from ledgerline.sources.tables import SCHEMAS, read_table
from support import duck_connection


def _out() -> str:
    return f"{tempfile.mkdtemp(prefix='ledgerline-job-')}/out"


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_reconcile_job(spark, small):
    out = _out()
    summary = {r.metric: r.value for r in jobs.run_reconcile_trades(spark, small, out).collect()}
    missing = read_csv(spark, f"{out}/missing", read_table(spark, small, "src_trades").schema)
    assert summary["missing_in_target"] == missing.count()
    assert summary["source_rows"] == read_table(spark, small, "src_trades").count()
    assert os.path.isdir(f"{out}/mismatches")


def test_clean_extract_job_accounts_for_every_row(spark, small):
    out = _out()
    clean = jobs.run_clean_extract(spark, small, out)
    quarantine = read_csv(spark, f"{out}/quarantine", "trade_id string, commodity string, amount string, "
                          "trade_date string, desk_id string, reject_step string")
    raw = read_table(spark, small, "raw_trade_extract")
    assert clean.count() + quarantine.count() == raw.count()
    assert bag(quarantine) == bag(clean_rejects(spark, small))
    report = read_csv(spark, f"{out}/drop_report", "step_no int, step string, rows_left bigint, rows_removed bigint")
    assert report.filter(F.col("step") == "total").collect()[0].rows_left == clean.count()


def test_double_load_job(spark, small):
    out = _out()
    deduped = jobs.run_double_load(spark, small, out)
    tgt = read_table(spark, small, "tgt_trades")
    removed = read_csv(spark, f"{out}/removed", tgt.schema)
    assert deduped.count() + removed.count() == tgt.count()
    assert deduped.groupBy("trade_id").count().filter("count > 1").count() == 0


def test_migration_job_writes_report_file(spark, small):
    out = _out()
    report = {r.metric: r.value for r in jobs.run_migration_validation(spark, small, out).collect()}
    assert os.path.isfile(f"{out}/report.csv")
    assert set(report) == {"total_source_rows", "total_target_rows", "missing_in_target",
                           "amount_mismatches", "unmatched_commodity_codes"}
    for name in ("enriched", "unmatched", "missing", "mismatches"):
        assert os.path.isdir(f"{out}/{name}")


def test_migration_job_counts_on_worked_rows(spark):
    """Five source rows: one repeated, one without amount, one not in the
    target, one with another amount and one with an unknown code."""
    data = _out()
    day, at = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, 4, 5, 6, 789)

    def trade(i, amount, code="CU", ref="R"):
        return (i, ref, "copper", code, amount, "BUY", "d1", day, "NEW", at)

    source = [trade(1, Decimal(10)), trade(1, Decimal(10)), trade(2, None), trade(3, Decimal(3)), trade(4, Decimal(4)), trade(5, Decimal(5), "XX", "two\nlines")]
    target = [trade(1, Decimal(10)), trade(4, Decimal(5)), trade(5, Decimal(5), "XX"), trade(9, Decimal(1))]
    for name, rows in (("src_trades", source), ("tgt_trades", target), ("commodity_codes", [("CU", "Copper", 25, "USD")])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{data}/{name}.parquet")
    report = {r.metric: r.value for r in jobs.run_migration_validation(spark, data, f"{data}/out").collect()}
    assert report == {"total_source_rows": 4, "total_target_rows": 4, "missing_in_target": 1,
                      "amount_mismatches": 1, "unmatched_commodity_codes": 1}
    kept = jobs.run_double_load(spark, data, f"{data}/loads")
    assert {r.loaded_at for r in kept.collect()} == {at}
    assert "two\nlines" in {r.trade_ref for r in spark.read.parquet(f"{data}/out/enriched.parquet").collect()}


def test_merges_leave_closed_rows_alone(spark, small):
    out = _out()
    jobs.run_replay_batches(spark, read_table(spark, small, "dim_trades"), read_table(spark, small, "trade_batches"), out)
    steps = [n for n in os.listdir(out) if n.startswith("step-")]
    closed = sum(spark.read.parquet(f"{out}/{s}").filter("not is_current").count() for s in steps)
    final = jobs.run_replay_batches(spark, read_table(spark, small, "dim_trades"), read_table(spark, small, "trade_batches"), out)
    before = read_table(spark, small, "dim_trades").filter("not is_current").count()
    assert final.filter("not is_current").count() == before + closed  # each closed once, never rewritten


def test_rowcount_job_reads_two_locations(spark, small):
    out = _out()
    report = jobs.run_rowcount_validation(spark, small, small, out, jobs.MIGRATED_TABLES)
    assert {r.table_name for r in report.collect()} == {"trades", "settlements"}
    assert os.path.isdir(f"{out}/failures")


MERGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC NULLS LAST, trade_ref DESC NULLS LAST,
         amount DESC NULLS LAST, status DESC NULLS LAST, desk_id DESC NULLS LAST) AS rn
  FROM trade_batches WHERE trade_id IS NOT NULL AND batch_date = ?
), batch AS (SELECT * FROM ranked WHERE rn = 1),
active AS (SELECT * FROM state WHERE is_current),
classified AS (
  SELECT b.*, a.trade_id IS NULL AS is_new,
         a.trade_id IS NOT NULL AND (coalesce(a.amount <> b.amount, false) OR coalesce(a.status <> b.status, false)) AS is_changed
  FROM batch b LEFT JOIN active a USING (trade_id)
)
SELECT s.trade_id, s.trade_ref, s.amount, s.status, s.desk_id,
       CASE WHEN s.is_current AND c.is_changed THEN false ELSE s.is_current END AS is_current,
       s.valid_from,
       CASE WHEN s.is_current AND c.is_changed THEN CAST(? AS DATE) ELSE s.valid_to END AS valid_to
FROM state s LEFT JOIN classified c ON s.trade_id = c.trade_id AND s.is_current
UNION ALL
SELECT trade_id, trade_ref, amount, status, desk_id, true, CAST(? AS DATE), CAST(NULL AS DATE)
FROM classified WHERE is_new OR is_changed
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_merging_day_by_day(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duck_connection(path)
    con.execute("CREATE TABLE state AS SELECT * FROM dim_trades")
    for (day,) in con.sql("SELECT DISTINCT batch_date FROM trade_batches ORDER BY 1").fetchall():
        con.execute(f"CREATE TABLE next AS {MERGE_SQL}", [day, day, day])
        con.execute("DROP TABLE state")
        con.execute("ALTER TABLE next RENAME TO state")
    expected = Counter(con.sql("SELECT * FROM state").fetchall())
    replay = jobs.run_replay_batches(
        spark, read_table(spark, path, "dim_trades"), read_table(spark, path, "trade_batches"), _out()
    )
    assert bag(replay) == expected


def test_replay_resumes_after_a_stop(spark, small):
    out = _out()
    dim = read_table(spark, small, "dim_trades")
    batches = read_table(spark, small, "trade_batches")
    first_two = batches.filter(F.col("batch_date") <= F.lit("2024-07-02").cast("date"))
    jobs.run_replay_batches(spark, dim, first_two, out)
    resumed = jobs.run_replay_batches(spark, dim, batches, out)
    fresh = jobs.run_replay_batches(spark, dim, batches, _out())
    assert bag(resumed) == bag(fresh)
    recorded = [n for n in os.listdir(f"{out}/applied") if not n.startswith(".")]
    assert len(recorded) == batches.select("batch_date").distinct().count()
