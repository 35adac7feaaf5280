"""Batch jobs: read inputs, compute, write every output, return the main result.

Each ``run_*`` function takes the folder of input tables and a new output
folder, writes its outputs there as headed CSV (see
:mod:`ledgerline.sources.csv`) and returns its main result. That result, and
intermediate ones used by several outputs, are first written as Parquet and
read back: later actions never recompute the job, and text with line breaks
and fractions of a second come back as they were. CSV is exported from them.

The functions named after the jobs take only the session and the input
folder and write under a new folder of the session's checkpoint root (see
:func:`ledgerline.session.work_dir`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.columns import count_metric, metric_rows, union_all
from ledgerline.operators import cleaning, duplicates, enrich, reconcile, scd2
from ledgerline.operators.backfill import history_from_log, undated_versions
from ledgerline.operators.positions import breach_periods, net_positions
from ledgerline.operators.validate import validate_row_counts, validation_failures
from ledgerline.operators.versions import version_churn
from ledgerline.plans.enrichment import enriched_trades
from ledgerline.plans.history import KEYS, TRACKED, reduced_batch
from ledgerline.plans.metadata import flattened_metadata
from ledgerline.plans.migration import (
    REPORT_METRICS,
    SETTLEMENTS,
    TRADES,
    MigrationCheck,
    TablePlan,
    check_clean,
    clean_source,
    enrich_clean,
)
from ledgerline.plans.outputs import write_result, write_stage
from ledgerline.plans.positions import LIMIT
from ledgerline.plans.versions import CHURN_COLUMNS
from ledgerline.session import list_names, read_text, work_dir, write_text
from ledgerline.sources.csv import write_csv, write_named_csv
from ledgerline.sources.tables import column_names, read_table


def run_reconcile_trades(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Missing source trades, amount mismatches and the four-count summary.

    Writes ``missing/``, ``mismatches/`` and ``summary/``; returns the summary.
    """
    src = read_table(spark, data_dir, "src_trades")
    tgt = read_table(spark, data_dir, "tgt_trades")
    missing = write_result(spark, reconcile.missing_rows(src, tgt, "trade_id"), f"{out_dir}/missing")
    mismatches = write_result(
        spark, reconcile.value_mismatches(src, tgt, "trade_id", "amount", carry=["trade_ref"]), f"{out_dir}/mismatches"
    )
    summary = union_all(
        [
            count_metric(src, "source_rows"),
            count_metric(tgt, "target_rows"),
            count_metric(missing, "missing_in_target"),
            count_metric(mismatches, "amount_mismatches"),
        ]
    )
    return write_result(spark, summary, f"{out_dir}/summary")


def run_latest_version(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The newest version of each trade with its count and churn flag; writes ``latest/``."""
    log = read_table(spark, data_dir, "trade_versions")
    latest = version_churn(log, "trade_id", "updated_at", threshold=3, tie_break=["version_id"])
    return write_result(spark, latest.select(*CHURN_COLUMNS), f"{out_dir}/latest")


EXTRACT_RULES = dict(numeric=["amount"], required=["trade_date"])


def run_clean_extract(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean the text extract; writes ``clean/``, ``quarantine/`` (rows with
    reject_step) and ``drop_report/``; returns the clean rows.

    The extract is read with every column as text. Its distinct rows with
    their copy counts are staged once; the three outputs are cut from them.
    """
    raw = read_table(spark, data_dir, "raw_trade_extract").select(
        *[F.col(c).cast("string") for c in column_names("raw_trade_extract")]
    )
    classified = write_stage(spark, cleaning.classify(raw, **EXTRACT_RULES), f"{out_dir}/_classified")
    write_csv(cleaning.rejects_from(classified), f"{out_dir}/quarantine")
    write_csv(cleaning.report_from(classified), f"{out_dir}/drop_report")
    clean = cleaning.clean_from(classified, numeric=["amount"], upper=["commodity"])
    return write_result(spark, clean, f"{out_dir}/clean")


def run_net_positions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Positions per commodity, written ordered by net position, largest first."""
    positions = net_positions(read_table(spark, data_dir, "src_trades"), ["commodity"], limit=LIMIT)
    return write_result(spark, positions, f"{out_dir}/positions").orderBy(F.col("net_position").desc())


def run_limit_breach_periods(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes ``periods/``: every run of days a commodity spent above the limit."""
    trades = read_table(spark, data_dir, "src_trades")
    return write_result(spark, breach_periods(trades, "commodity", "trade_date", limit=LIMIT), f"{out_dir}/periods")


def run_history_backfill(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The type 2 history of the whole audit log. Writes ``history/`` and
    ``undated/``, the versions without a time, which have no place in it."""
    log = read_table(spark, data_dir, "trade_versions")
    write_csv(undated_versions(log, "updated_at", "version_id"), f"{out_dir}/undated")
    history = history_from_log(log, KEYS, "updated_at", "version_id", TRACKED, carry="trade_ref")
    return write_result(spark, history, f"{out_dir}/history")


def run_enrich_trades(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes ``unmatched/`` first, then the enriched trades to ``enriched/``."""
    trades = read_table(spark, data_dir, "src_trades")
    lookup = read_table(spark, data_dir, "commodity_codes")
    write_csv(enrich.unmatched_references(trades, lookup, "commodity_code"), f"{out_dir}/unmatched")
    return write_result(spark, enriched_trades(trades, lookup), f"{out_dir}/enriched")


def run_double_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes ``deduped/``, ``removed/``, ``duplicate_keys/`` and ``summary/``;
    fails when a trade id occurs twice in what was written."""
    tgt = read_table(spark, data_dir, "tgt_trades")
    deduped = write_result(spark, duplicates.keep_first(tgt, "trade_id", "loaded_at"), f"{out_dir}/deduped")
    write_csv(tgt.exceptAll(deduped), f"{out_dir}/removed")
    write_csv(duplicates.duplicate_keys(tgt, "trade_id"), f"{out_dir}/duplicate_keys")
    write_csv(duplicates.dedup_summary(tgt, "trade_id"), f"{out_dir}/summary")
    repeated = duplicates.duplicate_keys(deduped, "trade_id").limit(1).count()
    if repeated:
        raise RuntimeError("deduplicated output still holds a repeated trade_id")
    return deduped


def run_json_flatten(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the flattened metadata (``flattened/``, quotes doubled) and the
    flagged rows (``flagged/``); returns the flattened table."""
    flat = flattened_metadata(read_table(spark, data_dir, "trade_metadata"))
    written = write_result(spark, flat, f"{out_dir}/flattened")
    write_csv(written.filter(F.col("data_quality_flag") != "OK"), f"{out_dir}/flagged")
    return written


@dataclass(frozen=True)
class History:
    """A type 2 history kept in parts: closed rows, in files that no merge
    reads or writes again, and the active rows after the last merge."""

    closed: DataFrame
    active: DataFrame

    @classmethod
    def of(cls, table: DataFrame) -> History:
        return cls(scd2.closed_rows(table), scd2.current_rows(table))

    def after(self, path: str) -> History:
        """The history after the merge written to ``path``."""
        schema = StructType([*self.active.schema.fields, StructField("change_type", StringType()), StructField("change", StringType())])
        merged = self.active.sparkSession.read.schema(schema).parquet(path)
        expired, columns = F.col("change") == scd2.EXPIRED, self.active.columns
        return History(
            self.closed.union(merged.filter(expired).select(*columns)), merged.filter(~expired).select(*columns)
        )

    @property
    def table(self) -> DataFrame:
        return self.closed.union(self.active)


def apply_batch(history: History, batch: DataFrame, as_of: dt.date, path: str, null_safe: bool = False) -> History:
    """Merge one reduced batch into ``history`` and write the active rows and
    the rows just closed to the new folder ``path``, apart from each other.
    Fails on NULL or repeated batch keys, and on two active rows for a key."""
    merged = scd2.merge_active(history.active, batch, KEYS, TRACKED, as_of, null_safe)
    merged.write.mode("errorifexists").partitionBy("change").parquet(path)
    return history.after(path)


def run_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    batch_date: dt.date = dt.date(2024, 7, 1),
    null_safe: bool = False,
) -> DataFrame:
    """Apply the batch of ``batch_date`` (reduced to one row per key) to the
    history with ``as_of`` equal to that date. Writes ``state/`` and, counted
    from it, ``summary/``."""
    before = History.of(read_table(spark, data_dir, "dim_trades"))
    batch = reduced_batch(read_table(spark, data_dir, "trade_batches"), batch_date)
    after = apply_batch(before, batch, batch_date, f"{out_dir}/state", null_safe)
    rows = spark.read.schema("change_type string, change string").parquet(f"{out_dir}/state")
    opened, kept = F.col("change") == scd2.OPENED, F.col("change") == scd2.KEPT
    counts = rows.agg(
        F.count_if(opened & (F.col("change_type") == scd2.NEW)).alias("new_keys"),
        F.count_if(opened & (F.col("change_type") == scd2.CHANGED)).alias("changed_keys"),
        F.count_if(kept & (F.col("change_type") == scd2.UNCHANGED)).alias("unchanged_keys"),
        F.count_if(F.col("change") == scd2.EXPIRED).alias("expired_rows"),
        (F.count_if(kept) + F.lit(before.closed.count())).alias("preserved_rows"),
        (F.count(F.lit(1)) + F.lit(before.closed.count())).alias("total_rows"),
    )
    write_csv(metric_rows(counts, counts.columns), f"{out_dir}/summary")
    return after.table


def run_replay_batches(
    spark: SparkSession,
    dim: DataFrame,
    batches: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Apply every batch date of ``batches`` in ascending order, each with
    ``as_of`` equal to its date, to the state the previous one left, starting
    from ``dim``; returns the final state.

    All batches are first reduced to one row per (batch_date, trade_id) in
    one pass and written, partitioned by date, to a new folder for this run;
    each step reads its date's partition. Each step writes its active and newly
    closed rows to a new folder ``step-<date>-<attempt>`` and then records the
    date in ``applied/<date>``, a one-line file naming that folder. Run again
    with the same ``out_dir`` after a stop, it resumes at the first date not
    recorded; a step that stopped half-way is simply redone in a new attempt
    folder. The batch dates are the only data on the driver.
    """
    staged_path = f"{out_dir}/batches-{uuid.uuid4().hex[:8]}"
    reduced = reduced_batch(batches)
    reduced.write.mode("errorifexists").partitionBy("batch_date").parquet(staged_path)
    staged = spark.read.schema(reduced.schema).parquet(staged_path)
    days = sorted(r["batch_date"] for r in staged.select("batch_date").distinct().collect())
    return merge_days(History.of(dim), days, staged, out_dir).table


def merge_days(history: History, days: list[dt.date], reduced: DataFrame, out_dir: str) -> History:
    """Merge the batches of ``days``, skipping to the last one that
    ``out_dir/applied`` records."""
    spark = reduced.sparkSession
    applied = list_names(spark, f"{out_dir}/applied")
    for name in applied:
        history = history.after(read_text(spark, f"{out_dir}/applied/{name}").strip())
    for day in days:
        if applied and day.isoformat() <= applied[-1]:
            continue
        step = f"{out_dir}/step-{day.isoformat()}-{uuid.uuid4().hex[:8]}"
        history = apply_batch(history, reduced.filter(F.col("batch_date") == F.lit(day)), day, step)
        write_text(spark, f"{out_dir}/applied/{day.isoformat()}", f"{step}\n")
    return history


def scd2_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily change batch applied in date order to the type 2 history."""
    return run_replay_batches(
        spark,
        read_table(spark, data_dir, "dim_trades"),
        read_table(spark, data_dir, "trade_batches"),
        work_dir(spark, "scd2_replay"),
    )


def run_rowcount_validation(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    out_dir: str,
    tables: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Load each named table from ``source_dir`` and ``target_dir``
    (``tables`` maps a name to its source and target table names), write
    ``report/`` and ``failures/``; returns the report."""
    pairs = {
        name: (read_table(spark, source_dir, s), read_table(spark, target_dir, t))
        for name, (s, t) in tables.items()
    }
    report = write_result(spark, validate_row_counts(pairs), f"{out_dir}/report")
    write_csv(validation_failures(report), f"{out_dir}/failures")
    return report


def run_table_plan(spark: SparkSession, data_dir: str, out_dir: str, plan: TablePlan) -> MigrationCheck:
    """The migration check of one table. Writes ``enriched/``, ``unmatched/``,
    ``missing/`` and ``mismatches/``. The source is cleaned once and staged;
    every other output is derived from what was written."""
    source, target, lookup = (read_table(spark, data_dir, name) for name in (plan.source, plan.target, plan.lookup))
    clean = write_stage(spark, clean_source(source, plan), f"{out_dir}/_clean")
    enriched = write_result(spark, enrich_clean(clean, lookup, plan), f"{out_dir}/enriched")
    check = check_clean(clean, target, lookup, enriched, plan)
    return replace(
        check,
        **{name: write_result(spark, getattr(check, name), f"{out_dir}/{name}") for name in ("unmatched", "missing", "mismatches")},
    )


def run_migration_validation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The migration check of the trades, with its report as ``report.csv``."""
    check = run_table_plan(spark, data_dir, out_dir, TRADES)
    report = write_stage(spark, check.report(), f"{out_dir}/_report")
    write_named_csv(spark, report, f"{out_dir}/report.csv")
    return report


def run_table_plans(spark: SparkSession, data_dir: str, out_dir: str, plans: Iterable[TablePlan]) -> DataFrame:
    """The migration check of every table in ``plans``, each with its outputs
    in a folder of its own, and one ``report/`` of ``(table_name, metric,
    value)``, which is returned."""
    reports = []
    for plan in plans:
        check = run_table_plan(spark, data_dir, f"{out_dir}/{plan.name}", plan)
        counts = check.report([*REPORT_METRICS[:-1], "unmatched_codes"])
        reports.append(counts.select(F.lit(plan.name).alias("table_name"), "metric", "value"))
    return write_result(spark, union_all(reports), f"{out_dir}/report")


def reconcile_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and target trades; returns the four-count summary."""
    return run_reconcile_trades(spark, data_dir, work_dir(spark, "reconcile_trades"))


def latest_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version, count and churn flag per trade, written and returned."""
    return run_latest_version(spark, data_dir, work_dir(spark, "latest_version"))


def clean_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text extract with quarantine and drop report; returns the clean rows."""
    return run_clean_extract(spark, data_dir, work_dir(spark, "clean_extract"))


def net_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net positions per commodity, written by net descending."""
    return run_net_positions(spark, data_dir, work_dir(spark, "net_positions"))


def limit_breach_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period a commodity's net position spent above the limit, with its
    peak, written and returned."""
    return run_limit_breach_periods(spark, data_dir, work_dir(spark, "limit_breach_periods"))


def history_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 trade history built from scratch out of the audit log, as the
    first state that later batches extend."""
    return run_history_backfill(spark, data_dir, work_dir(spark, "history_backfill"))


def enrich_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched trades, then the enriched trades, written and returned."""
    return run_enrich_trades(spark, data_dir, work_dir(spark, "enrich_trades"))


def double_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-load deduplication of the target with its audit outputs."""
    return run_double_load(spark, data_dir, work_dir(spark, "double_load"))


def json_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened and flagged metadata, written and returned."""
    return run_json_flatten(spark, data_dir, work_dir(spark, "json_flatten"))


def scd2_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after the 2024-07-01 batch, written to a new location."""
    return run_scd2_merge(spark, data_dir, work_dir(spark, "scd2_merge"))


def scd2_null_safe_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``scd2_merge_job``, but an amount or status that becomes NULL, or
    stops being NULL, is recorded as a change."""
    return run_scd2_merge(spark, data_dir, work_dir(spark, "scd2_null_safe_merge"), null_safe=True)


# Migrated tables validated by row count: name -> (source table, target table).
MIGRATED_TABLES = {"trades": ("src_trades", "tgt_trades"), "settlements": ("src_settlements", "tgt_settlements")}


def rowcount_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count validation of the migrated tables, written and returned."""
    return run_rowcount_validation(spark, data_dir, data_dir, work_dir(spark, "rowcount_validation"), MIGRATED_TABLES)


def migration_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end migration check; returns the five-count report."""
    return run_migration_validation(spark, data_dir, work_dir(spark, "migration_validation"))



def multi_table_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end migration check of trades and settlements; returns their
    combined report."""
    return run_table_plans(spark, data_dir, work_dir(spark, "multi_table_migration"), [TRADES, SETTLEMENTS])
