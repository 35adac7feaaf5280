"""What is left to do before the target replaces the source: correct it, and
mend what other tables refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.corrections import corrected, corrections, orphaned_references
from ledgerline.plans.outputs import write_result
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table

# Of a trade's target rows the first loaded is kept, then the smallest amount.
KEPT_LOAD = ["loaded_at", "amount"]

# Tables that refer to trades, by the column that counts their rows.
REFERENCES = {
    "settlement_rows": "tgt_settlements",
    "version_rows": "trade_versions",
    "metadata_rows": "trade_metadata",
    "history_rows": "dim_trades",
}


def run_target_correction(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes ``corrections/``, applies them and writes the ``corrected/``
    target; fails when that still differs from the source."""
    source = read_table(spark, data_dir, "src_trades")
    target = read_table(spark, data_dir, "tgt_trades")
    edits = write_result(spark, corrections(source, target, "trade_id", "amount", KEPT_LOAD), f"{out_dir}/corrections")
    after = corrected(source, target, edits, "trade_id", "amount", KEPT_LOAD)
    after = write_result(spark, after, f"{out_dir}/corrected")
    if not corrections(source, after, "trade_id", "amount", KEPT_LOAD).isEmpty():
        raise RuntimeError("the corrected target does not reconcile with the source")
    return edits


def run_orphan_references(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes ``orphans/``: trades absent from the target that other tables
    refer to, with the rows of each."""
    references = {name: read_table(spark, data_dir, table) for name, table in REFERENCES.items()}
    orphans = orphaned_references(references, read_table(spark, data_dir, "tgt_trades"), "trade_id")
    return write_result(spark, orphans, f"{out_dir}/orphans")


def target_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edits that bring the target in line with the source, written and
    proved; one row per trade to correct."""
    return run_target_correction(spark, data_dir, work_dir(spark, "target_correction"))


def orphan_reference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades absent from the target that settlements, versions, metadata or
    history still refer to, with how many rows of each."""
    return run_orphan_references(spark, data_dir, work_dir(spark, "orphan_references"))
