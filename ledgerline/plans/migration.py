"""End-to-end migration check: clean and enrich the source, reconcile it with
the target and report five counts.

What to check is described by a :class:`TablePlan`, which names the tables,
keys and columns; the steps are the same for every migrated table.
:func:`migration_check` builds every output from one cleaning of the source.
The jobs write the enriched table once and derive the other outputs from what
they wrote, so the cleaning runs once however many outputs are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import count_metric, union_all
from ledgerline.operators import cleaning, enrich, reconcile
from ledgerline.sources.tables import read_table

REPORT_METRICS = [
    "total_source_rows", "total_target_rows", "missing_in_target", "amount_mismatches",
    "unmatched_commodity_codes",
]


@dataclass(frozen=True)
class TablePlan:
    """How to check one migrated table.

    ``source``, ``target`` and ``lookup`` are table names. Source rows without
    a value in every ``required`` column are left out; ``upper`` columns are
    upper-cased. Rows get the ``lookup_columns`` of the lookup rows with equal
    ``code`` and, where ``lot_size`` names one of them, their value in lots.
    ``columns`` are those of the enriched table, all by default. Source and
    target are matched on ``key`` and compared on ``value``.
    """

    name: str
    source: str
    target: str
    key: str
    value: str
    required: tuple[str, ...]
    lookup: str
    code: str
    lookup_columns: tuple[str, ...]
    lot_size: str | None = None
    upper: tuple[str, ...] = ()
    columns: tuple[str, ...] | None = None


TRADES = TablePlan(
    name="trades",
    source="src_trades",
    target="tgt_trades",
    key="trade_id",
    value="amount",
    required=("amount", "trade_date"),
    lookup="commodity_codes",
    code="commodity_code",
    lookup_columns=("commodity_name", "lot_size", "currency"),
    lot_size="lot_size",
    upper=("commodity",),
    columns=(
        "trade_id", "trade_ref", "commodity_code", "commodity_name", "amount", "currency",
        "trade_value_lots", "trade_date", "desk_id",
    ),
)
SETTLEMENTS = TablePlan(
    name="settlements",
    source="src_settlements",
    target="tgt_settlements",
    key="settlement_id",
    value="amount",
    required=("amount", "settle_date"),
    lookup="src_trades",
    code="trade_id",
    lookup_columns=("trade_ref", "commodity_code", "desk_id"),
)


@dataclass(frozen=True)
class MigrationCheck:
    """The outputs of one migration check, all lazy."""

    clean: DataFrame
    enriched: DataFrame
    unmatched: DataFrame
    missing: DataFrame
    mismatches: DataFrame
    target: DataFrame

    def report(self, metrics: Sequence[str] = REPORT_METRICS) -> DataFrame:
        """Five ``(metric, value)`` rows: enriched rows, target rows, missing
        rows, mismatched pairs and rows with an unmatched code."""
        counted = [self.enriched, self.target, self.missing, self.mismatches, self.unmatched]
        return union_all([count_metric(frame, name) for frame, name in zip(counted, metrics, strict=True)])


def clean_source(source: DataFrame, plan: TablePlan = TRADES) -> DataFrame:
    """Repeated rows once, rows without a required value dropped, ``upper``
    columns upper-cased."""
    return cleaning.clean_typed_records(source, required=plan.required, upper=plan.upper)


def enrich_clean(clean: DataFrame, lookup: DataFrame, plan: TablePlan = TRADES) -> DataFrame:
    """Cleaned rows with the lookup's columns: once per lookup row of equal
    code, or once with NULLs if there is none."""
    joined = enrich.enrich(clean, lookup, plan.code, plan.lookup_columns)
    if plan.lot_size:
        joined = enrich.with_lots(joined, plan.value, plan.lot_size)
    return joined.select(*(plan.columns or joined.columns))


def check_clean(
    clean: DataFrame, target: DataFrame, lookup: DataFrame, enriched: DataFrame, plan: TablePlan = TRADES
) -> MigrationCheck:
    """Reconcile ``enriched`` with ``target``, and find the rows of ``clean``
    whose code the ``lookup`` lacks."""
    unmatched = enrich.unmatched_references(clean, lookup, plan.code)
    missing = reconcile.missing_rows(enriched, target, plan.key)
    mismatches = reconcile.value_mismatches(enriched, target, plan.key, plan.value)
    return MigrationCheck(clean, enriched, unmatched, missing, mismatches, target)


def migration_check(
    source: DataFrame, target: DataFrame, lookup: DataFrame, plan: TablePlan = TRADES
) -> MigrationCheck:
    """Clean and enrich ``source``, then reconcile the enriched rows with
    ``target``."""
    clean = clean_source(source, plan)
    return check_clean(clean, target, lookup, enrich_clean(clean, lookup, plan), plan)


def _check(spark: SparkSession, data_dir: str) -> MigrationCheck:
    return migration_check(
        *(read_table(spark, data_dir, name) for name in (TRADES.source, TRADES.target, TRADES.lookup))
    )


def migration_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and enriched source trades."""
    return _check(spark, data_dir).enriched


def migration_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned source trades whose commodity code is not in the lookup."""
    return _check(spark, data_dir).unmatched


def migration_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched source trades that never arrived in the target."""
    return _check(spark, data_dir).missing


def migration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount differences between enriched source trades and target rows."""
    return _check(spark, data_dir).mismatches


def migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-count report of the migration check."""
    return _check(spark, data_dir).report()
