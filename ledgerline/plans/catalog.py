"""Every named query of the library, as functions of ``(spark, data_dir)``.

``python -m ledgerline`` runs one of them by name; the tests use this map to
compare each query that has reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.streaming import jobs as streaming
from ledgerline.plans import (
    cleaning,
    cutover,
    duplicates,
    enrichment,
    exports,
    jobs,
    metadata,
    migration,
    positions,
    reconciliation,
    validation,
    versions,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "recon_missing_rows": reconciliation.recon_missing_rows,
    "recon_extra_rows": reconciliation.recon_extra_rows,
    "recon_value_mismatches": reconciliation.recon_value_mismatches,
    "recon_null_safe_mismatches": reconciliation.recon_null_safe_mismatches,
    "recon_summary": reconciliation.recon_summary,
    "recon_after_dedup": reconciliation.recon_after_dedup,
    "settlement_after_dedup": reconciliation.settlement_after_dedup,
    "recon_column_mismatch_counts": reconciliation.recon_column_mismatch_counts,
    "top_amount_mismatches": reconciliation.top_amount_mismatches,
    "settlement_missing_rows": reconciliation.settlement_missing_rows,
    "settlement_value_mismatches": reconciliation.settlement_value_mismatches,
    "settlement_recon_summary": reconciliation.settlement_recon_summary,
    "settlement_duplicate_keys": reconciliation.settlement_duplicate_keys,
    "latest_version": versions.latest_version,
    "version_churn": versions.version_churn,
    "history_vs_dim_current": versions.history_vs_dim_current,
    "duplicate_keys": duplicates.duplicate_keys,
    "dedup_keep_first": duplicates.dedup_keep_first,
    "dedup_removed_rows": duplicates.dedup_removed_rows,
    "dedup_summary": duplicates.dedup_summary,
    "exact_duplicate_rows": duplicates.exact_duplicate_rows,
    "batch_latest_per_key": duplicates.batch_latest_per_key,
    "batch_key_violations": duplicates.batch_key_violations,
    "clean_records": cleaning.clean_records,
    "clean_rejects": cleaning.clean_rejects,
    "clean_drop_report": cleaning.clean_drop_report,
    "clean_typed_records": cleaning.clean_typed_records,
    "net_positions": positions.net_positions,
    "net_positions_by_desk": positions.net_positions_by_desk,
    "approx_amount_quantiles": positions.approx_amount_quantiles,
    "lookup_unmatched": enrichment.lookup_unmatched,
    "lookup_unmatched_codes": enrichment.lookup_unmatched_codes,
    "lookup_enrich": enrichment.lookup_enrich,
    "lookup_duplicate_codes": enrichment.lookup_duplicate_codes,
    "enriched_lots_by_commodity": enrichment.enriched_lots_by_commodity,
    "json_flatten": metadata.json_flatten,
    "json_quality_issues": metadata.json_quality_issues,
    "json_field_inventory": metadata.json_field_inventory,
    "rowcount_validation": validation.rowcount_validation,
    "rowcount_failures": validation.rowcount_failures,
    "approx_distinct_key_validation": validation.approx_distinct_key_validation,
    "migration_enriched": migration.migration_enriched,
    "migration_unmatched": migration.migration_unmatched,
    "migration_missing": migration.migration_missing,
    "migration_mismatches": migration.migration_mismatches,
    "migration_report": migration.migration_report,
    "reconcile_trades_job": jobs.reconcile_trades_job,
    "latest_version_job": jobs.latest_version_job,
    "clean_extract_job": jobs.clean_extract_job,
    "net_position_job": jobs.net_position_job,
    "enrich_trades_job": jobs.enrich_trades_job,
    "double_load_job": jobs.double_load_job,
    "json_flatten_job": jobs.json_flatten_job,
    "scd2_merge_job": jobs.scd2_merge_job,
    "scd2_null_safe_merge_job": jobs.scd2_null_safe_merge_job,
    "rowcount_validation_job": jobs.rowcount_validation_job,
    "migration_validation_job": jobs.migration_validation_job,
    "multi_table_migration_job": jobs.multi_table_migration_job,
    "history_backfill_job": jobs.history_backfill_job,
    "limit_breach_periods_job": jobs.limit_breach_periods_job,
    "target_correction_job": cutover.target_correction_job,
    "orphan_reference_job": cutover.orphan_reference_job,
    "scd2_replay_batches": jobs.scd2_replay_batches,
    "csv_sink": exports.csv_sink,
    "stream_latest_version": streaming.stream_latest_version,
    "stream_version_churn": streaming.stream_version_churn,
    "stream_dedup_first_load": streaming.stream_dedup_first_load,
    "stream_clean_extract": streaming.stream_clean_extract,
    "stream_json_flatten": streaming.stream_json_flatten,
    "stream_scd2_batches": streaming.stream_scd2_batches,
    "stream_recon_missing": streaming.stream_recon_missing,
    "stream_mismatch_alerts": streaming.stream_mismatch_alerts,
    "amount_break_kinds": reconciliation.amount_break_kinds,
    "settlement_column_mismatch_counts": reconciliation.settlement_column_mismatch_counts,
    "trade_settlement_coverage": reconciliation.trade_settlement_coverage,
    "late_audit_rows": versions.late_audit_rows,
    "recon_status_mismatches": reconciliation.recon_status_mismatches,
    "settlement_extra_rows": reconciliation.settlement_extra_rows,
    "lookup_code_suggestions": enrichment.lookup_code_suggestions,
    "version_time_ties": versions.version_time_ties,
}
