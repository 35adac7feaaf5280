"""Row-count and distinct-key validation of migrated table pairs.

Each side is one partial aggregate; all pairs are one union and one final
aggregate, so validating many tables is one job with no table data on the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import union_all


def validate_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per pair: table_name, source_rows, target_rows, signed
    difference (source minus target) and PASS when it is 0, else FAIL. Only
    counts are compared; an empty table gives a count of 0."""
    sides = []
    for name, (source, target) in pairs.items():
        for side, frame in (("source", source), ("target", target)):
            sides.append(
                frame.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"), "rows"
                )
            )
    counts = union_all(sides).groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "source", F.col("rows"))).cast("bigint").alias("source_rows"),
        F.sum(F.when(F.col("side") == "target", F.col("rows"))).cast("bigint").alias("target_rows"),
    )
    return counts.withColumn("difference", F.col("source_rows") - F.col("target_rows")).withColumn(
        "status", F.when(F.col("difference") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    )


def validation_failures(report: DataFrame) -> DataFrame:
    """The failing pairs of a validation report; empty means all passed."""
    return report.filter(F.col("status") == "FAIL")


def approx_distinct_keys(
    pairs: Mapping[str, tuple[DataFrame, DataFrame, str]],
    lg_config_k: int = 16,
) -> DataFrame:
    """Estimated distinct non-null key counts on both sides of each pair.

    ``pairs`` maps a table name to ``(source, target, key)``. Each side keeps
    one HyperLogLog sketch with ``2**lg_config_k`` buckets (relative standard
    error about ``1.04 / 2**(lg_config_k/2)``, 0.4% at the default), built per
    task and merged, so memory is fixed whatever the table size.
    """
    sides = []
    for name, (source, target, key) in pairs.items():
        for side, frame in (("source", source), ("target", target)):
            sides.append(
                frame.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).alias("keys")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"), "keys"
                )
            )
    return union_all(sides).groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "source", F.col("keys"))).cast("double").alias("source_distinct_keys"),
        F.sum(F.when(F.col("side") == "target", F.col("keys"))).cast("double").alias("target_distinct_keys"),
    )
