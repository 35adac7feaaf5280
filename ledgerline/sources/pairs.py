"""Same-named tables in a source folder and a target folder, as pairs.

A migration run leaves each migrated table twice: once where it came from
and once where it went. :func:`read_table_pairs` builds one lazy reader per
side, so validating many tables is a single plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import union_all

Reader = Callable[[SparkSession, str], DataFrame]


def read_table_pairs(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    names: Iterable[str],
    reader: Reader,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """``{name: (source, target)}`` for every table name, each side read by
    ``reader(spark, path)`` from ``<dir>/<name>``."""
    return {
        name: (
            reader(spark, f"{source_dir.rstrip('/')}/{name}"),
            reader(spark, f"{target_dir.rstrip('/')}/{name}"),
        )
        for name in names
    }


def pair_row_counts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per ``(table_name, side)`` with ``row_count``, the rows read."""
    sides = []
    for name, (source, target) in pairs.items():
        for side, frame in (("source", source), ("target", target)):
            sides.append(
                frame.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"), "row_count"
                )
            )
    return union_all(sides)
