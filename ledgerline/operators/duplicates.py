"""Duplicate loads: repeated keys, first-load deduplication and its audit.

Every function aggregates rather than ranking in a window, so a key repeated
a great many times is reduced on the map side before any shuffle. Removed
rows are the bag difference of the input and the kept rows; ``exceptAll``
groups by every column, which spreads the rows of a hot key over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import all_not_null, as_list, metric_rows
from ledgerline.operators.ranking import pick_per_key


def duplicate_keys(frame: DataFrame, keys: str | Iterable[str], count_name: str = "occurrence_count") -> DataFrame:
    """Keys occurring in more than one row, with their row count. NULL keys form
    one group, reported when it has two or more rows."""
    keys = as_list(keys)
    return (
        frame.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def keep_first(
    frame: DataFrame,
    keys: str | Iterable[str],
    order_by: str,
    tie_break: Iterable[str] = (),
) -> DataFrame:
    """The earliest row of each key group by ``order_by`` (NULL last). Rows
    tied on the ordering are decided by their contents, deterministically."""
    return pick_per_key(frame, keys, [order_by, *as_list(tie_break)], latest=False)


def keep_latest(
    frame: DataFrame,
    keys: str | Iterable[str],
    order_by: str,
    tie_break: Iterable[str] = (),
    drop_null_keys: bool = True,
) -> DataFrame:
    """The latest row of each key group by ``order_by`` (NULL last), optionally
    dropping rows with a NULL key first."""
    keys = as_list(keys)
    if drop_null_keys:
        frame = frame.filter(all_not_null(keys))
    return pick_per_key(frame, keys, [order_by, *as_list(tie_break)], latest=True)


def removed_duplicates(
    frame: DataFrame,
    keys: str | Iterable[str],
    order_by: str,
    tie_break: Iterable[str] = (),
) -> DataFrame:
    """The rows :func:`keep_first` discards: each group of n rows gives n - 1.

    As bags, kept plus removed equals the input, copies included."""
    return frame.exceptAll(keep_first(frame, keys, order_by, tie_break))


def dedup_summary(frame: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Three ``(metric, value)`` rows: original_rows, deduped_rows (key groups,
    NULL counting as one) and removed_rows, their difference."""
    keys = as_list(keys)
    groups = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("original_rows"),
        F.count(F.lit(1)).alias("deduped_rows"),
    ).withColumn("removed_rows", F.col("original_rows") - F.col("deduped_rows"))
    return metric_rows(totals, ["original_rows", "deduped_rows", "removed_rows"])


def exact_duplicates(frame: DataFrame, count_name: str = "occurrence_count") -> DataFrame:
    """Each distinct row occurring two or more times, once, with its count.
    NULL equals NULL and text compares exactly."""
    return (
        frame.groupBy(*frame.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def batch_key_violations(
    frame: DataFrame,
    batch: str,
    keys: str | Iterable[str],
) -> DataFrame:
    """Per batch: total_rows, null_key_rows, duplicate_keys (non-null keys in
    more than one row) and duplicate_rows (the rows carrying them).

    Two aggregates: rows are first counted per (batch, key), then per batch.
    """
    keys = as_list(keys)
    per_key = frame.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias("_n"))
    has_key = all_not_null(keys)
    return per_key.groupBy(batch).agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(has_key & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(has_key & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_rows"),
    )
