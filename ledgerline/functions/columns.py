"""Small column and report helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_list(cols: str | Iterable[str]) -> list[str]:
    """Accept one column name or several."""
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def metric_rows(frame: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Turn the named columns of a one-row aggregate into ``(metric, value)`` rows.

    The rows come out in the order of ``metrics``; values are ``bigint``.
    """
    entries = [
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("bigint").alias("value"))
        for name in metrics
    ]
    return frame.select(F.inline(F.array(*entries)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames aligned by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_metric(frame: DataFrame, name: str) -> DataFrame:
    """A one-row ``(metric, value)`` frame holding the row count of ``frame``."""
    return frame.agg(F.count(F.lit(1)).alias(name)).transform(lambda d: metric_rows(d, [name]))


def differ(a: Column, b: Column, null_safe: bool = False) -> Column:
    """True when two values differ.

    By default both must be non-null (SQL ``!=``). With ``null_safe`` NULL is a
    value: NULL against a value differs, NULL against NULL does not.
    """
    if null_safe:
        return ~a.eqNullSafe(b)
    return a.isNotNull() & b.isNotNull() & (a != b)


def all_not_null(cols: Sequence[str]) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
