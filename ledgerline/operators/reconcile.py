"""Reconcile a source table against its migrated target.

All functions are lazy. Keys compare with SQL equality, so a NULL key never
matches and is always reported as missing. Target keys that repeat fan out:
a trade loaded twice in the target pairs twice with its source row.

Scale notes
-----------
* Existence checks (missing or extra rows) only need the distinct keys of the
  other side. ``distinct`` aggregates partially before the shuffle, so a key
  repeated millions of times costs one row per map task, and the anti join
  reuses that hash partitioning instead of shuffling again.
* Pair checks are inner equi-joins; Spark picks broadcast or sort-merge from
  the measured sizes, and adaptive execution splits a skewed key partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline.functions.columns import all_not_null, as_list, count_metric, differ, metric_rows, union_all


def missing_rows(source: DataFrame, target: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Source rows whose key equals no non-null key of ``target``, all columns kept.

    One direction only; swap the arguments for target rows without a source row.
    """
    keys = as_list(keys)
    present = target.select(*keys).distinct()
    return source.join(present, on=keys, how="left_anti").select(*source.columns)


def extra_rows(source: DataFrame, target: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Target rows whose key has no source row; NULL target keys always qualify."""
    return missing_rows(target, source, keys)


def _pairs(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value: str,
    carry: Sequence[str],
    source_name: str,
    target_name: str,
) -> DataFrame:
    """Source rows joined to the target's ``(keys, value)`` groups, with
    ``_t_rows``, the number of target rows in the group. Counting target
    repeats before the join keeps a key loaded many times from skewing it."""
    s = source.select(*keys, *carry, F.col(value).alias(source_name))
    t = (
        target.filter(all_not_null(keys))
        .groupBy(*keys, F.col(value).alias(target_name))
        .agg(F.count(F.lit(1)).alias("_t_rows"))
    )
    return s.join(t, on=list(keys), how="inner")


def _expand(pairs: DataFrame, columns: list) -> DataFrame:
    """One output row per joined pair: each row repeated ``_t_rows`` times."""
    row = F.struct(*columns)
    return pairs.select(F.explode(F.array_repeat(row, F.col("_t_rows").cast("int"))).alias("_p")).select("_p.*")


def value_mismatches(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    value: str,
    carry: Iterable[str] = (),
    null_safe: bool = False,
    source_name: str | None = None,
    target_name: str | None = None,
    difference_name: str | None = "difference",
) -> DataFrame:
    """Matched source/target pairs whose ``value`` differs.

    One row per joined pair (target repeats fan out) with the keys, the
    ``carry`` columns of the source, both values and the absolute difference.
    Target rows are counted per ``(keys, value)`` before the join and the
    pairs re-expanded after it, so heavy repeats cross the shuffle once per
    map task.
    By default a NULL on either side is not a mismatch; ``null_safe=True``
    also reports NULL against a value, with a NULL difference.
    """
    keys = as_list(keys)
    carry = as_list(carry)
    source_name = source_name or f"source_{value}"
    target_name = target_name or f"target_{value}"
    pairs = _pairs(source, target, keys, value, carry, source_name, target_name)
    s, t = F.col(source_name), F.col(target_name)
    broken = pairs.filter(differ(s, t, null_safe))
    columns = [*[F.col(c) for c in [*keys, *carry]], s, t]
    if difference_name is not None:
        columns.append(F.abs(s - t).alias(difference_name))
    return _expand(broken, columns)


def reconciliation_summary(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    value: str | Iterable[str],
    mismatch_metric: str | None = None,
) -> DataFrame:
    """``(metric, value)`` rows: source_rows, target_rows, missing_in_target
    and ``<value>_mismatches`` for each compared value column (joined pairs,
    not keys; ``mismatch_metric`` renames it when one value is compared).

    Missing rows and mismatched pairs come from one left join of the source to
    the target pre-aggregated by ``(keys, values)``, so repeated target rows are
    counted, not shuffled.
    """
    keys, values = as_list(keys), as_list(value)
    names = [mismatch_metric] if mismatch_metric and len(values) == 1 else [f"{v}_mismatches" for v in values]
    t = (
        target.filter(all_not_null(keys))
        .groupBy(*keys, *[F.col(v).alias(f"_t{i}") for i, v in enumerate(values)])
        .agg(F.count(F.lit(1)).alias("_t_rows"))
        .withColumn("_matched", F.lit(True))
    )
    s = source.select(*keys, *[F.col(v).alias(f"_s{i}") for i, v in enumerate(values)])
    joined = s.join(t, on=keys, how="left")
    # A source row matching k target groups appears k times; it is missing
    # exactly when it appears once with no match.
    counts = joined.agg(
        F.count_if(F.col("_matched").isNull()).alias("missing_in_target"),
        *[
            F.coalesce(F.sum(F.when(differ(F.col(f"_s{i}"), F.col(f"_t{i}")), F.col("_t_rows"))), F.lit(0)).alias(name)
            for i, name in enumerate(names)
        ],
    )
    return union_all(
        [
            count_metric(source, "source_rows"),
            count_metric(target, "target_rows"),
            metric_rows(counts, ["missing_in_target", *names]),
        ]
    )


def column_mismatch_counts(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Per compared column, joined pairs that disagree and pairs of NULL against a value.

    ``mismatched_pairs`` counts pairs where both values are non-null and
    differ; ``null_vs_value_pairs`` pairs where exactly one side is NULL. Every
    compared column gives a row, zeros included. Identical target rows are
    counted before the join, which then weighs each pair by its count.
    """
    keys = as_list(keys)
    if columns is None:
        columns = [c for c in source.columns if c in target.columns and c not in keys]
    columns = list(columns)
    s = source.select(*keys, *[F.col(c).alias(f"_s{i}") for i, c in enumerate(columns)])
    t = (
        target.filter(all_not_null(keys))
        .groupBy(*keys, *[F.col(c).alias(f"_t{i}") for i, c in enumerate(columns)])
        .agg(F.count(F.lit(1)).alias("_t_rows"))
    )
    pairs = s.join(t, on=keys, how="inner")
    aggs = []
    weight = F.col("_t_rows")
    for i in range(len(columns)):
        a, b = F.col(f"_s{i}"), F.col(f"_t{i}")
        aggs.append(F.coalesce(F.sum(F.when(differ(a, b), weight)), F.lit(0)).alias(f"_m{i}"))
        aggs.append(F.coalesce(F.sum(F.when(a.isNull() != b.isNull(), weight)), F.lit(0)).alias(f"_n{i}"))
    counts = pairs.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_m{i}").cast("bigint").alias("mismatched_pairs"),
            F.col(f"_n{i}").cast("bigint").alias("null_vs_value_pairs"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*entries)))


def top_mismatches(mismatches: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` mismatch rows in ``order`` (a top-k report, planned as a
    bounded sort per partition followed by a merge of ``n`` rows each)."""
    return mismatches.orderBy(*order).limit(n)


# Ways an amount breaks in migration, tested in this order on target minus source.
BREAK_KINDS = ("PLUS_ONE", "CENT_LOST", "CENTS_DROPPED", "POINT_SHIFTED", "OTHER")


def break_kind(source: Column, target: Column) -> Column:
    """How ``target`` differs from ``source``: PLUS_ONE (1.00 added), CENT_LOST
    (0.01 lost), CENTS_DROPPED (the fraction cut off), POINT_SHIFTED (10, 100
    or 1000 times larger or smaller) or OTHER."""
    delta = target - source
    truncated = source - (source % 1)
    shifted = F.lit(False)
    for factor in (10, 100, 1000):
        shifted = shifted | (target == source * factor) | (target * factor == source)
    return (
        F.when(delta == F.lit(1), F.lit(BREAK_KINDS[0]))
        .when(delta == F.lit(-0.01).cast("decimal(3,2)"), F.lit(BREAK_KINDS[1]))
        .when((target == truncated) & (source != truncated), F.lit(BREAK_KINDS[2]))
        .when(shifted, F.lit(BREAK_KINDS[3]))
        .otherwise(F.lit(BREAK_KINDS[4]))
    )


def break_kind_counts(mismatches: DataFrame, source: str, target: str, difference: str = "difference") -> DataFrame:
    """Mismatched pairs per break kind with their total absolute difference;
    every kind gives a row, zeros included. One aggregate."""
    kind = break_kind(F.col(source), F.col(target))
    aggs = []
    for i, name in enumerate(BREAK_KINDS):
        aggs.append(F.count_if(kind == name).alias(f"_n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(kind == name, F.col(difference))), F.lit(0)).alias(f"_d{i}"))
    counts = mismatches.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("break_kind"),
            F.col(f"_n{i}").cast("bigint").alias("pairs"),
            F.col(f"_d{i}").cast("decimal(28,2)").alias("total_difference"),
        )
        for i, name in enumerate(BREAK_KINDS)
    ]
    return counts.select(F.inline(F.array(*entries)))


@dataclass(frozen=True)
class Reconciliation:
    """Lazy outputs of reconciling one source/target table pair."""

    missing: DataFrame
    extra: DataFrame
    mismatches: dict[str, DataFrame]
    columns: DataFrame
    summary: DataFrame


def reconcile_tables(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    values: Iterable[str],
    carry: Iterable[str] = (),
) -> Reconciliation:
    """Every reconciliation output for one table pair: source rows missing
    from the target, target rows without a source, mismatched pairs per value
    column (numeric values get an absolute difference), per-column
    disagreement counts over all shared columns, and a summary with one
    ``<value>_mismatches`` row per value column."""
    keys, values, carry = as_list(keys), as_list(values), as_list(carry)
    numeric = {f.name for f in source.schema.fields if isinstance(f.dataType, NumericType)}
    mismatches = {
        v: value_mismatches(source, target, keys, v, carry, difference_name="difference" if v in numeric else None)
        for v in values
    }
    return Reconciliation(
        missing=missing_rows(source, target, keys),
        extra=extra_rows(source, target, keys),
        mismatches=mismatches,
        columns=column_mismatch_counts(source, target, keys),
        summary=reconciliation_summary(source, target, keys, values),
    )
