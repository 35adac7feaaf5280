"""Bring a target table in line with its source: list the edits, apply them.

The list is the difference between the two tables by key, so once it has been
applied the same comparison finds nothing more to correct, which is how a job
proves it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list, differ
from ledgerline.operators.ranking import pick_per_key

INSERT, UPDATE, DELETE, DEDUPLICATE = "INSERT", "UPDATE", "DELETE", "DEDUPLICATE"


def corrections(
    source: DataFrame, target: DataFrame, key: str, value: str, order_by: str | Iterable[str]
) -> DataFrame:
    """One row per ``key`` whose target rows must change.

    ``source`` has one row per key. Of a key's target rows the first by
    ``order_by`` is kept, NULL last; those without a key form one group.
    ``action`` is INSERT for a key that only the source has, DELETE for one
    that only the target has, UPDATE when the kept row's ``value`` differs from
    the source's, NULL counting as a value, and DEDUPLICATE when only its
    repeats must go. ``rows_to_delete`` counts the target rows to remove.

    Target rows are reduced to one per key before the join, on the map side
    too, so a key loaded many times is no burden.
    """
    order_by = as_list(order_by)
    loads = target.select(key, *{value: None, **dict.fromkeys(order_by)})
    kept = pick_per_key(loads, key, order_by, latest=False, extra={"_rows": F.count(F.lit(1))})
    theirs = kept.select(key, F.col(value).alias(f"target_{value}"), "_rows")
    ours = source.select(key, F.col(value).alias(f"source_{value}"), F.lit(True).alias("_ours"))
    rows = F.coalesce("_rows", F.lit(0))
    action = (
        F.when(F.col("_rows").isNull(), INSERT)
        .when(F.col("_ours").isNull(), DELETE)
        .when(differ(F.col(f"source_{value}"), F.col(f"target_{value}"), null_safe=True), UPDATE)
        .when(F.col("_rows") > 1, DEDUPLICATE)
    )
    return (
        ours.join(theirs, key, "full_outer")
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .select(
            key, "action", f"source_{value}", f"target_{value}",
            (rows - F.col("action").isin(UPDATE, DEDUPLICATE).cast("long")).alias("rows_to_delete"),
        )
    )


def corrected(
    source: DataFrame, target: DataFrame, edits: DataFrame, key: str, value: str, order_by: str | Iterable[str]
) -> DataFrame:
    """``target`` after the ``edits`` that :func:`corrections` lists: inserted
    rows are the source's, updated ones keep all but the ``value``, and one row
    per key is left."""
    kept = pick_per_key(target, key, order_by, latest=False)
    planned = edits.select(F.col(key).alias("_key"), "action", F.col(f"source_{value}").alias("_value"))
    edited = kept.join(planned, F.col(key).eqNullSafe(F.col("_key")), "left").filter(
        F.coalesce(F.col("action") != DELETE, F.lit(True))
    )
    updated = F.when(F.col("action") == UPDATE, F.col("_value")).otherwise(F.col(value))
    new_keys = edits.filter(F.col("action") == INSERT).select(key)
    inserted = source.join(new_keys, key, "left_semi")
    return edited.withColumn(value, updated).select(*target.columns).unionByName(inserted.select(*target.columns))


def orphaned_references(references: dict[str, DataFrame], present: DataFrame, key: str) -> DataFrame:
    """Keys that tables refer to but ``present`` lacks, with the rows of each
    table that carry them.

    ``references`` maps an output column to the table it counts. NULL refers
    to nothing and stands for no row. All tables are counted in one aggregate,
    combined on the map side, before a single anti join on distinct keys.
    """
    tagged = None
    for name, table in references.items():
        rows = table.select(key, F.lit(name).alias("_table"))
        tagged = rows if tagged is None else tagged.union(rows)
    counts = tagged.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count_if(F.col("_table") == name).alias(name) for name in references]
    )
    return counts.join(present.select(key).distinct(), key, "left_anti")
