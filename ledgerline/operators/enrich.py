"""Enrichment of facts from a lookup table.

Codes compare exactly (case and spaces included) and a NULL code never
matches. A code listed twice in the lookup multiplies its facts; use
:func:`ledgerline.operators.duplicates.duplicate_keys` on the lookup to find
such codes first.

No broadcast is forced: the planner broadcasts the lookup when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks at run time), and otherwise sort-merge joins it, with
skewed code partitions split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list
from ledgerline.functions.numbers import divide_half_up


def unmatched_references(facts: DataFrame, lookup: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Fact rows whose key has no lookup entry; rows, not distinct codes."""
    keys = as_list(keys)
    return facts.join(lookup.select(*keys).distinct(), on=keys, how="left_anti").select(*facts.columns)


def unmatched_codes(facts: DataFrame, lookup: DataFrame, keys: str | Iterable[str], count_name: str = "trade_rows") -> DataFrame:
    """Distinct unmatched keys (NULL is one value) with their number of fact rows."""
    keys = as_list(keys)
    return unmatched_references(facts, lookup, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Iterable[str],
    columns: Iterable[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Facts with the lookup ``columns`` added (all non-key lookup columns by
    default). Left join by default: unmatched facts keep NULL lookup columns.
    A lookup column whose name clashes with a fact column replaces it."""
    keys = as_list(keys)
    if columns is None:
        columns = [c for c in lookup.columns if c not in keys]
    columns = list(columns)
    kept_facts = facts.select(*[c for c in facts.columns if c not in columns])
    return kept_facts.join(lookup.select(*keys, *columns), on=keys, how=how)


def with_lots(frame: DataFrame, amount: str = "amount", lot_size: str = "lot_size",
              name: str = "trade_value_lots", scale: int = 2, type_name: str = "decimal(18,2)") -> DataFrame:
    """Adds ``amount / lot_size`` rounded half away from zero to ``scale``
    places; NULL when either is NULL or the lot size is 0."""
    return frame.withColumn(name, divide_half_up(F.col(amount), F.col(lot_size), scale, type_name))


def normalized_code(code: Column) -> Column:
    """A code upper-cased with all white space removed, for near matches."""
    return F.upper(F.regexp_replace(code, r"(?U)\s+", ""))


def code_suggestions(facts: DataFrame, lookup: DataFrame, key: str, count_name: str = "trade_rows") -> DataFrame:
    """Unmatched fact codes with the lookup codes they equal once upper-cased
    and stripped of white space: one row per (code, suggested_code), or one
    row with a NULL suggestion when nothing is near. ``trade_rows`` counts the
    fact rows carrying the code."""
    unmatched = unmatched_codes(facts, lookup, key, count_name)
    candidates = lookup.select(F.col(key).alias("suggested_code")).filter(F.col("suggested_code").isNotNull()).distinct()
    joined = unmatched.join(
        candidates, normalized_code(unmatched[key]) == normalized_code(candidates["suggested_code"]), "left"
    )
    return joined.select(key, count_name, "suggested_code")
