"""Pick one row per key by an ordering, as an aggregate rather than a window.

``row_number() over (partition by key ...)`` sends every row of a key to one
task. A key that holds a third of the table would make that task a third of
the job. Taking ``max``/``min`` of a struct whose leading fields are the
ordering columns gives the same row, but the aggregate runs partially on
each map task first, so every key, however hot, crosses the shuffle as at
most one row per map task.

The struct carries every other column after the ordering columns, so ties
on the ordering are broken by the row contents: the choice is deterministic
and a recomputed task picks the same row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list


def pick_per_key(
    frame: DataFrame,
    keys: str | Iterable[str],
    order_by: str | Iterable[str],
    latest: bool,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key group: the greatest (``latest=True``) or least row by
    ``order_by``, with NULLs of an ordering column ranked last either way.

    NULL keys form one group, as in ``GROUP BY``. ``extra`` maps output names to
    aggregates computed over the whole group in the same pass. Output columns
    are the frame's, in order, then the extra ones.
    """
    keys = as_list(keys)
    order_by = as_list(order_by)
    others = [c for c in frame.columns if c not in keys]
    ordering = []
    for i, c in enumerate(order_by):
        present = F.col(c).isNotNull() if latest else F.col(c).isNull()
        ordering += [present.alias(f"_p{i}"), F.col(c).alias(f"_o{i}")]
    row = F.struct(*ordering, *[F.col(c) for c in others])
    best = (F.max(row) if latest else F.min(row)).alias("_best")
    extra = extra or {}
    picked = frame.groupBy(*keys).agg(best, *[agg.alias(name) for name, agg in extra.items()])
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in frame.columns],
        *extra.keys(),
    )
