"""Distribution profiles of a numeric column per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list


def approx_quantiles(
    frame: DataFrame,
    group_by: str | Iterable[str],
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 1000,
    count_name: str = "trade_rows",
) -> DataFrame:
    """Per group: the exact row count and approximate quantiles of ``value``.

    Each quantile is a value of the group whose rank is within
    ``1 / accuracy`` of the group's non-null count from the exact rank. The
    sketches are merged across tasks, so a hot group is summarised map-side.
    Quantiles are NULL for a group without values; the type is the value's.
    """
    keys = as_list(group_by)
    sketch = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    value_type = frame.schema[value].dataType.simpleString()
    summary = frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), sketch.alias("_q")
    )
    return summary.select(
        *keys,
        count_name,
        *[F.col("_q")[i].cast(value_type).alias(name) for i, name in enumerate(names)],
    )
