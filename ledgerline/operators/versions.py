"""Version logs: the newest row of each key, its version count and a churn flag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list
from ledgerline.operators.ranking import pick_per_key


def latest_version(
    frame: DataFrame,
    keys: str | Iterable[str],
    order_by: str,
    tie_break: Iterable[str] = (),
) -> DataFrame:
    """The newest row of each key: greatest ``order_by``, then greatest
    ``tie_break`` columns. A NULL ``order_by`` ranks below every value, so it
    wins only when the whole key has none. All columns are kept."""
    return pick_per_key(frame, keys, [order_by, *as_list(tie_break)], latest=True)


def version_churn(
    frame: DataFrame,
    keys: str | Iterable[str],
    order_by: str,
    threshold: int = 3,
    tie_break: Iterable[str] = (),
    count_name: str = "version_count",
    flag_name: str = "churn_flag",
    high: str = "HIGH_CHURN",
    normal: str = "NORMAL",
) -> DataFrame:
    """The newest row of each key with its row count and a churn flag.

    ``version_count`` counts every row of the key, repeated deliveries
    included; the flag is ``high`` when the count is strictly above
    ``threshold``. Count and newest row come from one partial aggregate.
    """
    picked = pick_per_key(
        frame,
        keys,
        [order_by, *as_list(tie_break)],
        latest=True,
        extra={count_name: F.count(F.lit(1))},
    )
    return picked.withColumn(
        flag_name, F.when(F.col(count_name) > threshold, F.lit(high)).otherwise(F.lit(normal))
    )
