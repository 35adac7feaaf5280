"""Net positions per group against a limit, in total and through time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list


def net_positions(
    frame: DataFrame,
    group_by: str | Iterable[str],
    direction: str = "direction",
    amount: str = "amount",
    limit: float | int = 50000,
    buy: str = "BUY",
    sell: str = "SELL",
    sum_type: str = "decimal(28,2)",
) -> DataFrame:
    """Per group: ``gross_buy`` (direction exactly ``buy``), ``gross_sell``
    (exactly ``sell``), ``net_position`` (positive for ``buy``, negative for
    everything else, unknown and NULL directions included) and ``status``
    BREACHED when the net is strictly above ``limit``, else OK.

    Groups are values as stored; NULL is a group. NULL amounts add nothing and
    an empty sum is 0. Rows are ordered by net position, largest first. The
    three sums are one partial aggregate, so a hot group is combined map-side.
    """
    keys = as_list(group_by)
    d, a = F.col(direction), F.col(amount)
    is_buy = F.coalesce(d == buy, F.lit(False))

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast(sum_type)

    sums = frame.groupBy(*keys).agg(
        total(F.when(is_buy, a)).alias("gross_buy"),
        total(F.when(d == sell, a)).alias("gross_sell"),
        total(F.when(is_buy, a).otherwise(-a)).alias("net_position"),
    )
    return sums.withColumn(
        "status", F.when(F.col("net_position") > F.lit(limit), F.lit("BREACHED")).otherwise(F.lit("OK"))
    ).orderBy(F.col("net_position").desc(), *[F.col(k).asc_nulls_first() for k in keys])


def breach_periods(
    frame: DataFrame,
    group_by: str | Iterable[str],
    day: str,
    direction: str = "direction",
    amount: str = "amount",
    limit: float | int = 50000,
    buy: str = "BUY",
    sum_type: str = "decimal(28,2)",
) -> DataFrame:
    """Every unbroken run of days on which a group's position was above
    ``limit``.

    The position on a day sums the amounts up to and including it, positive for
    ``buy`` and negative for everything else; only days with a row count.
    ``breach_start`` is the first day of a run, ``breach_end`` the group's next
    day after it, NULL if none follows, and ``peak_position`` the greatest
    position in it. Rows without a day are left out; NULL is a group, and NULL
    amounts add nothing.

    Amounts are summed per group and day first, on the map side too, so a group
    with most of the rows is spread over all tasks, and the windows over its
    days never hold more rows than there are days.
    """
    keys = as_list(group_by)
    signed = F.when(F.col(direction) == buy, F.col(amount)).otherwise(-F.col(amount))
    daily = frame.filter(F.col(day).isNotNull()).groupBy(*keys, day).agg(F.sum(signed).alias("_moved"))
    days = Window.partitionBy(*keys).orderBy(day)
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.coalesce(F.sum("_moved").over(so_far), F.lit(0)).cast(sum_type)
    followed = daily.withColumn("_position", position).withColumn("_next", F.lead(day).over(days))
    # Days within the limit so far: the same throughout an unbroken run.
    runs = followed.withColumn("_run", F.count_if(F.col("_position") <= limit).over(so_far))
    return runs.filter(F.col("_position") > limit).groupBy(*keys, "_run").agg(
        F.min(day).alias("breach_start"),
        F.max_by("_next", day).alias("breach_end"),
        F.max("_position").alias("peak_position"),
    ).drop("_run")
