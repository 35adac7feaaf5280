"""Build a type 2 history out of a log of versions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_list
from ledgerline.operators.ranking import pick_per_key
from ledgerline.operators.scd2 import CURRENT, VALID_FROM, VALID_TO


def undated_versions(log: DataFrame, time: str, identifier: str) -> DataFrame:
    """The versions without a ``time``, once each: they have no place in a
    history."""
    return log.filter(F.col(time).isNull()).dropDuplicates([identifier])


def history_from_log(
    log: DataFrame,
    keys: str | Iterable[str],
    time: str,
    tie_break: str | Iterable[str],
    tracked: str | Iterable[str],
    carry: str | Iterable[str] = (),
) -> DataFrame:
    """The type 2 history that a log of versions describes, in any row order.

    A key's state on a day is its last version of that day by ``time`` and
    ``tie_break``. A day opens a row when a ``tracked`` column differs from the
    day before it in the log, NULL counting as a value, and the key's first day
    always does. Rows hold the keys, the ``carry`` and ``tracked`` columns of
    that state, and a half-open validity that ends where the next row starts;
    the last one is open and current. Versions without a ``time`` are left
    out and repeated versions change nothing.

    The log is first reduced to one row per key and day, on the map side too,
    so a key with a great many versions is spread over all tasks, and the
    window over its days never holds more rows than the log has days.
    """
    keys, tie_break, tracked, carry = map(as_list, (keys, tie_break, tracked, carry))
    dated = log.filter(F.col(time).isNotNull()).select(
        *keys, *carry, *tracked, F.to_date(time).alias(VALID_FROM), F.col(time).alias("_time"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_break)],
    )
    ties = [f"_tie{i}" for i in range(len(tie_break))]
    daily = pick_per_key(dated, [*keys, VALID_FROM], ["_time", *ties], latest=True)
    days = Window.partitionBy(*keys).orderBy(VALID_FROM)
    state = F.struct(*tracked)
    opened = daily.withColumn("_before", F.lag(state).over(days)).filter(~F.col("_before").eqNullSafe(state))
    return opened.withColumn(VALID_TO, F.lead(VALID_FROM).over(days)).select(
        *keys, *carry, *tracked, F.col(VALID_TO).isNull().alias(CURRENT), VALID_FROM, VALID_TO
    )
