"""Interleaving the sources of a corpus at target weights.

Each source is cut into blocks of equal text volume. Time is counted in slots
of one block. Block ``k`` of a source with the share ``w`` is released at slot
``k / w`` and due at ``(k + 1) / w``, and the released block with the earliest
deadline goes next. Every block then runs within its window, so at any time
each source is less than one block away from its target.

With shares in whole parts of a period the schedule repeats, so it is made once
for a period and each block computes its slot by itself. When a source runs
out, the others share its part, with a new period schedule.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots after which the schedule repeats; shares are multiples of its inverse.
PERIOD = 1000
#: Code points in a block.
BLOCK_CHARS = 65_536
#: Documents that one task puts in order, on average.
BUCKET_ROWS = 20_000
#: Stretches of the schedule that are sent to all tasks, a few kilobytes each at
#: most; more are joined like any other table.
BROADCAST_STRETCHES = 20_000
#: Target weights; the weight of ``None`` is dealt equally to the sources not named.
WEIGHTS = {"src0": 0.2, "src1": 0.1, "src2": 0.1, "src3": 0.05, None: 0.55}


@dataclass(frozen=True)
class Stretch:
    """Blocks ``first`` to ``last`` of a source, dealt ``share`` per period
    from the period ``start`` on; ``slots`` are theirs within a period."""

    source: str | None
    first: int
    last: int
    share: int
    start: int
    slots: list[int]

    def slot(self, block: int, period: int) -> int:
        """The slot of a block, counted from the stretch's first period."""
        turn = block - self.first
        return turn // self.share * period + self.slots[turn % self.share]


def whole_shares(weights: dict, period: int = PERIOD) -> dict:
    """Weights as whole parts of ``period``, at least one each."""
    total = sum(weights.values())
    exact = {source: max(1.0, weight / total * period) for source, weight in weights.items()}
    exact = {source: share * period / sum(exact.values()) for source, share in exact.items()}
    shares = {source: max(1, int(share)) for source, share in exact.items()}
    by_rest = sorted(shares, key=lambda s: (shares[s] - exact[s], str(s)))
    at = 0
    while (missing := period - sum(shares.values())) != 0:
        source = by_rest[at % len(by_rest)]
        if missing > 0 or shares[source] > 1:
            shares[source] += 1 if missing > 0 else -1
        at += 1
    return shares


def period_schedule(shares: dict, period: int = PERIOD) -> dict:
    """The slots of each source in one period, by earliest deadline among the
    released blocks."""
    releases = sorted(
        (k * period // share, -(-(k + 1) * period // share), number, source)
        for number, (source, share) in enumerate(shares.items())
        for k in range(share)
    )
    slots: dict = {source: [] for source in shares}
    ready: list = []
    at = 0
    for slot in range(period):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        slots[heapq.heappop(ready)[2]].append(slot)
    return slots


def stretches(blocks: dict, weights: dict, period: int = PERIOD) -> list[Stretch]:
    """The schedule of sources with so many ``blocks`` each. There are at most
    as many stretches per source as sources."""
    left = {source: n for source, n in blocks.items() if n > 0}
    found, start = [], 0
    while left:
        shares = whole_shares({source: weights[source] for source in left}, period)
        slots = period_schedule(shares, period)
        periods = min(-(-n // shares[source]) for source, n in left.items())
        for source, n in list(left.items()):
            done = blocks[source] - n
            given = min(n, periods * shares[source])
            found.append(Stretch(source, done, done + given - 1, shares[source], start, slots[source]))
            left[source] -= given
            if not left[source]:
                del left[source]
        start += periods
    return found


def source_weights(sources: list, weights: dict) -> dict:
    """The weight of each source: its own, or an equal part of that of
    ``None``, which is the least of all if not given."""
    others = sum(source is None or source not in weights for source in sources)
    rest = weights.get(None, min(weights.values()))
    return {s: rest / others if s is None or s not in weights else weights[s] for s in sources}


def mix_sources(
    docs: DataFrame,
    weights: dict | None = None,
    identifier: str = "doc_id",
    text: str = "text",
    source: str = "source",
    period: int = PERIOD,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Give every row of ``docs`` its place in the mix.

    Returns ``row`` (the caller's row as a struct), ``stream`` (its source;
    rows without one are a stream too), ``block``, ``slot``,
    ``turn``, which orders the rows of a slot, and ``progress``, the share of
    all slots before this one. All rows are kept; a source that
    runs out leaves its share to the rest. The order within a source is a
    random one by identifier. NULL texts count as empty; repeated rows stand
    side by side; an empty table gives an empty result. The schedule is made for
    every source anew when one runs out, so its size grows with the square of
    the number of sources; the period has two slots or more for each.
    """
    weights = weights or WEIGHTS
    if min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    given = docs.select(
        F.struct("*").alias("row"),
        F.col(f"`{source}`").alias("stream"),
        # Plain equality lets the joins below use the order of the window.
        F.coalesce(f"`{source}`", F.lit("")).alias("named"),
        F.col(f"`{source}`").isNull().alias("unnamed"),
        (F.coalesce(F.char_length(f"`{text}`"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64(f"`{identifier}`").alias("turn"),
    )
    buckets = docs.count() // BUCKET_ROWS + 1
    given = given.withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    part = ["unnamed", "named", "bucket"]
    totals = given.groupBy("stream", *part).agg(F.sum("size").alias("total"))
    before = Window.partitionBy("unnamed", "named").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    lengths = {row[0]: -(-row[1] // block_chars) for row in totals.groupBy("stream").agg(F.sum("total")).collect()}

    spark = docs.sparkSession
    period = max(period, 2 * len(lengths))
    found = stretches(lengths, source_weights(list(lengths), weights), period)
    plan = [(s.source, s.first, s.last, s.share, s.start, s.slots) for s in found]
    end = max((period * s.start + s.slot(s.last, period) for s in found), default=0) + 1
    schedule = spark.createDataFrame(
        plan, "for_stream string, first long, last long, share int, start long, slots array<int>"
    )
    if len(plan) <= BROADCAST_STRETCHES:
        schedule = F.broadcast(schedule)
    inside = Window.partitionBy(*part).orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    placed = given.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    blocks = placed.join(offsets, part).withColumn("block", F.floor((F.col("offset") + F.col("inside")) / block_chars))
    due = F.col("stream").eqNullSafe(F.col("for_stream")) & F.col("block").between(F.col("first"), F.col("last"))
    turn = F.col("block") - F.col("first")
    slot = (F.col("start") + F.floor(turn / F.col("share"))) * period + F.get("slots", (turn % F.col("share")).cast("int"))
    return blocks.join(schedule, due).select(
        "row", "stream", "block", slot.alias("slot"), "turn", (slot / end).alias("progress")
    )


def in_mixed_order(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """All rows of ``docs`` in the order of the mix, which the files keep when
    they are written. Slots hold equal volumes of text, so equal numbers of
    them make even partitions without a look at the data."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.floor(F.col("progress") * partitions).cast("int")
    return mix_sources(docs, weights).repartitionById(partitions, at).sortWithinPartitions("slot", "turn").select("row.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The place of every document in the mix of sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "row.source", "stream", "block", "slot", "turn")
