"""Exact duplicates by deterministic block naming, without hashes as identity.

Texts without their white space are cut into blocks of a fixed size. Sorted
blocks are named by integers, equal blocks alike. Then the names of adjacent
blocks are paired and the pairs named in the same way, until each document has
a single name: two texts are equal exactly when theirs are. All work is done
by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import WHITE_SPACE, written

#: Characters in a block.
BLOCK_CHARS = 4096
#: Values that occur at least so often are named apart from the sort, at most
#: ``FREQUENT_VALUES`` of them, so that no task gets all copies of one.
FREQUENT_ROWS = 1000
FREQUENT_VALUES = 1000


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; NULL as empty."""
    cut = reduce(lambda c, white: F.replace(c, F.lit(white), F.lit("")), WHITE_SPACE, text)
    return F.coalesce(cut, F.lit(""))


def _blocks(text: Column) -> Column:
    whole = F.array(text)
    return F.when(F.char_length(text) <= BLOCK_CHARS, whole).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    )


def name_values(rows: DataFrame) -> DataFrame:
    """``rows`` with an integer ``name`` in place of ``value``, the same for
    equal values and only for those.

    Values are spread over tasks, sorted there, and named by the place of
    their first row. The most frequent values, found by counting hashes, are
    few and short, so they are broadcast with negative names and their rows
    are named where they are."""
    counts = rows.groupBy(F.xxhash64("value").alias("hash")).agg(F.count("*").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT_ROWS).orderBy(F.desc("n"), "hash").limit(FREQUENT_VALUES)
    hashes = [row["hash"] for row in top.select("hash").collect()]
    rest, named = rows, None
    if hashes:
        frequent = (
            rows.where(F.xxhash64("value").isin(hashes))
            .select("value")
            .distinct()
            .withColumn("frequent", -F.row_number().over(Window.orderBy("value")).cast("long"))
        )
        frequent = F.broadcast(written(frequent, "block-names"))
        rest = rows.join(frequent.select("value"), "value", "left_anti")
        named = rows.join(frequent, "value").withColumnRenamed("frequent", "name").drop("value")
    placed = rest.repartition("value").sortWithinPartitions("value").withColumn("at_row", F.monotonically_increasing_id())
    sorted_names = placed.withColumn("name", F.min("at_row").over(Window.partitionBy("value"))).drop("value", "at_row")
    return sorted_names.unionByName(named) if named is not None else sorted_names


def name_documents(docs: DataFrame, text: Column, *carry: Column) -> DataFrame:
    """One row per row of ``docs``: the ``carry`` columns as the struct
    ``info``, and ``level`` and ``name``, equal for equal texts only."""
    blocks = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*carry).alias("info"), text.alias("text")
    ).select("row", "info", F.posexplode(_blocks(F.col("text"))).alias("at", "value"), F.char_length("text").alias("size"))
    blocks = blocks.select(
        "row",
        F.when(F.col("at") == 0, F.col("info")).alias("info"),
        F.col("at").cast("long").alias("at"),
        F.greatest(F.lit(1), F.ceil(F.col("size") / BLOCK_CHARS)).cast("long").alias("left"),
        "value",
    )
    level, finished = 0, None
    while True:
        named = written(name_values(blocks), "block-names")
        single = named.where("left = 1").select("info", F.lit(level).alias("level"), "name")
        finished = single if finished is None else finished.union(single)
        longer = named.where("left > 1")
        if longer.isEmpty():
            return finished
        pair = F.struct(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("second"),
        )
        blocks = (
            longer.groupBy("row", F.floor(F.col("at") / 2).alias("at"), F.ceil(F.col("left") / 2).alias("left"))
            .agg(F.max("info").alias("info"), pair.alias("value"))
        )
        level += 1


def exact_copy_groups(docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row stays of each group of rows whose texts are equal but for
    white space: the one with the most code points, then the smallest
    identifier.

    Returns the identifier, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space, one row per row of
    ``docs``. NULL texts count as empty. A NULL identifier comes after all
    others. Of repeated rows that tie in all this, one is kept.
    """
    bare = without_white_space(F.col(f"`{text}`"))
    named = name_documents(
        docs,
        bare,
        F.col(f"`{identifier}`").alias("id"),
        F.coalesce(F.char_length(f"`{text}`"), F.lit(0)).alias("size"),
        F.sha2(bare, 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("place"),
    )
    rank = F.struct(-F.col("info.size"), F.col("info.id").isNull(), "info.id", "info.place")
    groups = written(
        named.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.min(rank).alias("first")), "exact-copies"
    )
    return named.join(groups, ["level", "name"]).select(
        F.col("info.id").alias(identifier),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("info.place") == F.col("first.place")).alias("kept"),
        "info.text_sha256",
    )


def drop_exact_copies(docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, see
    ``exact_copy_groups``. Rows that repeat another's identifier and text are
    one row."""
    staying = exact_copy_groups(docs, identifier, text).where("kept").select(
        F.col(identifier).alias("kept_id"), F.col("text_sha256").alias("kept_sha256")
    )
    rows = docs.select(F.struct("*").alias("row"), F.sha2(without_white_space(F.col(f"`{text}`")), 256).alias("sha256"))
    same = F.col(f"row.`{identifier}`").eqNullSafe(F.col("kept_id")) & (F.col("sha256") == F.col("kept_sha256"))
    size = F.coalesce(F.char_length(f"row.`{text}`"), F.lit(0))
    return rows.join(staying, same).groupBy("sha256").agg(F.max_by("row", size).alias("row")).select("row.*")


def exact_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group."""
    return exact_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
