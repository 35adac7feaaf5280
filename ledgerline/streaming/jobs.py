"""Structured Streaming versions of the jobs.

Every job here is restartable: its progress lives in a checkpoint folder and
its sink is either Spark's exactly-once file sink or a ``foreachBatch``
writer that replaces the folder of a micro-batch when that micro-batch runs
again. A stopped job resumes where it stopped; nothing is lost or repeated.

Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint locations and returns the running query; ``*_table`` functions
read the current result. The functions named after the queries stream a
table of a folder to the end (``availableNow``) and return the result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.functions.columns import differ
from ledgerline.operators import cleaning, reconcile
from ledgerline.plans.history import reduced_batch
from ledgerline.plans.metadata import flattened_metadata
from ledgerline.plans.versions import CHURN_COLUMNS
from ledgerline.session import list_names, path_exists, read_text, work_dir, write_text
from ledgerline.sources.tables import SCHEMAS, read_table, read_written
from ledgerline.streaming import upserts
from ledgerline.streaming.sources import stream_table


def _schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


# Newest version and churn per trade -------------------------------------------------


def _newest_and_count(log: DataFrame) -> DataFrame:
    """Per trade: the newest row (greatest updated_at, NULL lowest, then
    greatest version_id) and the number of rows seen."""
    others = [c for c in log.columns if c != "trade_id"]
    newest = F.max(
        F.struct(
            F.col("updated_at").isNotNull().alias("_p"),
            F.col("updated_at").alias("_u"),
            F.col("version_id").alias("_v"),
            *[F.col(c) for c in others],
        )
    )
    return log.groupBy("trade_id").agg(newest.alias("_row"), F.count(F.lit(1)).alias("version_count")).select(
        "trade_id", *[F.col(f"_row.{c}").alias(c) for c in others], "version_count"
    )


def start_latest_versions(log: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the newest version and the version count of every trade in the
    table of upserts at ``table``. A late row with an older time never replaces a
    newer version; a repeated delivery changes the count only."""
    return upserts.start_upserts(_newest_and_count(log), table, "trade_id", checkpoint, available_now=available_now)


def latest_versions_table(spark: SparkSession, table: str) -> DataFrame:
    """Current newest version of every trade, seven columns."""
    schema = StructType([*_schema("trade_versions").fields]).add("version_count", "long")
    return upserts.read_upserts(spark, table, "trade_id", schema).select(*_schema("trade_versions").fieldNames())


def churn_table(spark: SparkSession, table: str) -> DataFrame:
    """Current version count and churn flag of every trade."""
    schema = StructType([*_schema("trade_versions").fields]).add("version_count", "long")
    current = upserts.read_upserts(spark, table, "trade_id", schema)
    return current.withColumn(
        "churn_flag", F.when(F.col("version_count") > 3, F.lit("HIGH_CHURN")).otherwise(F.lit("NORMAL"))
    ).select(*CHURN_COLUMNS)


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log streamed to the end; the newest version per trade."""
    root = work_dir(spark, "stream_latest_version")
    start_latest_versions(stream_table(spark, data_dir, "trade_versions"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return latest_versions_table(spark, f"{root}/table")


def stream_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log streamed to the end; version count and churn per trade."""
    root = work_dir(spark, "stream_version_churn")
    start_latest_versions(stream_table(spark, data_dir, "trade_versions"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return churn_table(spark, f"{root}/table")


# First load per trade ---------------------------------------------------------------


def start_first_loads(target: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first-loaded row of every trade id (NULL as one group) in the
    table of upserts at ``table``; an earlier load arriving later replaces it."""
    others = [c for c in target.columns if c != "trade_id"]
    first = F.min(
        F.struct(F.col("loaded_at").isNull().alias("_n"), F.col("loaded_at").alias("_l"), *[F.col(c) for c in others])
    )
    kept = target.groupBy("trade_id").agg(first.alias("_row")).select(
        "trade_id", *[F.col(f"_row.{c}").alias(c) for c in others]
    )
    return upserts.start_upserts(kept, table, "trade_id", checkpoint, available_now=available_now)


def first_loads_table(spark: SparkSession, table: str) -> DataFrame:
    """Current first-loaded row of every trade id group."""
    return upserts.read_upserts(spark, table, "trade_id", _schema("tgt_trades"))


def stream_dedup_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target streamed to the end; the first-loaded row per trade id."""
    root = work_dir(spark, "stream_dedup_first_load")
    start_first_loads(stream_table(spark, data_dir, "tgt_trades"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return first_loads_table(spark, f"{root}/table")


# Trades not yet arrived -------------------------------------------------------------


def start_arrivals(target: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Record each trade id the first time a target row carries it. The set
    of seen ids is the streaming deduplication state; each id is written once."""
    arrived = target.select("trade_id").filter(F.col("trade_id").isNotNull()).dropDuplicates(["trade_id"])
    writer = arrived.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.format("parquet").option("path", table).start()


def not_arrived(source: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Source rows whose trade id has not arrived; a trade leaves the result
    with its first target row and never returns."""
    return reconcile.missing_rows(source, arrivals, "trade_id")


def stream_recon_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target streamed to the end; source trades that never arrived."""
    root = work_dir(spark, "stream_recon_missing")
    start_arrivals(stream_table(spark, data_dir, "tgt_trades"), f"{root}/arrived", f"{root}/checkpoint").awaitTermination()
    arrivals = read_written(spark, f"{root}/arrived", "trade_id bigint")
    return not_arrived(read_table(spark, data_dir, "src_trades"), arrivals)


# Amount mismatch alerts -------------------------------------------------------------

# How long a target row waits for its source trade.
PATIENCE = "1 DAY"


def mismatch_alerts(target: DataFrame, source: DataFrame, patience: str = PATIENCE) -> DataFrame:
    """One alert per pair of a streamed target row and its streamed source trade
    whose amounts differ (both present).

    Both sides are streams and Spark keeps them as keyed state, so a
    micro-batch costs in proportion to its own rows, however large the source
    is. Source trades are kept for good. A target row is compared in the
    micro-batch that reads it; when its trade has not arrived yet, it waits
    for ``patience`` of running time, and its alert follows with the trade.
    Times are those of arrival, so no row is ever late.
    """
    src = source.select(
        "trade_id", "trade_ref", F.col("amount").alias("source_amount"), F.current_timestamp().alias("_source_at")
    ).filter("trade_id is not null and source_amount is not null")
    tgt = target.select(
        F.col("trade_id").alias("_id"), F.col("amount").alias("target_amount"), "loaded_at", F.current_timestamp().alias("alerted_at")
    ).filter("_id is not null and target_amount is not null")
    awaited = F.col("_source_at") <= F.col("alerted_at") + F.expr(f"INTERVAL {patience}")
    joined = src.withWatermark("_source_at", "0 seconds").join(
        tgt.withWatermark("alerted_at", "0 seconds"), (F.col("trade_id") == F.col("_id")) & awaited
    )
    return joined.filter(differ(F.col("source_amount"), F.col("target_amount"))).select(
        "trade_id",
        "trade_ref",
        "source_amount",
        "target_amount",
        F.abs(F.col("source_amount") - F.col("target_amount")).alias("difference"),
        "loaded_at",
        F.greatest("_source_at", "alerted_at").alias("alerted_at"),
    )


def start_mismatch_alerts(
    target: DataFrame,
    source: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    patience: str = PATIENCE,
) -> StreamingQuery:
    """Append the alerts of two streams to ``table``. Run continuously, a
    micro-batch starts every ``interval``, which bounds the time from a row's
    arrival to its alert."""
    alerts = mismatch_alerts(target, source, patience)
    writer = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.format("parquet").option("path", table).start()


def stream_mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and source streamed to the end; every amount alert raised."""
    root = work_dir(spark, "stream_mismatch_alerts")
    target, source = stream_table(spark, data_dir, "tgt_trades"), stream_table(spark, data_dir, "src_trades")
    start_mismatch_alerts(target, source, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return read_written(spark, f"{root}/alerts", mismatch_alerts(target, source).schema)


# JSON metadata ----------------------------------------------------------------------


def start_flatten(metadata: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append flattened, flagged metadata rows to ``table`` (file sink, each
    row once however the stream is cut)."""
    writer = flattened_metadata(metadata).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.format("parquet").option("path", table).start()


def stream_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata streamed to the end; the flattened table."""
    root = work_dir(spark, "stream_json_flatten")
    metadata = stream_table(spark, data_dir, "trade_metadata")
    start_flatten(metadata, f"{root}/flattened", f"{root}/checkpoint").awaitTermination()
    return read_written(spark, f"{root}/flattened", flattened_metadata(metadata).schema)


# Cleaning of the extract ------------------------------------------------------------

EXTRACT_COLUMNS = ["trade_id", "commodity", "amount", "trade_date", "desk_id"]
EXTRACT_TEXT = "trade_id string, commodity string, amount string, trade_date string, desk_id string"


def _write_cleaning(root: str):
    """The ``foreachBatch`` step of the streaming cleaner.

    Each micro-batch holds every row read (``_first`` false) and, from the
    streaming deduplication, the first copy of each distinct row never met in
    an earlier micro-batch (``_first`` true). Per distinct row: a row met for
    the first time sends one copy through the amount and date tests and its
    other copies to the quarantine as duplicates; a row met before sends all
    its copies there. Every output of micro-batch ``n`` goes to a
    ``batch_id=n`` folder that a re-run of the micro-batch replaces, so a
    restart repeats nothing.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        counts = rows.groupBy(*EXTRACT_COLUMNS).agg(
            F.count_if(~F.col("_first")).alias("_copies"),
            F.count_if(F.col("_first")).alias("_new"),
        )
        staged = f"{root}/_counts/batch_id={batch_id}"
        counts.write.mode("overwrite").parquet(staged)
        marked = spark.read.schema(counts.schema).parquet(staged)
        is_new = F.col("_new") > 0
        first = cleaning.classify(marked.filter(is_new).select(*EXTRACT_COLUMNS), numeric=["amount"], required=["trade_date"])
        duplicates = marked.select(
            F.explode(
                F.array_repeat(
                    F.struct(*[F.col(c) for c in EXTRACT_COLUMNS]),
                    (F.col("_copies") - F.when(is_new, 1).otherwise(0)).cast("int"),
                )
            ).alias("r")
        ).select("r.*", F.lit(cleaning.STEPS[0]).alias("reject_step"))
        cleaning.clean_from(first, numeric=["amount"], upper=["commodity"]).write.mode("overwrite").parquet(
            f"{root}/clean/batch_id={batch_id}"
        )
        rejected = first.filter(F.col("_step").isNotNull()).select(*EXTRACT_COLUMNS, F.col("_step").alias("reject_step"))
        rejected.unionByName(duplicates).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")

    return write


def start_clean_extract(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean the streamed extract into ``root/clean`` and quarantine every
    rejected row in ``root/quarantine`` with its reject_step; a row repeating
    one of an earlier micro-batch is a duplicate.

    Which rows are new is kept by Spark's streaming deduplication over all
    five columns (one state entry per distinct row, in the checkpoint), so a
    micro-batch costs in proportion to its own size. The stream is read once
    as it is and once deduplicated, in one query, so both halves of every
    micro-batch cover the same rows. See :func:`_write_cleaning`.
    """
    text = raw.select(*[F.col(c).cast("string") for c in EXTRACT_COLUMNS])
    firsts = text.dropDuplicates(EXTRACT_COLUMNS)
    both = text.withColumn("_first", F.lit(False)).unionByName(firsts.withColumn("_first", F.lit(True)))
    writer = both.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(_write_cleaning(root)).start()


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """All clean rows written so far."""
    schema = "trade_id string, commodity string, amount decimal(18,2), trade_date string, desk_id string, batch_id long"
    return read_written(spark, f"{root}/clean", schema).drop("batch_id")


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """All rejected rows written so far, with reject_step."""
    schema = f"{EXTRACT_TEXT}, reject_step string, batch_id long"
    return read_written(spark, f"{root}/quarantine", schema).drop("batch_id")


def stream_clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract streamed to the end; all clean rows."""
    root = work_dir(spark, "stream_clean_extract")
    start_clean_extract(stream_table(spark, data_dir, "raw_trade_extract"), root, f"{root}/checkpoint").awaitTermination()
    return clean_table(spark, root)


# Type 2 merges per batch date -------------------------------------------------------


# Columns of the type 2 history the streamed merges maintain.
HISTORY = SCHEMAS["dim_trades"]


# Days a change row may arrive after the first rows of a later batch date.
LATENESS_DAYS = 5


def _merge_ready(spark: SparkSession, root: str, staged: DataFrame, final: bool, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Merge, in date order, every staged batch date after the last merged one
    that is complete: a later date more than ``lateness_days`` after it has
    begun to arrive, or the stream has ended (``final``). Returns the history.
    Only dates not merged yet are read."""
    from ledgerline.plans.jobs import History, merge_days

    applied = list_names(spark, f"{root}/applied")
    if applied:
        staged = staged.filter(F.col("batch_date") > F.lit(applied[-1]).cast("date"))
    dates = sorted(r["batch_date"] for r in staged.select("batch_date").distinct().collect() if r["batch_date"])
    ready = dates if final else [d for d in dates if d < dates[-1] - dt.timedelta(days=lateness_days)]
    initial = History.of(spark.read.schema(HISTORY).parquet(f"{root}/initial"))
    return merge_days(initial, ready, reduced_batch(staged), root).table


def start_scd2_batches(
    batches: DataFrame,
    initial: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    lateness_days: int = LATENESS_DAYS,
) -> StreamingQuery:
    """Stage streamed batch rows and merge each batch date once, in date
    order, as soon as it is complete: a date is complete when a date more
    than ``lateness_days`` later has begun to arrive.
    :func:`finish_scd2_batches` merges the remaining dates once the stream
    has ended. Rows of an already merged date are kept in the staging area
    but change nothing, so a date's rows should arrive within the lateness.
    The list of staged dates (one per batch) is the only data on the driver."""
    spark = batches.sparkSession
    if not path_exists(spark, f"{root}/initial"):
        initial.write.mode("errorifexists").parquet(f"{root}/initial")

    def write(rows: DataFrame, batch_id: int) -> None:
        # Staged by micro-batch (replaced if it runs again) and by date, so a
        # merge reads only its date's files.
        rows.write.mode("overwrite").partitionBy("batch_date").parquet(f"{root}/staged/batch_id={batch_id}")
        staged = spark.read.schema(SCHEMAS["trade_batches"]).parquet(f"{root}/staged")
        _merge_ready(spark, root, staged, final=False, lateness_days=lateness_days)

    writer = batches.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write).start()


def finish_scd2_batches(spark: SparkSession, root: str) -> DataFrame:
    """Merge every staged date not merged yet and return the history."""
    return _merge_ready(spark, root, read_written(spark, f"{root}/staged", SCHEMAS["trade_batches"]), final=True)


def stream_scd2_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change batches streamed into the history; the final history."""
    root = work_dir(spark, "stream_scd2_batches")
    start_scd2_batches(
        stream_table(spark, data_dir, "trade_batches"), read_table(spark, data_dir, "dim_trades"),
        root, f"{root}/checkpoint",
    ).awaitTermination()
    return finish_scd2_batches(spark, root)
