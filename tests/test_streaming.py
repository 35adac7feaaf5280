"""Streaming jobs cut into many micro-batches and stopped half-way end with
the same result as the batch queries over the whole table."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, duplicates, reconcile
from ledgerline.plans.jobs import run_replay_batches
from ledgerline.plans.metadata import flattened_metadata
from ledgerline.plans.versions import latest_version, version_churn
from ledgerline.sources.tables import SCHEMAS, read_table, table_path
from ledgerline.streaming import jobs as streaming
from ledgerline.streaming.sources import stream_table

PARTS = 4


class Feed:
    """A table of the odd folder replayed as files landing in a new folder."""

    def __init__(self, data_dir: str, name: str, order: list[tuple[str, str]] | None = None):
        self.table = pq.read_table(table_path(data_dir, name))
        if order:
            self.table = self.table.sort_by(order)
        self.root = tempfile.mkdtemp(prefix="ledgerline-stream-")
        self.folder = table_path(self.root, name)
        os.makedirs(self.folder)
        self.name = name
        self.written = 0

    def land(self, parts: int) -> None:
        step = -(-self.table.num_rows // PARTS)
        for i in range(self.written, min(PARTS, self.written + parts)):
            pq.write_table(self.table.slice(i * step, step), f"{self.folder}/part-{i:03d}.parquet")
        self.written = min(PARTS, self.written + parts)

    def stream(self, spark):
        return stream_table(spark, self.root, self.name, max_files_per_trigger=1)


def bag(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def run_in_two_halves(spark, feed, start):
    """Land half the files, run to the end, land the rest, run again on the
    same checkpoint."""
    feed.land(PARTS // 2)
    start(feed.stream(spark)).awaitTermination()
    feed.land(PARTS)
    start(feed.stream(spark)).awaitTermination()


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_latest_version_and_churn(spark, odd):
    feed = Feed(odd, "trade_versions")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    run_in_two_halves(spark, feed, lambda s: streaming.start_latest_versions(s, f"{out}/t", f"{out}/ck"))
    assert bag(streaming.latest_versions_table(spark, f"{out}/t")) == bag(latest_version(spark, odd))
    assert bag(streaming.churn_table(spark, f"{out}/t")) == bag(version_churn(spark, odd))


def test_first_load(spark, odd):
    feed = Feed(odd, "tgt_trades")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    run_in_two_halves(spark, feed, lambda s: streaming.start_first_loads(s, f"{out}/t", f"{out}/ck"))
    expected = duplicates.keep_first(read_table(spark, odd, "tgt_trades"), "trade_id", "loaded_at")
    assert bag(streaming.first_loads_table(spark, f"{out}/t")) == bag(expected)


def test_not_arrived_and_alerts(spark, odd):
    feed = Feed(odd, "tgt_trades")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    src = read_table(spark, odd, "src_trades")
    run_in_two_halves(spark, feed, lambda s: streaming.start_arrivals(s, f"{out}/arrived", f"{out}/ck1"))
    arrivals = spark.read.schema("trade_id bigint").parquet(f"{out}/arrived")
    assert arrivals.count() == arrivals.distinct().count()
    tgt = read_table(spark, odd, "tgt_trades")
    assert bag(streaming.not_arrived(src, arrivals)) == bag(reconcile.missing_rows(src, tgt, "trade_id"))

    # Source trades arrive in parts too, some after their target rows.
    feed2, sources = Feed(odd, "tgt_trades"), Feed(odd, "src_trades")

    def start(targets):
        sources.land(PARTS // 2)
        return streaming.start_mismatch_alerts(targets, sources.stream(spark), f"{out}/alerts", f"{out}/ck2")

    run_in_two_halves(spark, feed2, start)
    alerts = spark.read.parquet(f"{out}/alerts")
    expected = reconcile.value_mismatches(src, tgt, "trade_id", "amount", carry=["trade_ref"])
    assert bag(alerts.drop("loaded_at", "alerted_at")) == bag(expected)


def test_json_flatten(spark, odd):
    feed = Feed(odd, "trade_metadata")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    run_in_two_halves(spark, feed, lambda s: streaming.start_flatten(s, f"{out}/t", f"{out}/ck"))
    expected = flattened_metadata(read_table(spark, odd, "trade_metadata"))
    assert bag(spark.read.parquet(f"{out}/t")) == bag(expected)


def test_clean_extract(spark, odd):
    feed = Feed(odd, "raw_trade_extract")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    run_in_two_halves(spark, feed, lambda s: streaming.start_clean_extract(s, out, f"{out}/ck"))
    raw = read_table(spark, odd, "raw_trade_extract")
    rules = dict(numeric=["amount"], required=["trade_date"])
    assert bag(streaming.clean_table(spark, out)) == bag(cleaning.clean_records(raw, upper=["commodity"], **rules))
    assert bag(streaming.quarantine_table(spark, out)) == bag(cleaning.rejected_rows(raw, **rules))


def test_scd2_batches(spark, odd):
    # Daily batches arrive day after day, each in the order received.
    feed = Feed(odd, "trade_batches", order=[("batch_date", "ascending"), ("received_at", "ascending")])
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    dim = read_table(spark, odd, "dim_trades")
    run_in_two_halves(spark, feed, lambda s: streaming.start_scd2_batches(s, dim, out, f"{out}/ck"))
    final = streaming.finish_scd2_batches(spark, out)
    replay = run_replay_batches(spark, dim, read_table(spark, odd, "trade_batches"), tempfile.mkdtemp(prefix="ledgerline-out-"))
    assert bag(final) == bag(replay)
    assert final.filter(F.col("is_current")).groupBy("trade_id").count().filter("count > 1").count() == 0
    # A late re-delivery of a merged date changes nothing.
    late = feed.table.filter(pq_field_equals(feed.table, "batch_date", feed.table["batch_date"][0]))
    pq.write_table(late, f"{feed.folder}/part-late.parquet")
    streaming.start_scd2_batches(feed.stream(spark), dim, out, f"{out}/ck").awaitTermination()
    assert bag(streaming.finish_scd2_batches(spark, out)) == bag(final)


def test_late_change_rows_are_merged(spark, data_root):
    # The table as stored has rows of earlier dates after later ones.
    stored = pq.read_table(f"{data_root}/sf0.001/trade_batches.parquet")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    step = -(-stored.num_rows // 6)
    dim = read_table(spark, f"{data_root}/sf0.001", "dim_trades")
    for part in range(6):
        os.makedirs(f"{out}/in", exist_ok=True)
        pq.write_table(stored.slice(part * step, step), f"{out}/in/part-{part}.parquet")
        stream = spark.readStream.schema(SCHEMAS["trade_batches"]).parquet(f"{out}/in")
        streaming.start_scd2_batches(stream, dim, out, f"{out}/ck").awaitTermination()
    replay = run_replay_batches(spark, dim, read_table(spark, f"{data_root}/sf0.001", "trade_batches"), f"{out}/replay")
    assert bag(streaming.finish_scd2_batches(spark, out)) == bag(replay)


def pq_field_equals(table, name, value):
    import pyarrow.compute as pc

    return pc.equal(table[name], value)


def test_a_rerun_micro_batch_lands_once(spark):
    from ledgerline.streaming import upserts

    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    write = upserts.write_upserts(f"{out}/t", "k")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    second = spark.createDataFrame([(2, "c")], "k bigint, v string")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the micro-batch runs again after a failure
    got = sorted(tuple(r) for r in upserts.read_upserts(spark, f"{out}/t", "k", first.schema).collect())
    assert got == [(1, "a"), (2, "c")]


def test_reads_open_few_folders_however_many_batches(spark, monkeypatch):
    from ledgerline.streaming import upserts

    monkeypatch.setattr(upserts, "FAN_IN", 3)
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    write = upserts.write_upserts(f"{out}/t", "k")
    schema = "k bigint, v string"
    current, opened = {}, []
    for batch in range(20):
        rows = {batch % 5: f"a{batch}", 100 + batch: "b"}
        current |= rows
        changes = spark.createDataFrame(list(rows.items()), schema).coalesce(1)
        write(changes, batch)
        if batch in (8, 13):
            write(changes, batch)  # runs again after a failure, its runs merged already
        opened.append(len(upserts.live_runs(spark, f"{out}/t")))
    # Batches 0-17 are in two runs of nine, 18 and 19 stand alone.
    assert [(first, last) for first, last, _ in upserts.live_runs(spark, f"{out}/t")] == [(0, 8), (9, 17), (18, 18), (19, 19)]
    assert max(opened) <= 6
    got = {r.k: r.v for r in upserts.read_upserts(spark, f"{out}/t", "k", changes.schema).collect()}
    assert got == current
    # A merge stopped before its run was named leaves the table as it was.
    os.remove(f"{out}/t/merged/9-17")
    again = upserts.read_upserts(spark, f"{out}/t", "k", changes.schema)
    assert {r.k: r.v for r in again.collect()} == current


def test_empty_streams_give_empty_results(spark, odd):
    feed = Feed(odd, "trade_versions")
    out = tempfile.mkdtemp(prefix="ledgerline-out-")
    streaming.start_latest_versions(feed.stream(spark), f"{out}/t", f"{out}/ck").awaitTermination()
    assert streaming.latest_versions_table(spark, f"{out}/t").count() == 0
    raw = Feed(odd, "raw_trade_extract")
    streaming.start_clean_extract(raw.stream(spark), out, f"{out}/ck2").awaitTermination()
    assert streaming.clean_table(spark, out).count() == 0
    assert streaming.quarantine_table(spark, out).count() == 0
