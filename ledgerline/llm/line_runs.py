"""Removing lines that other documents already hold, batch after batch.

The lines met so far are kept as levelled sorted runs: tables of line hashes,
sorted by hash, with the document that holds each first. A new batch is
merge-anti-joined with the runs; what is new becomes a run of its own, and runs
of one level are merged into one of the next when there are enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_batches, text_bytes, written

#: Code points a line needs, without outer white space, to be compared.
LEAST_CHARS = 10
#: Runs of one level that are merged into one of the next.
RUNS_PER_LEVEL = 3


def line_key(line: bytes) -> bytes | None:
    """The 128-bit hash of a line without outer white space and with A-Z in
    lower case, or None when it is too short to be compared."""
    bare = line.strip().lower()
    if len(bare) < LEAST_CHARS or (len(bare) < 4 * LEAST_CHARS and len(bare.decode("utf-8", "replace")) < LEAST_CHARS):
        return None
    return xxhash.xxh3_128_digest(bare)


def _line_keys(docs: DataFrame, identifier: str, text: str) -> DataFrame:
    def keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [list({k for line in text.split(b"\n") if (k := line_key(line))}) for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["id", "keys"])

    given = docs.where(F.col(f"`{identifier}`").isNotNull()).select(F.col(f"`{identifier}`").alias("id"), F.col(f"`{text}`"))
    kind = given.schema["id"].dataType.simpleString()
    return map_batches(given, keys, f"id {kind}, keys array<binary>").select("id", F.explode("keys").alias("key"))


class LineRuns:
    """The lines of all batches so far, and what they take from the next."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: list[list[DataFrame]] = []

    def known(self) -> DataFrame | None:
        """``(key, holder)`` of every line so far, each once."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def _store(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        ordered = run.select("key", "holder").repartitionByRange("key").sortWithinPartitions("key")
        self.levels[level].append(written(ordered, f"line-run-{level}"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    def add(self, docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
        """Clean one batch and remember its lines.

        Returns, for each row of ``docs``, the ``row`` as a struct without its
        text, ``n_lines``, ``n_dropped`` and the ``kept`` text. A line goes
        when an earlier batch holds it, or a document of this batch with a
        smaller identifier; within the document that holds it first, all its
        copies stay. NULL and empty texts are one empty line. Rows without an
        identifier keep all their lines and lend none to others.
        """
        lines = written(_line_keys(docs, identifier, text), "lines")
        here = lines.groupBy("key").agg(F.min("id").alias("first"), F.count_distinct("id").alias("n"))
        known = self.known()
        if known is None:
            known = here.select("key", F.col("first").alias("holder")).limit(0)
        met = written(here.join(known, "key", "left"), "lines")
        shared = met.where("holder is not null or n > 1").select(
            "key", "first", F.col("holder").isNotNull().alias("older")
        )
        gone = lines.join(shared, "key").where("older or id != first").groupBy("id").agg(F.collect_list("key").alias("gone"))
        self._store(met.where("holder is null").select("key", F.col("first").alias("holder")), 0)

        row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row")
        rows = docs.select(row, F.col(f"`{text}`").alias("text"))
        return _without_lines(rows.join(gone, F.col(f"row.`{identifier}`") == F.col("id"), "left").select("row", "text", "gone"))


def _without_lines(rows: DataFrame) -> DataFrame:
    def clean(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_lines, n_dropped, kept = [], [], []
        for text, gone in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            lines, gone = text.split(b"\n"), set(gone or ())
            staying = [line for line in lines if line_key(line) not in gone] if gone else lines
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(staying))
            kept.append(b"\n".join(staying))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["row", "n_lines", "n_dropped", "kept"],
        )

    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, clean, f"row {kind}, n_lines long, n_dropped long, kept string")


def drop_repeated_lines(docs: DataFrame, identifier: str = "doc_id", text: str = "text", batches: int = 4) -> DataFrame:
    """Clean a whole table in ``batches`` of rising identifiers, so that each
    repeated line stays in the document with the smallest one. See
    ``LineRuns.add`` for the result."""
    column = F.col(f"`{identifier}`")
    shares = [at / batches for at in range(1, batches)]
    borders = docs.agg(F.percentile_approx(column, shares, 1000)).first()[0] or []
    borders = sorted(set(borders))
    runs, cleaned = LineRuns(docs.sparkSession), []
    for low, high in zip([None, *borders], [*borders, None], strict=True):
        inside = F.lit(True)
        if low is not None:
            inside &= column > low
        if high is not None:
            inside &= column <= high
        cleaned.append(runs.add(docs.where(inside), identifier, text))
    cleaned.append(runs.add(docs.where(column.isNull()), identifier, text))
    return reduce(DataFrame.union, cleaned)


def documents_without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """Lines found and dropped in every document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
