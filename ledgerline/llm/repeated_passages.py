"""Removing passages that the corpus held before, to the byte.

Every string of 100 bytes that also starts earlier (in a document with a
smaller identifier, or further ahead in the same one) is removed where it
repeats. Equal strings have equal anchors: the 32 bytes inside them with the
smallest hash. So a document is cut into stretches that share an anchor, and
only stretches with the same anchor can hold the same string. Most of those are
equal as a whole; the others, at the edges of passages, are compared by merging
their Burrows-Wheeler transforms. Where very many stretches share an anchor, as
at the edges of a passage that much of the corpus holds, their strings are dealt
out by a hash of their own instead, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.interleave import repeated_strings
from ledgerline.llm.texts import FACTOR, map_batches, text_bytes, written
from ledgerline.session import ship_package

#: Bytes of a string that counts as a repeat.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 32
#: Strings in a stretch, at most; longer ones are cut.
STRETCH = 256
#: Bytes of a text handled at once.
SLICE_BYTES = 1 << 21
#: Bytes of stretches whose transforms are merged together.
MERGE_BYTES = 1 << 20
#: Bytes of stretches with one anchor from which on their strings are dealt out.
CROWDED_BYTES = 1 << 22

NO_STRETCHES = (*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), n, 2**64))


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """The stretches of a text: anchor hash, hash of the stretch's bytes, first
    start of a string, number of starts, and whether the anchor occurs in it
    more than once, so that it may repeat itself."""
    found = []
    for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE_BYTES):
        hashes = {1: np.frombuffer(text[at : at + SLICE_BYTES + LENGTH - 1], np.uint8).astype(np.uint64) + np.uint64(1)}
        for n in (1, 2, 4, 8, 16, 32):
            hashes[2 * n] = hashes[n][:-n] * _power(n) + hashes[n][n:]
        anchors = (hashes[ANCHOR] ^ (hashes[ANCHOR] >> np.uint64(31))) * FACTOR
        anchors ^= anchors >> np.uint64(29)
        lowest = anchors
        seen, span = 1, LENGTH - ANCHOR + 1
        while seen < span:
            step = min(seen, span - seen)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            seen += step
        cuts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        sizes = np.diff(np.append(cuts, len(lowest)))
        parts = -(-sizes // STRETCH)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(cuts, parts) + inner * STRETCH
        sizes = np.minimum(np.repeat(cuts + sizes, parts) - first, STRETCH)

        def whole(start: np.ndarray, hashes=hashes) -> np.ndarray:
            return (hashes[64][start] * _power(32) + hashes[32][start + 64]) * _power(4) + hashes[4][start + 96]

        content = sizes.astype(np.uint64)
        for share in (0, 1, 2, 3):
            content = (content ^ (content >> np.uint64(32))) * FACTOR + whole(first + (sizes - 1) * share // 3)
        inside = np.arange(span)
        own = lowest[first][:, None]
        leftmost = (anchors[first[:, None] + inside] == own).argmax(1)
        rightmost = sizes - 1 + span - 1 - (anchors[(first + sizes - 1)[:, None] + inside[::-1]] == own).argmax(1)
        found.append((lowest[first].view(np.int64), content.view(np.int64), first + at, sizes, rightmost > leftmost))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else NO_STRETCHES


def _found_stretches(docs: DataFrame) -> DataFrame:
    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            found = [stretches(text) for text in text_bytes(part.column(2))]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), *columns],
                ["id", "version", "anchor", "content", "start", "n", "folded"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, find, f"id {kind}, version long, anchor long, content long, start long, n long, folded boolean")


def _stretch_texts(docs: DataFrame) -> DataFrame:
    """The bytes of the stretches ``wanted`` of each row of ``docs``."""

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, anchors, starts, texts = [], [], [], []
        for row, (text, wanted) in enumerate(zip(text_bytes(batch.column(2)), batch.column(3).to_pylist(), strict=True)):
            for stretch in wanted:
                rows.append(row)
                anchors.append(stretch["anchor"])
                starts.append(stretch["start"])
                texts.append(text[stretch["start"] : stretch["start"] + stretch["n"] + LENGTH - 1])
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(anchors, pa.int64()), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())],
            ["id", "version", "anchor", "start", "bytes"],
        )

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, cut, f"id {kind}, version long, anchor long, start long, bytes binary")


def _compared(stretch_texts: DataFrame) -> DataFrame:
    """Spans ``(id, version, start, end)`` of strings that an earlier stretch
    with the same anchor holds. A task merges whole anchors, in portions."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[:3])
        text, offset, classes = repeated_strings([row[3] for row in rows], LENGTH)
        start = np.array([row[2] for row in rows], np.int64)[text] + offset
        order = np.lexsort((start, text, classes))
        again = order[1:][classes[order[1:]] == classes[order[:-1]]]
        again = again[np.lexsort((start[again], text[again]))]
        text, start = text[again], start[again]
        edge = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)]))
        last = np.append(edge[1:], len(text)) - 1
        if not len(text):
            edge = last = np.zeros(0, np.int64)
        ids = [pa.array([rows[t][i] for t in text[edge]], kinds[i]) for i in (0, 1)]
        return pa.RecordBatch.from_arrays(
            [*ids, pa.array(start[edge]), pa.array(start[last] + LENGTH)], ["id", "version", "start", "end"]
        )

    kinds: list[pa.DataType] = []

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, current = [], 0, None
        for batch in batches:
            kinds[:] = [batch.column(0).type, batch.column(1).type]
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns[2:3] + batch.columns[:2] + batch.columns[3:]), strict=True):
                if anchor != current and size >= MERGE_BYTES:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(tuple(row))
                size += len(row[3])
                current = anchor
        if rows:
            yield spans(rows)

    ship_package(stretch_texts.sparkSession)
    kind = stretch_texts.schema["id"].dataType.simpleString()
    ordered = stretch_texts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(compare, f"id {kind}, version long, start long, end long")


def _dealt_out(stretch_texts: DataFrame) -> DataFrame:
    """The same spans as ``_compared`` finds, one for each string, by a 128-bit
    hash of every string. The first place of a string is a minimum combined
    before the shuffle, so a string that very many stretches hold is no burden."""

    def digest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            rows, starts, digests = [], [], []
            for row, (start, text) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                for offset in range(len(text) - LENGTH + 1):
                    rows.append(row)
                    starts.append(start + offset)
                    digests.append(xxhash.xxh3_128_digest(text[offset : offset + LENGTH]))
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(taken), part.column(1).take(taken), pa.array(starts, pa.int64()), pa.array(digests, pa.binary())],
                ["id", "version", "start", "string"],
            )

    kind = stretch_texts.schema["id"].dataType.simpleString()
    given = stretch_texts.select("id", "version", "start", "bytes")
    strings = written(map_batches(given, digest, f"id {kind}, version long, start long, string binary"), "strings")
    place = F.struct(F.col("id").isNotNull().alias("named"), "id", "version", "start")
    first = strings.groupBy("string").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return (
        strings.join(first, "string")
        .where(place != F.col("first"))
        .select("id", "version", "start", (F.col("start") + LENGTH).alias("end"))
    )


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and how many runs they form."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def _cut(docs: DataFrame) -> DataFrame:
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            rest, n = without_spans(text, [(s["start"], s["end"]) for s in spans or ()])
            sizes.append(len(text))
            removed.append(len(text) - len(rest))
            runs.append(n)
            kept.append(rest)
        numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *numbers, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        )

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeated_passages(docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` without the passages that come earlier.

    Returns the identifier, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining bytes; a cut may fall inside a
    character. NULL texts count as empty. A NULL identifier comes before all
    others. Rows with the same identifier and text are one document and are cut
    alike; those with the same identifier only are ordered by a hash.
    """
    given = docs.select(
        F.col(f"`{identifier}`").alias("id"),
        F.xxhash64(f"`{text}`").alias("version"),
        F.coalesce(f"`{text}`", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("anchor").orderBy("content", "id", "version", "start")
    group = Window.partitionBy("anchor")
    before = F.lag(F.struct("content", "id", "version", "start")).over(same)
    found = (
        _found_stretches(given)
        .withColumn("before", before)
        .withColumn("several", F.min("content").over(group) != F.max("content").over(group))
        .withColumn("again", F.coalesce(F.col("before.content") == F.col("content"), F.lit(False)))
        .where("several or again or folded")
        .select("id", "version", "anchor", "start", "n", "again")
    )
    found = written(found, "stretches")
    copies = found.where("again").select("id", "version", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    crowded = written(
        found.where("not again")
        .groupBy("anchor")
        .agg(F.sum(F.col("n") + LENGTH - 1).alias("size"))
        .where(F.col("size") > CROWDED_BYTES)
        .select("anchor"),
        "crowded",
    )
    wanted = (
        found.where("not again")
        .groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
        .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    )
    own = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    texts = _stretch_texts(given.join(wanted, own).select("id", "version", "text", "wanted"))
    repeats = copies
    if crowded.isEmpty():
        repeats = repeats.union(_compared(texts))
    else:
        texts = written(texts, "stretches")
        repeats = repeats.union(_compared(texts.join(crowded, "anchor", "left_anti").select(*texts.columns)))
        repeats = repeats.union(_dealt_out(texts.join(crowded, "anchor", "left_semi").select(*texts.columns)))
    spans = (
        repeats
        .groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    cut = _cut(given.join(written(spans, "spans"), own, "left").select("id", "text", "spans"))
    return cut.withColumnRenamed("id", identifier)


def documents_without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
