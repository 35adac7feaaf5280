"""A quality classifier that lets similar labelled documents vote.

A text becomes a vector of byte trigram counts in hashed columns, damped by the
logarithm, and is projected on the main directions of a bounded sample of
labelled texts (latent semantic analysis). Every document is compared with all
vectors of the sample by cosine, in blocks, and the nearest ones vote, weighted
by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_batches, text_bytes

#: Hashed columns of trigram counts.
FEATURES = 2048
#: Latent directions kept.
DIRECTIONS = 64
#: Labelled documents in the broadcast sample, at most, half of each label
#: where there are enough. With 64 directions they take 1 MB.
SAMPLE = 4096
#: Neighbours that vote.
NEIGHBOURS = 15
#: Bytes of a text handled at once.
SLICE_BYTES = 1 << 21


def features(text: bytes) -> np.ndarray:
    """The damped, normalised trigram counts of a whole text, and its length."""
    counts = np.zeros(FEATURES + 1, np.float64)
    for start in range(0, len(text), SLICE_BYTES):
        piece = np.frombuffer(text[start : start + SLICE_BYTES + 2], np.uint8).astype(np.uint32)
        if len(piece) > 2:
            packed = (piece[:-2] << np.uint32(16)) | (piece[1:-1] << np.uint32(8)) | piece[2:]
            hashed = (packed * np.uint32(2654435761)) >> np.uint32(21)
            counts[:-1] += np.bincount(hashed, minlength=FEATURES)
    damped = np.log1p(counts * (1000 / max(len(text), 1)))
    damped[-1] = np.log1p(len(text)) / 4
    return (damped / max(np.linalg.norm(damped), 1e-9)).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, label: str, size: int = SAMPLE) -> DataFrame:
    """At most ``size`` labelled documents out of those that ``learn`` allows,
    chosen by a hash of the identifier, the rarer label first in its half."""
    allowed = labels.where(learn & F.col(label).isin(0, 1)).dropDuplicates(["doc_id"])
    halves = [
        allowed.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for value in (0, 1)
    ]
    chosen = F.broadcast(halves[0].union(halves[1]).select("doc_id", label))
    return docs.select("doc_id", "text").join(chosen, "doc_id").limit(size)


def fit_neighbours(sample: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Projection, centre, unit vectors and labels of the sample. Its size is
    bounded, so the driver may hold its vectors."""

    def vectors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [features(text).astype(np.float16).tobytes() for text in text_bytes(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["vector", "label"])

    rows = map_batches(sample.select("text", F.col(label).cast("int")), vectors, "vector binary, label int").collect()
    rows.sort(key=lambda row: (bytes(row["vector"]), row["label"]))
    if not rows:
        empty = np.zeros((0, DIRECTIONS), np.float32)
        return np.zeros((FEATURES + 1, DIRECTIONS), np.float32), np.zeros(FEATURES + 1, np.float32), empty, empty[:, 0]
    matrix = np.stack([np.frombuffer(row["vector"], np.float16) for row in rows]).astype(np.float32)
    centre = matrix.mean(0)
    _, directions = np.linalg.eigh((matrix - centre).T @ (matrix - centre))
    projection = np.ascontiguousarray(directions[:, ::-1][:, :DIRECTIONS])
    return projection, centre, _unit((matrix - centre) @ projection), np.array([row["label"] for row in rows], np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of label 1 among the nearest known vectors, each weighing the
    fourth power of its cosine; 0.5 where nothing is known."""
    if not len(known):
        return np.full(len(vectors), 0.5)
    cosines = vectors @ known.T
    k = min(neighbours, len(known))
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(np.float64) ** 4
    return (weights * labels[nearest]).sum(1) / weights.sum(1)


def score_by_neighbours(docs: DataFrame, sample: DataFrame, label: str) -> DataFrame:
    """``row`` (the caller's row as a struct, without the text) and ``score``,
    0 to 1, for every row of ``docs``: higher where label 1 is likelier.

    Only the text is read. NULL texts count as empty and are scored like any
    other; without labelled documents every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_neighbours(sample, label))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        projection, centre, known, labels = shared.value
        texts, scores = text_bytes(batch.column(1)), []
        for start in range(0, len(texts), 512):
            block = np.stack([features(text) for text in texts[start : start + 512]])
            scores.append(vote(_unit((block - centre) @ projection), known, labels))
        found = np.concatenate(scores) if scores else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.clip(0, 1), pa.float64())], ["row", "score"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    given = docs.select(row, "text")
    return map_batches(given, score, f"row {given.schema['row'].dataType.simpleString()}, score double")


def quality_votes(spark, data_dir: str) -> DataFrame:
    """The quality score of every document. Labels of a third of the documents
    are held out, so the score can be judged on them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    sample = labelled_sample(docs, labels, ~held_out, "quality")
    scored = score_by_neighbours(docs, sample, "quality").select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
