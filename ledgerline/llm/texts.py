"""Reading texts inside Arrow batches on the executors.

A word is a run of bytes other than the six ASCII white space characters
(space and ``\\t`` to ``\\r``), which is what ``bytes.split()`` cuts at. Texts
are handled as UTF-8 bytes; a NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package, work_dir

#: The white space characters that separate words.
WHITE_SPACE = " \t\n\v\f\r"
#: An odd multiplier for combining 64-bit hashes.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that a task takes apart at a time.
PORTION_BYTES = 2 << 20


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df`` on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, NULL as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def portions(batch: pa.RecordBatch, text: int, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes in the column ``text``, so
    that what is made of them stays small; a longer text is alone in its
    slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive word hashes; empty
    when there are fewer."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for at in range(1, width):
        total *= FACTOR
        total += hashes[at : at + n]
    return total ^ (total >> np.uint64(32))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the session's shared
    checkpoint folder and read back, so that later steps neither repeat its
    work nor depend on an executor's memory or disk."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_file_order(docs: DataFrame) -> DataFrame:
    """Rows read from Parquet files in the order in which they were written.
    Spark deals files to tasks by size, so a plain read loses that order."""
    place = F.struct("_metadata.file_name", "_metadata.row_index").alias("place")
    placed = docs.select(F.struct("*").alias("row"), place)
    return placed.repartitionByRange("place").sortWithinPartitions("place").select("row.*")


def kept_row(*names: str) -> Column:
    """The named columns as one struct, which carries a caller's row through
    an operator without its names meeting the operator's own."""
    return F.struct(*(F.col(f"`{name}`") for name in names))
