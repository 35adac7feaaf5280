"""Packing tokenised documents into sequences of a fixed length.

A document longer than a sequence fills whole sequences, and what is left of it
is packed with the remainders of its neighbours. Each sequence takes the
longest remainder and then, by subset sums over the other lengths, the ones
that leave the least room. Documents are packed with those that stand near them
in the input, so an earlier mix of sources is kept and nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

#: Tokens in a sequence.
CAPACITY = 1024
#: The id that ends every document.
END_ID = 0
#: Remainders packed together; the last, badly filled sequences wait for more.
POOL = 2048
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def added_tokens(vocabulary_path: str) -> dict[str, int]:
    """The strings that a vocabulary file of the ``tokenizers`` library takes as
    one token wherever they stand in a text, with their ids."""
    with open(vocabulary_path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(maxsize=2)
def encoding(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The encoder of a rank file (``base64 token, rank`` per line) with the
    ``added`` tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=dict(added))


def fill_closest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to
    ``room`` without passing it.

    Bit ``s`` of a set says that the sum ``s`` can be reached. The sets after
    each length are kept, and the counts are read back from them."""
    reach, steps = 1, []
    full, mask = 1 << room, (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        left, step = min(counts[length], room // length), 1
        while left > 0:
            taken = min(step, left)
            reach |= reach << length * taken & mask
            left, step = left - taken, step * 2
        if reach & full:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices into ``lengths``, each at most ``capacity`` in sum."""
    by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        by_length[length].append(index)
    bins = []
    while by_length:
        longest = max(by_length)
        taken = {longest: 1}
        counts = {n: len(items) - (n == longest) for n, items in by_length.items()}
        for length, n in fill_closest({n: c for n, c in counts.items() if c}, capacity - longest).items():
            taken[length] = taken.get(length, 0) + n
        bins.append([by_length[length].pop() for length, n in taken.items() for _ in range(n)])
        for length in taken:
            if not by_length[length]:
                del by_length[length]
    return bins


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    added: dict[str, int] | None = None,
) -> DataFrame:
    """Tokenise ``docs`` and cut them into the pieces of packed sequences.

    Returns, per piece, ``row`` (the caller's row as a struct, without the
    text), ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` as
    little-endian 32-bit integers. Strings in ``added`` are one token each. Every document ends with ``end_id``, so
    NULL and empty texts have one id. All but the last few sequences of an
    input partition are full or nearly so; the rest of a sequence is padding.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value, tuple((added or {}).items()))
        sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []  # row, start, ids, doc_tokens of the remainders not yet packed
        for batch in batches:
            pieces: list[tuple] = []
            for at in range(len(batch)):
                ids = encoder.encode(batch.column(1)[at].as_py() or "", allowed_special="all")
                ids = np.array([*ids, end_id], "<u4")
                row, whole = batch.column(0).slice(at, 1), len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    pieces.append((row, start, ids[start : start + capacity], len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    pool.append((row, whole, ids[whole:], len(ids)))
                if len(pool) >= POOL:
                    packed, pool, sequence = _packed(pool, capacity, sequence, False)
                    pieces += packed
                if len(pieces) >= POOL:
                    yield _as_batch(pieces)
                    pieces = []
            if pieces:
                yield _as_batch(pieces)
        if pool:
            yield _as_batch(_packed(pool, capacity, sequence, True)[0])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row")
    given = docs.select(row, F.col(f"`{text}`"))
    kind = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(
        pack,
        f"row {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def _packed(pool: list[tuple], capacity: int, sequence: int, last: bool) -> tuple[list[tuple], list[tuple], int]:
    """The pieces of the pool's sequences, the remainders that wait for a
    better fit, and the next sequence number."""
    pieces, waiting = [], []
    for indices in pack_lengths([len(item[2]) for item in pool], capacity):
        if not last and sum(len(pool[i][2]) for i in indices) < capacity - capacity // 128:
            waiting += [pool[i] for i in indices]
            continue
        offset = 0
        for i in indices:
            pieces.append((*pool[i], sequence, offset))
            offset += len(pool[i][2])
        sequence += 1
    return pieces, waiting, sequence


def _as_batch(pieces: list[tuple]) -> pa.RecordBatch:
    rows, starts, ids, totals, sequences, offsets = zip(*pieces, strict=True)
    numbers = [starts, [len(i) for i in ids], totals, sequences, offsets]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays(rows), *(pa.array(n, pa.int64()) for n in numbers), pa.array([i.tobytes() for i in ids], pa.binary())],
        ["row", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a
    checksum of its ids. The vocabulary lies in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    packed = pack_documents(docs, f"{vocabulary}.tiktoken", added=added_tokens(f"{vocabulary}.json"))
    return packed.select(
        "row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
