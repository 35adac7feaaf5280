"""Language-model scores of documents from a lattice of subword pieces.

The pieces come from an existing tokenizer's vocabulary; how likely each is, is
learned from the training documents. A text can be cut into pieces in many
ways, and its probability is the sum over all of them, found by a forward
recursion over the places where a piece can end. A word seen in training is a
piece of its own as well, with a discounted share of the corpus; what the
discount frees weights the cuts into smaller pieces, so probabilities add up
to one.

Words are counted by group, such as the language. Which group a scored text
belongs to is not looked up: its probability is the sum over all groups.

Pieces never cross the border between words, so the recursion runs once for
each distinct word of the corpus, in a table that Spark counts, and a document
adds up its words. The most frequent words, a fixed number, are broadcast; the
others are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lattice import Lattice
from ledgerline.llm.texts import map_batches, text_bytes, written

#: Groups with word counts of their own, at most; the rest share one.
GROUPS = 16
#: Distinct words that are broadcast with their scores, at most.
FREQUENT_WORDS = 1 << 17
#: Words of a text added up at once.
SLICE_WORDS = 1 << 16
#: Words whose lattices are built at once.
LATTICE_WORDS = 4096
#: Turns of expectation maximisation.
TURNS = 2
#: Added to the count of every piece.
SMOOTHING = 0.1
#: Taken off the count of every word seen in training, for unseen ones.
DISCOUNT = 0.75


def count_words(docs: DataFrame, learn: Column, n_groups: int = 1) -> DataFrame:
    """``word``, ``n``, its count in the rows of ``docs (text, at)`` that
    ``learn`` allows, and ``counts``, the same by the row's group ``at``, for
    every word of every row; a word seen only in other rows has 0."""

    def words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = defaultdict(Counter)
        for text, at in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            seen[at].update(text.lower().split())
        for at, found in seen.items():
            counts = found.values() if at >= 0 else [0] * len(found)
            columns = [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array([at] * len(found), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(counts), pa.int64())], ["word", "at", "n"])

    given = docs.select("text", F.when(learn, F.col("at")).otherwise(-1).cast("int"))
    by_group = [F.sum(F.when(F.col("at") == at, F.col("n")).otherwise(0)) for at in range(n_groups)]
    counted = map_batches(given, words, "word string, at int, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.array(*by_group).alias("counts"))


def read_pieces(model_path: str) -> list[str]:
    """The pieces of a tokenizer's vocabulary."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = {i for i in range(tokenizer.get_piece_size()) if tokenizer.is_control(i) or tokenizer.is_unknown(i)}
    return [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()) if i not in special]


def _of_like_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch of words by rising length, in parts that fit a
    processor's cache when their lattices are built."""
    ordered = batch.take(pc.array_sort_indices(pc.utf8_length(batch.column(0))))
    for at in range(0, len(batch), LATTICE_WORDS):
        yield ordered.slice(at, LATTICE_WORDS)


def learn_pieces(words: DataFrame, names: list[str]) -> Lattice:
    """The probability of every piece, by expectation maximisation over the
    counted ``words``.

    Each turn adds up, over all cuts of all words, how often a piece is
    expected. A word counts once however frequent it is, because the pieces
    have to spell the words that were not met before. The first turn starts
    from weights that fall with a piece's place in the vocabulary, which is in
    order of frequency. The vocabulary bounds the rows that reach the driver."""
    spark = words.sparkSession
    weights = 1 / np.arange(10, len(names) + 10)
    lattice = Lattice(names, np.log(weights / weights.sum()))
    seen = words.where("n > 0").select("word")
    for _ in range(TURNS):
        shared = spark.sparkContext.broadcast(lattice)

        def expect(batch: pa.RecordBatch, shared=shared) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(names))
            for part in _of_like_length(batch):
                counts += shared.value.expected_counts(part.column(0).to_pylist(), np.ones(len(part)))
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["piece", "n"])

        rows = map_batches(seen, expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.bincount(rows["piece"].to_numpy(np.int64), rows["n"].to_numpy(np.float64), len(names)) + SMOOTHING
        lattice = Lattice(names, np.log(counts / counts.sum()))
    return lattice


def _spelled(words: DataFrame, lattice: Lattice) -> DataFrame:
    """``words`` with ``spelled``, the log10 probability of their pieces."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def spell(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in _of_like_length(batch):
            scores = shared.value.forward(part.column(0).to_pylist()) / np.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], ["word", "n", "counts", "spelled"])

    return map_batches(words, spell, "word string, n long, counts array<long>, spelled double")


def _frequent(words: DataFrame) -> DataFrame:
    """The words from a count on, the lowest that lets at most
    ``FREQUENT_WORDS`` through. Counts are compared by eighths of a power of
    two, so that no task has to sort the words."""
    level = F.floor(F.log2(F.greatest("n", F.lit(1))) * 8)
    lowest, within = 8 * 64, 0
    for at, n in sorted(words.groupBy(level).count().collect(), reverse=True):
        within += n
        if within > FREQUENT_WORDS:
            break
        lowest = at
    return words.where(level >= lowest)


def _numbered_groups(docs: DataFrame, group: str | None) -> Column:
    """The number of each row's group: the most frequent ones have their own,
    all others and NULL have 0."""
    if group is None:
        return F.lit(0)
    column = F.col(f"`{group}`")
    frequent = docs.where(column.isNotNull()).groupBy(column.alias("value")).count().orderBy(F.desc("count"), "value")
    values = [row["value"] for row in frequent.limit(GROUPS - 1).collect()]
    return F.coalesce(*(F.when(column == value, at) for at, value in enumerate(values, 1)), F.lit(0))


def score_documents(
    docs: DataFrame, learn: Column, model_path: str, text: str = "text", group: str | None = None
) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows that ``learn``
    allows, and by plain word counts for comparison.

    ``group`` names a column, such as the language, whose values have word
    counts of their own; it is read only where the model learns.

    Returns ``row`` (the caller's row as a struct, without the text),
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 by add-one word counts) and
    ``score`` (log10 probability of the text by the lattice). A-Z count as
    lower case. NULL and empty texts have the end alone.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.col(f"`{text}`").alias("text"), _numbered_groups(docs, group).alias("at"), learn.alias("learn"))
    texts = dict(numbered.where("learn").groupBy("at").count().collect())
    n_groups, n_texts = max(texts, default=0) + 1, sum(texts.values())
    counted = written(count_words(numbered, F.col("learn"), n_groups), "words")
    totals = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.count_if(F.col("n") > 0),
        F.array(*(F.coalesce(F.sum(F.col("counts")[at]), F.lit(0)) for at in range(n_groups))),
        F.array(*(F.count_if(F.col("counts")[at] > 0) for at in range(n_groups))),
    ).first()
    total, distinct = totals[0] + n_texts, totals[1] + (n_texts > 0)

    def base(n):
        return (F.log10(n + 1) if isinstance(n, Column) else math.log10(n + 1)) - math.log10(total + distinct + 1)

    scores, ends = [], []
    for at in range(n_groups):
        tokens = max(totals[2][at] + texts.get(at, 0), 1)
        freed, n = DISCOUNT * (totals[3][at] + 1) / tokens, F.col("counts")[at]
        whole = F.log10((n - DISCOUNT) / tokens + freed * F.pow(F.lit(10.0), "spelled"))
        scores.append(F.when(n > 0, whole).otherwise(math.log10(freed) + F.col("spelled")))
        ends.append(math.log10(max(texts.get(at, 0) - DISCOUNT, 1 - DISCOUNT) / tokens))
    # What each word adds to a text's sums: one if known, its base score and its score by group.
    added = F.array((F.col("n") > 0).cast("double"), base(F.col("n")), *scores)
    lattice = learn_pieces(counted, read_pieces(model_path))
    words = written(_spelled(counted, lattice).select("word", "n", added.alias("added")), "word-scores")

    frequent = _frequent(words).select("word", "added").toArrow()
    places = {word.encode(): at for at, word in enumerate(frequent["word"].to_pylist())}
    added = frequent["added"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, n_groups + 2)
    # After the frequent words, a row of zeros for all others and one for the end of a text.
    table = np.vstack([added, np.zeros(n_groups + 2), [float(n_texts > 0), base(n_texts), *ends]])
    shared = spark.sparkContext.broadcast((places, table))

    def add_up(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        places, table = shared.value
        n_tokens, sums, rest = [], [], []
        for text in text_bytes(batch.column(1)):
            words = text.lower().split()
            at = np.fromiter(map(places.get, words, repeat(len(places))), np.int64, len(words))
            n_tokens.append(len(words) + 1)
            sums.append(table[-1] + sum(table[at[i : i + SLICE_WORDS]].sum(0) for i in range(0, len(at), SLICE_WORDS)))
            rest.append([words[i].decode("utf-8", "replace") for i in np.flatnonzero(at == len(places))])
        kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), *(pa.array(c, k) for c, k in zip((n_tokens, sums, rest), kinds, strict=True))],
            ["row", "place", "n_tokens", "sums", "rest"],
        )

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row")
    given = docs.select(row, F.col(f"`{text}`"), F.monotonically_increasing_id())
    schema = (
        f"row {given.schema['row'].dataType.simpleString()}, place long, n_tokens long, sums array<double>, "
        "rest array<string>"
    )
    summed = written(map_batches(given, add_up, schema), "scores")
    rest = (
        summed.select("place", F.explode("rest").alias("word"))
        .join(words, "word")
        .groupBy("place")
        .agg(F.array(*(F.sum(F.col("added")[at]) for at in range(n_groups + 2))).alias("more"))
    )
    whole = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b))
    # The log10 of the sum over groups of their share times the text's probability in them.
    shares = {at: math.log10(n / n_texts) for at, n in texts.items()} or {0: 0.0}
    by_group = F.array(*(F.col("whole")[at + 2] + share for at, share in shares.items()))
    best = F.array_max("by_group")
    beside = F.aggregate("by_group", F.lit(0.0), lambda total, score: total + F.pow(F.lit(10.0), score - best))
    return (
        summed.drop("rest")
        .join(rest, "place", "left")
        .withColumn("whole", whole)
        .withColumn("by_group", by_group)
        .select(
            "row",
            "n_tokens",
            F.round(F.col("whole")[0]).cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.col("whole")[1].alias("base_score"),
            (best + F.log10(beside)).alias("score"),
        )
    )


def document_likelihoods(spark, data_dir: str) -> DataFrame:
    """The score of every document by a model of six sevenths of them, with
    words counted by language. The vocabulary lies in the folder TOKENIZER_DIR."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_documents(docs, ~held_out, model, group="lang")
    return scored.select("row.doc_id", "*").drop("row").withColumn("held_out", held_out)
