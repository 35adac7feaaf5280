"""Phrases whose words stand together more often than chance would have it.

The corpus is cut into shards, and each is mined completely for words and pairs
that reach its part of the least count asked for: one that reaches the count in
the corpus reaches that part in one shard at least. What was found in any shard
is then counted everywhere, together with the phrases of three words of which
both pairs were found. In the first pass phrases are 64-bit hashes, which can
only add candidates; in the second they are counted as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import FACTOR, map_batches, portions, text_bytes, written
from ledgerline.session import ship_package

#: Words in the longest phrase.
LONGEST = 3
#: Occurrences that a phrase needs.
LEAST = 10
#: Share of a phrase's occurrences, in percent, inside one longer phrase that
#: makes it a mere part of that phrase.
COVERED = 50
#: Phrases reported for each language.
REPORTED = 2000
#: Words taken apart at a time; three word numbers below 2 ** 21 fit 64 bits.
RUN_WORDS = 1 << 20
#: Bytes of text in a shard.
SHARD_BYTES = 8 << 20
#: Bits of the filter that holds the candidates, 16 MB whatever their number.
FILTER_BITS = 1 << 27
#: Bits in one row while the filter is put together, as Spark's functions fix it.
BUCKET_BITS = 32_768

#: Ends a piece of text: no phrase goes past it. The byte never occurs in UTF-8.
BORDER = b"\xff"
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r", BORDER * 10)


class Run:
    """Some words in a row, of which the first ``starts`` may start a phrase."""

    def __init__(self, words: list[bytes], starts: int):
        numbers = defaultdict(count(1).__next__, {BORDER: 0})
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.words, self.starts = list(numbers), starts
        self.ids = np.append(ids, [0] * (LONGEST - 1))

    def places(self, length: int) -> np.ndarray:
        """Where the phrases of ``length`` words start."""
        inside = self.ids[: self.starts] > 0
        for at in range(1, length):
            inside = inside & (self.ids[at : at + self.starts] > 0)
        return np.flatnonzero(inside)

    def hashes(self, lang: str) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of the word and of the pair that start at each place."""
        seed = xxhash.xxh3_64_intdigest(lang)
        known = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in self.words), np.uint64, len(self.words))
        single = known[self.ids]
        pair = single[:-1] * FACTOR + single[1:]
        return single, (pair ^ pair >> np.uint64(29)) * FACTOR

    def counted(self, places: np.ndarray, length: int) -> tuple[list[bytes], np.ndarray]:
        """The different phrases of ``length`` words at ``places``, with a space
        between their words, and how often each occurs."""
        code = np.zeros(len(places), np.int64)
        for at in range(length):
            code = code << 21 | self.ids[places + at]
        codes, counts = np.unique(code, return_counts=True)
        parts = ((codes >> 21 * at & 0x1FFFFF).tolist() for at in reversed(range(length)))
        return [b" ".join(map(self.words.__getitem__, phrase)) for phrase in zip(*parts, strict=True)], counts


def runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, Run]]:
    """The words of a batch ``(lang, text)`` with their language and bytes."""
    for part in portions(batch, 1):
        langs = np.array(part.column(0).to_pylist(), object)
        texts = text_bytes(part.column(1))
        for lang in dict.fromkeys(langs):
            chosen = [texts[at] for at in np.flatnonzero(langs == lang)]
            words = BORDER.join(chosen).lower().translate(PIECES).replace(BORDER, b" " + BORDER + b" ").split()
            size = sum(map(len, chosen)) / max(1, len(words))
            for at in range(0, len(words), RUN_WORDS):
                starts = min(RUN_WORDS, len(words) - at)
                yield lang, int(size * starts), Run(words[at : at + RUN_WORDS + LONGEST - 1], starts)


def candidate_filter(docs: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for the hash of every word and pair of ``docs (lang,
    text)`` that may occur ``least`` times in its language."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def mined(found: list[np.ndarray], size: int) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        # A shard may hold a phrase it does not report support - 1 times. The
        # sum of these is kept as a phrase of its own, NULL.
        support = max(1, -(-least * min(size, SHARD_BYTES) // total))
        reported = counts >= support
        phrases = pa.concat_arrays([pa.array(hashes[reported].view(np.int64)), pa.array([None], pa.int64())])
        beyond = np.append(counts[reported] - (support - 1), support - 1)
        return pa.RecordBatch.from_arrays([phrases, pa.array(beyond)], ["phrase", "n"])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for lang, of_run, run in runs(batch):
                single, pair = run.hashes(lang)
                found += [single[run.places(1)], pair[run.places(2)]]
                size += of_run
                if size >= SHARD_BYTES:
                    yield mined(found, size)
                    found, size = [], 0
        if found:
            yield mined(found, size)

    ship_package(docs.sparkSession)
    # Phrases differ within a shard, so there is nothing to add up before the
    # shuffle. With this many shards no support is above one.
    dealt = docs.mapInArrow(mine, "phrase long, n long").repartition("phrase")
    lowest = least if total >= least * SHARD_BYTES else 1
    counted = dealt.groupBy("phrase").agg(F.sum("n").alias("n"))
    reported = written(counted.where(F.col("phrase").isNull() | (F.col("n") >= lowest)), "phrases")
    slack = reported.where("phrase is null").agg(F.sum("n")).first()[0] or 0
    bit = F.pmod("phrase", F.lit(FILTER_BITS))
    rows = (
        reported.where(F.col("phrase").isNotNull() & (F.col("n") + slack >= least))
        .groupBy(F.floor(bit / BUCKET_BITS).cast("int").alias("bucket"))
        .agg(F.bitmap_construct_agg(bit % BUCKET_BITS).alias("bits"))
        .collect()
    )
    bits = np.zeros((FILTER_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for bucket, found in rows:
        bits[bucket] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def frequent_phrases(docs: DataFrame, least: int = LEAST, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to three words that
    occurs ``least`` times in its language, and, as an empty phrase, the number
    of words in each language. See :func:`collocations` for what a word is."""
    given = docs.select(F.coalesce(f"`{lang}`", F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    bits = docs.sparkSession.sparkContext.broadcast(candidate_filter(given, least))

    def candidates(hashes: np.ndarray) -> np.ndarray:
        places = hashes % np.uint64(FILTER_BITS)
        return bits.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0

    def recount(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for name, _, run in runs(batch):
            single, pair = map(candidates, run.hashes(name))
            words, pairs, triples = map(run.places, (1, 2, 3))
            chosen = [words[single[words]], pairs[pair[pairs]], triples[pair[triples] & pair[triples + 1]]]
            phrases, counts = [b""], [np.array([len(words)])]
            for length, places in enumerate(chosen, 1):
                found, n = run.counted(places, length)
                phrases += found
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts))],
                ["lang", "phrase", "n"],
            )

    counted = map_batches(given, recount, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return written(counted.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


#: Of an occurrence count and those of its parts, in whole numbers of 38 digits.
SCORE = """1000000 * (cast(a as decimal(16,0)) * cast(a as decimal(16,0)))
           div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"""


def collocations(
    docs: DataFrame, least: int = LEAST, covered: int = COVERED, reported: int = REPORTED, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The phrases of two and three words that stand together most, for each
    language; a NULL language is ``und``.

    ASCII letters are lower-cased. The characters ``. , ; : ! ?`` and line ends
    part texts into pieces, spaces and tabs part those into words, and phrases
    lie within a piece. Returns ``lang``, ``rank``, ``phrase``, its occurrences
    ``a``, those of its two parts ``l`` and ``r``, the language's words ``n``
    and ``score``, a million times ``a * a / (l * r)``, rounded down. Of three
    words the cut with the lower score counts. Phrases that lie inside a longer
    one for ``covered`` percent of their occurrences are left out. NULL and
    empty texts have no phrases, repeated rows count each time, and an empty
    table gives an empty result.
    """
    found = frequent_phrases(docs, least, lang, text)
    phrases = found.where("phrase != ''")
    longer = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def words(first: int | str, last: str) -> Column:
        return F.expr(f"array_join(slice(words, {first}, {last} - {first} + 1), ' ')")

    cuts = longer.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "lang", "phrase", F.col("n").alias("a"), "cut",
        words(1, "cut").alias("left"), words("(cut + 1)", "size(words)").alias("right"),
    )
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(SCORE))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    inner = F.explode(F.array(words(1, "2"), words(2, "3"))).alias("phrase")
    wholes = longer.where(F.size("words") == 3).select("lang", inner, "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    alone = scored.join(wholes, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < covered * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    totals = found.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
