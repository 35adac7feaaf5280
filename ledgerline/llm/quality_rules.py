"""Quality rules for documents: word statistics and n-gram perplexity.

Two modified Kneser-Ney models of byte n-grams are counted by Spark over the
whole corpus. Short n-grams, of three bytes, tell whether the letters of a text
are ordinary, long ones whether its words are. N-grams are kept as sorted
integer arrays (the packed bytes are their own perfect hash), which every task
searches by bisection. There are at most 2**24 short n-grams however large the
corpus is, so their model can be broadcast. Long ones grow with the corpus:
every task holds the commonest, and the others a text has are joined with a
table of the rest. A run of one byte counts as a single one: the rest of a run
is easy to foretell, and would make words with strings of symbols look as
ordinary as plain ones.

A document is rejected when its words fail the base rules or when a perplexity
lies outside the band of its language. The bands come from the quartiles of all
documents of the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import kept_row, map_batches, portions, text_bytes, window_hashes, word_hashes, written
from ledgerline.session import ship_package

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: A longer text is cut into such slices.
SLICE_BYTES = 1 << 21
#: Bytes whose n-grams are sorted at once, which takes many times their memory.
SORTED_BYTES = 1 << 19
#: Counts that a task gathers before it adds them up.
GATHERED_GRAMS = 1 << 20
#: Bytes in a short n-gram.
SHORT = 3
#: Long n-grams whose scores every task holds, at most.
COMMON_GRAMS = 1 << 20
#: Long n-grams, on average, that are scored together in a task's memory.
SHARD_GRAMS = 1 << 17


@dataclass(frozen=True)
class NgramModel:
    """Per order (first: one byte), sorted keys with the natural logarithm of
    the interpolated probability, and sorted contexts with that of their
    back-off weight. ``floor`` is the logarithm for a byte never seen."""

    order: int
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    floor: float

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of the last byte of each packed
        n-gram given those before it."""
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        for level in range(self.order - 1, -1, -1):
            key = grams[left] & np.uint64((1 << 8 * (level + 1)) - 1)
            at, found = _search(self.keys[level], key)
            result[left[found]] += self.scores[level][at[found]]
            left, key = left[~found], key[~found]
            if level and len(left):
                at, found = _search(self.contexts[level], key >> np.uint64(8))
                result[left[found]] += self.backoffs[level][at[found]]
        result[left] += self.floor
        return result


def _search(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def without_runs(text: bytes) -> bytes:
    """``text`` with every run of one byte cut to a single one."""
    data = np.frombuffer(text, np.uint8)
    return data[np.flatnonzero(np.diff(data, prepend=~data[:1]))].tobytes()


def distinct_grams(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct packed n-grams of each text: the text's number, the n-gram
    and how often it ends in the text, for about ``SORTED_BYTES`` at a time. Zero
    bytes stand before every text; a text longer than a slice is cut, with the
    n-grams across the cut kept."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        padded = np.frombuffer(bytes(order - 1) + text, np.uint8)
        for start in range(0, len(text), SLICE_BYTES):
            piece = padded[start : start + SLICE_BYTES + order - 1].astype(np.uint64)
            packed = np.full(len(piece) - order + 1, number, np.uint64)
            for at in range(order):
                packed = (packed << np.uint64(8)) | piece[at : at + len(packed)]
            parts.append(packed)
            size += len(packed)
            if size >= SORTED_BYTES:
                yield _counted(parts, order)
                parts, size = [], 0
    if parts:
        yield _counted(parts, order)


def _counted(parts: list[np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    return (keys >> np.uint64(8 * order)).astype(np.int64), keys & np.uint64((1 << 8 * order) - 1), counts


def count_ngrams(docs: DataFrame, text: str, order: int) -> DataFrame:
    """``(gram, n)``: every byte n-gram and the number of texts that hold it.
    Counting texts rather than occurrences keeps a text that repeats itself
    from making its own n-grams look ordinary."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in portions(batch, 0):
            for _, grams, _ in distinct_grams(list(map(without_runs, text_bytes(part.column(0)))), order):
                found.append(np.unique(grams, return_counts=True))
                size += len(found[-1][0])
                if size >= GATHERED_GRAMS:
                    yield _added_up(found)
                    found, size = [], 0
        if found:
            yield _added_up(found)

    counted = map_batches(docs.select(F.col(f"`{text}`")), count, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    grams, counts = (np.concatenate(column).astype(np.int64) for column in zip(*found, strict=True))
    summed = pa.table({"gram": grams, "n": counts}).group_by("gram", use_threads=False).aggregate([("n", "sum")])
    columns = [summed[name].combine_chunks() for name in ("gram", "n_sum")]
    return pa.RecordBatch.from_arrays(columns, ["gram", "n"])


def short_model(counted: DataFrame) -> NgramModel:
    """The model of short n-grams ``(gram, n)``, of which the driver gets at
    most ``256 ** SHORT``."""
    table = counted.toArrow().sort_by("gram")
    return kneser_ney(table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy().astype(np.float64), SHORT)


def fit_long_ngrams(docs: DataFrame, text: str = "text", order: int = 5) -> DataFrame:
    """``(gram, n, score)`` for every byte n-gram of ``order`` bytes, four to
    six: the texts that hold it and the natural logarithm of its interpolated
    probability.

    N-grams with the same three bytes before the last are scored together,
    since those of four bytes and more are then complete wherever they are
    needed. The shorter ones come from a model that every task gets."""
    if not SHORT < order <= 6:
        raise ValueError("order must be 4 to 6")
    counted = level = written(count_ngrams(docs, text, order), "ngrams")
    discounts: list[np.ndarray] = []
    for size in range(order - 1, SHORT - 1, -1):
        seen = dict(level.where("n < 5").groupBy("n").count().collect())
        discounts.insert(0, _discounts([seen.get(k, 0) for k in range(1, 5)]))
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("gram")
        level = written(level.groupBy(shorter).agg(F.count("*").alias("n")), "ngrams")
    shared = docs.sparkSession.sparkContext.broadcast(short_model(level))

    def score(shard: pa.Table) -> pa.Table:
        grams, n = shard["gram"].to_numpy().astype(np.uint64), shard["n"].to_numpy().astype(np.float64)
        return shard.append_column("score", pa.array(long_scores(grams, n, discounts, shared.value)))

    ship_package(docs.sparkSession)
    before_last = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    shard = F.pmod(F.xxhash64(before_last), F.lit(1 + counted.count() // SHARD_GRAMS))
    return written(counted.groupBy(shard).applyInArrow(score, "gram long, n long, score double"), "ngrams")


def long_scores(grams: np.ndarray, counts: np.ndarray, discounts: list[np.ndarray], short: NgramModel) -> np.ndarray:
    """The logarithm of the interpolated probability of packed n-grams, given
    the discounts of every order above the short one."""
    levels = [(grams, counts)]
    for size in range(SHORT + len(discounts) - 1, SHORT, -1):
        keys, preceding = np.unique(levels[0][0] & np.uint64((1 << 8 * size) - 1), return_counts=True)
        levels.insert(0, (keys, preceding.astype(np.float64)))
    lower = np.exp(short.log_probabilities(levels[0][0]))
    for at, (keys, n) in enumerate(levels):
        if at:
            below = levels[at - 1][0]
            lower = probability[_search(below, keys & np.uint64((1 << 8 * (SHORT + at)) - 1))[0]]
        probability = _interpolated(keys, n, discounts[at], lower)[0]
    return np.log(probability)


def split_common(grams: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """``grams (gram, n, score)`` in two: those that most texts hold, at most
    ``COMMON_GRAMS``, sorted, and a table of the others, if there are any."""
    step = F.floor(8 * F.log2("n"))
    steps = grams.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, None
    for row in steps:
        held += row["count"]
        if held > COMMON_GRAMS:
            break
        least = row["step"]
    common = grams.where(F.lit(False) if least is None else step >= least)
    rest = grams.where(F.lit(True) if least is None else step < least)
    return common.select("gram", "score").toArrow().sort_by("gram"), rest if held > COMMON_GRAMS else None


def kneser_ney(grams: np.ndarray, counts: np.ndarray, order: int) -> NgramModel:
    """The interpolated modified Kneser-Ney model of sorted packed n-grams of
    the highest order and their counts. Lower orders count the distinct bytes
    that precede an n-gram instead of its occurrences."""
    levels = [(grams, counts)]
    for level in range(order - 1, 0, -1):
        shorter = levels[0][0] & np.uint64((1 << 8 * level) - 1)
        keys, preceding = np.unique(shorter, return_counts=True)
        levels.insert(0, (keys, preceding.astype(np.float64)))
    keys_out, scores, contexts_out, backoffs = [], [], [], []
    floor = np.log(1 / 256)
    for level, (keys, n) in enumerate(levels):
        lower = np.full(len(keys), 1 / 256)
        if level and len(keys):
            lower = np.exp(scores[-1][_search(keys_out[-1], keys & np.uint64((1 << 8 * level) - 1))[0]])
        discounts = _discounts([float((n == k).sum()) for k in range(1, 5)])
        probability, contexts, spared = _interpolated(keys, n, discounts, lower)
        if not level and len(spared):
            floor = float(np.log(max(spared[0], 1e-9) / 256))
        keys_out.append(keys)
        scores.append(np.log(probability))
        contexts_out.append(contexts)
        backoffs.append(np.log(np.maximum(spared, 1e-12)))
    return NgramModel(order, keys_out, scores, contexts_out, backoffs, floor)


def _interpolated(
    keys: np.ndarray, n: np.ndarray, discounts: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The probability of each n-gram, given that of its last bytes; the
    sorted contexts; and the share that each leaves to shorter n-grams."""
    taken = discounts[np.minimum(n, 3).astype(np.int64)]
    contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
    totals = np.bincount(owner, n, len(contexts))
    spared = np.bincount(owner, taken, len(contexts)) / np.maximum(totals, 1)
    probability = (n - taken) / np.maximum(totals[owner], 1) + spared[owner] * lower
    return np.maximum(probability, 1e-12), contexts, spared


def _discounts(seen: list[float]) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from how many n-grams
    have the counts 1 to 4; one half where too few n-grams are rare."""
    if min(seen) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    share = seen[0] / (seen[0] + 2 * seen[1])
    found = [k - (k + 1) * share * seen[k] / seen[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


def _repeated_words(hashes: np.ndarray, width: int) -> int:
    """Words inside runs of ``width`` words that occur twice or more."""
    windows = window_hashes(hashes, width)
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Of one text: words, code points in words, symbols, lines with a word
    that equal an earlier line, and words in repeated runs of eight."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        sum(joined.count(symbol.encode()) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(word_hashes(words), 8) if len(words) > 8 else 0,
    )


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_texts(docs: DataFrame, short: NgramModel, long: DataFrame, order: int = 5) -> DataFrame:
    """The ``row`` of each row of ``docs (row, text)`` beside its word
    statistics and the natural logarithms of its perplexity per byte under the
    short and the long n-grams (NULL for an empty text). ``long`` is what
    ``fit_long_ngrams`` found in the same texts."""
    common, others = split_common(long)
    keys, scores = common["gram"].to_numpy().astype(np.uint64), common["score"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((short, keys, scores))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        short, keys, scores = shared.value
        for part in portions(batch, 1):
            texts = text_bytes(part.column(1))
            single = list(map(without_runs, texts))
            totals = np.zeros((2, len(texts)))
            rare = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
            for owners, grams, counts in distinct_grams(single, order):
                totals[0] += np.bincount(owners, counts * short.log_probabilities(grams), len(texts))
                at, found = _search(keys, grams)
                totals[1] += np.bincount(owners[found], counts[found] * scores[at[found]], len(texts))
                rare.append((owners[~found], grams[~found], counts[~found]))
            owners, grams, counts = map(np.concatenate, zip(*rare, strict=True))
            starts = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)], ["gram", "times"])
            statistics = zip(*map(text_statistics, texts), strict=True)
            columns = {
                "row": part.column(0),
                **{name: pa.array(s, pa.int64()) for name, s in zip(STATISTICS, statistics, strict=True)},
                "n_bytes": pa.array(map(len, single), pa.int64()),
                "short_total": pa.array(totals[0]),
                "long_total": pa.array(totals[1]),
                "rare": pa.ListArray.from_arrays(pa.array(starts), pairs),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema["row"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in (*STATISTICS, "n_bytes"))
    columns = f"row {kind}, {numbers}, short_total double, long_total double, rare array<struct<gram:long,times:long>>"
    scored = map_batches(docs.select("row", "text"), score, columns)
    # The number tells repeated rows apart.
    scored = written(scored.withColumn("copy", F.monotonically_increasing_id()), "quality")
    total = F.col("long_total")
    if others is not None:
        asked = scored.select("copy", F.inline("rare")).join(others, "gram")
        rest = asked.groupBy("copy").agg(F.sum(F.col("times") * F.col("score")).alias("rest"))
        scored = scored.join(written(rest, "quality"), "copy", "left")
        total += F.coalesce("rest", F.lit(0.0))
    size = F.nullif("n_bytes", F.lit(0))
    return scored.select(
        "row", *STATISTICS, (-F.col("short_total") / size).alias("log_perplexity"), (-total / size).alias("long_log_perplexity")
    )


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    keep: list[str] | None = None,
    below: float = 12.0,
    above: float = 8.0,
    order: int = 5,
) -> DataFrame:
    """Score every document and decide whether it stays.

    Returns ``row`` (the columns ``keep`` of the caller's row as a struct; all
    but the text by default), the word statistics, ``log_perplexity`` under
    n-grams of three bytes, ``long_log_perplexity`` under those of ``order``
    bytes, the bands of the language (``lowest``, ``highest``, ``long_lowest``,
    ``long_highest``), ``base_failed`` and ``kept``. A band reaches ``below``
    times the distance of the first quartile below and ``above`` times that of
    the third quartile above the median log-perplexity of the documents that
    pass the base rules.

    A NULL language is a language of its own; NULL and empty texts fail the
    base rules; repeated rows are judged alike; an empty table gives an empty
    result.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    row = F.struct(kept_row(*keep).alias("kept"), F.col(f"`{lang}`").alias("language")).alias("row")
    short, long = short_model(count_ngrams(docs, text, SHORT)), fit_long_ngrams(docs, text, order)
    scored = (
        score_texts(docs.select(row, F.col(f"`{text}`").alias("text")), short, long, order)
        .withColumns({"language": F.col("row.language"), "row": F.col("row.kept")})
        .withColumn("base_failed", base_failed())
    )
    prefixes = ("", "long_")
    quartiles = [F.percentile_approx(f"{p}log_perplexity", [0.25, 0.5, 0.75], 10_000).alias(f"{p}q") for p in prefixes]
    bands = scored.where(~F.col("base_failed")).groupBy(F.col("language").alias("band_language")).agg(*quartiles)
    inside = F.lit(True)
    for p in prefixes:
        first, median, third = (F.col(f"{p}q")[i] for i in range(3))
        bands = bands.withColumns(
            {f"{p}lowest": median - below * (median - first), f"{p}highest": median + above * (third - median)}
        ).drop(f"{p}q")
        inside &= F.col(f"{p}log_perplexity").between(F.col(f"{p}lowest"), F.col(f"{p}highest"))
    return (
        scored.join(bands, F.col("language").eqNullSafe(F.col("band_language")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("language", "band_language")
    )


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    return judge_quality(docs, text, lang, keep=docs.columns).where("kept").select("row.*")


def quality_rules(spark, data_dir: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return judge_quality(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_perplexity", "lowest", "highest", "long_log_perplexity", "long_lowest", "long_highest",
    )
