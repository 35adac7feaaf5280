"""How far the sources of a corpus are from each other in the words they use.

Each language keeps the terms that enough of its documents hold. A source gives
every kept term a share of its text, smoothed, so a term it lacks has a small
share too, its base. The distance of two sources sums, over all kept terms,
``f(p, q) = floor((p - q) ** 2 / (p + q))`` of their shares in parts of 10 ** 9.

Most sources lack most terms, so only shared terms are looked at one by one:
the index lists, for each term, the sources that hold it, and every source adds
what it shares with its peers to an array of totals, one for each peer. What
they don't share follows from how often each share occurs within a source and
from the peers' bases. All numbers are whole, so the totals are exact.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_batches, portions, text_bytes, written
from ledgerline.session import ship_package

#: Documents of a language that a kept term occurs in.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
REPORTED_TERMS = 10
#: Totals held by a task before it passes them on (32 MB).
HELD_TOTALS = 1 << 22
#: Bytes of text whose terms are counted together.
TALLIED_BYTES = 8 << 20
#: Pairs of sources compared at a time.
BLOCK = 1 << 18

#: Letters and all characters beyond ASCII, as UTF-8 bytes.
TERM = re.compile(rb"[a-z\x80-\xff]+")

#: The share of ``n`` occurrences among ``total`` with ``terms`` kept terms.
SHARE = """cast(1 + (cast({n} + 2 as decimal(19,0)) * 1000000000)
           div cast(greatest({total} + 2 * {terms}, 1) as decimal(19,0)) as long)"""
#: The distance of two shares.
APART = "(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))"


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms that ``least_documents`` of a language hold: ``lang``,
    ``source``, ``term``, its ``n`` occurrences there and ``lang_n`` in the
    whole language. An empty term stands for each source itself. ``docs``
    holds ``lang``, ``source`` and ``text``."""

    def tally(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in portions(batch, 2, TALLIED_BYTES):
            yield tallied(part)

    def tallied(part: pa.RecordBatch) -> pa.RecordBatch:
        groups = defaultdict(count().__next__)
        pairs = zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
        of_document = np.fromiter(map(groups.__getitem__, pairs), np.int64, len(part))
        found = [TERM.findall(text.lower()) for text in text_bytes(part.column(2))]
        numbers = defaultdict(count(1).__next__, {b"": 0})
        terms = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64)
        documents = np.repeat(np.arange(len(found)), list(map(len, found)))
        held, n = np.unique(documents * len(numbers) + terms, return_counts=True)
        # A source counts as a term that no document holds.
        places = np.concatenate([of_document[held // len(numbers)] * len(numbers) + held % len(numbers), np.arange(len(groups)) * len(numbers)])
        order = np.argsort(places, kind="stable")
        firsts = np.flatnonzero(np.diff(places[order], prepend=-1))
        n, holding = (np.append(column, [0] * len(groups))[order] for column in (n, np.ones_like(n)))
        rows = places[order][firsts]
        names, words = list(groups), list(numbers)
        langs, sources = (pa.array(column).take(pa.array(rows // len(numbers))) for column in zip(*names, strict=True))
        spelled = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(rows % len(numbers)))
        return pa.RecordBatch.from_arrays(
            [langs, sources, spelled, pa.array(np.add.reduceat(n, firsts)), pa.array(np.add.reduceat(holding, firsts))],
            ["lang", "source", "term", "n", "documents"],
        )

    # All rows of a term meet in one task, a few for every portion of text.
    dealt = map_batches(docs, tally, "lang string, source string, term string, n long, documents long").repartition("lang", "term")
    counted = dealt.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    whole = Window.partitionBy("lang", "term")
    spread = counted.withColumns({"documents": F.sum("documents").over(whole), "lang_n": F.sum("n").over(whole)})
    return spread.where((F.col("term") == "") | (F.col("documents") >= least_documents)).drop("documents")


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The distances of all shares in ``p`` to all in ``q``."""
    p = p[:, None]
    return (p - q) ** 2 // (p + q)


def shared_totals(index: DataFrame) -> DataFrame:
    """What the sources of a language add to their distances by the terms they
    share, beyond what bases alone would give: ``lang``, ``source``, ``peer``
    (their numbers) and ``shared``.

    ``index`` holds, for each term, ``lang``, the number of ``peers`` and, as
    arrays, the ``sources`` with the term, their shares ``p`` and their
    ``bases``."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        held = 0
        for batch in batches:
            langs, peers = (batch.column(at).to_pylist() for at in (0, 1))
            lists = [batch.column(at) for at in (2, 3, 4)]
            for at, lang in enumerate(langs):
                sources, p, bases = (column[at].values.to_numpy() for column in lists)
                step = max(1, BLOCK // len(sources))
                for first in range(0, len(sources), step):
                    rows = slice(first, first + step)
                    added = apart(p[rows], p) - apart(p[rows], bases) - apart(bases[rows], p) + apart(bases[rows], bases)
                    for source, row in zip(sources[rows].tolist(), added, strict=True):
                        if (lang, source) not in totals:
                            if held > HELD_TOTALS:
                                yield from passed_on(totals)
                                totals, held = {}, 0
                            totals[lang, source] = np.zeros(peers[at], np.int64)
                            held += peers[at]
                        totals[lang, source][sources] += row
        yield from passed_on(totals)

    def passed_on(totals: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), row in totals.items():
            met = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(met)), pa.array([source] * len(met), pa.int32()), pa.array(met, pa.int32()), pa.array(row[met])],
                ["lang", "source", "peer", "shared"],
            )

    ship_package(index.sparkSession)
    parts = index.mapInArrow(accumulate, "lang string, source int, peer int, shared long")
    return parts.groupBy("lang", "source", "peer").agg(F.sum("shared").alias("shared"))


def source_divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    reported_terms: int = REPORTED_TERMS,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How far each source is from the others of its language, and by which
    terms it stands out.

    Terms are runs of letters and characters beyond ASCII, with ASCII letters
    lower-cased. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``. In the part ``pair`` the item is another source and the value
    their distance; in the part ``term`` it is one of the terms that the source
    uses more than its language does, by how much more. NULL texts, languages
    and sources count as empty ones. Sources without terms have their distances
    too, repeated rows count each time, and an empty table gives an empty
    result.
    """
    given = docs.select(*(F.coalesce(f"`{name}`", F.lit("")).alias(to) for name, to in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = written(term_counts(given, least_documents), "terms")
    held = counted.where("term != ''")
    kept = held.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    alike = held.groupBy("lang", "source", "n").agg(F.count("*").alias("times"))
    found = alike.groupBy("lang", "source").agg(
        F.sum(F.col("n") * F.col("times")).alias("total"), F.sum("times").alias("held"), F.collect_list(F.struct("n", "times")).alias("alike")
    )
    zero, order = F.lit(0).cast("long"), Window.partitionBy("lang").orderBy("source")
    groups = written(
        counted.where("term = ''").select("lang", "source")
        .join(sizes, "lang", "left").join(found, ["lang", "source"], "left")
        .withColumns({name: F.coalesce(name, zero) for name in ("terms", "lang_total", "total", "held")})
        .withColumn("base", F.expr(SHARE.format(n=0, total="total", terms="terms")))
        .withColumn("shares", F.expr(f"transform(alike, x -> struct({SHARE.format(n='x.n', total='total', terms='terms')} as p, x.times as times))"))
        .withColumn("number", F.row_number().over(order) - 1)
        .withColumn("peers", F.count("*").over(Window.partitionBy("lang")))
        .drop("alike"),
        "sources",
    )
    shares = held.join(groups.drop("shares", "held"), ["lang", "source"]).withColumns({
        "p": F.expr(SHARE.format(n="n", total="total", terms="terms")),
        "q": F.expr(SHARE.format(n="lang_n", total="lang_total", terms="terms")),
    })

    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    standing_out = (
        shares.where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(APART.format(p="p", q="q")).alias("value"))
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= reported_terms)
    )

    postings = shares.groupBy("lang", "term").agg(F.any_value("peers").alias("peers"), F.collect_list(F.struct("number", "p", "base")).alias("of"))
    index = postings.select("lang", "peers", "of.number", "of.p", "of.base")
    one = groups.select("lang", "source", "terms", "held", "shares", "base", "number")
    other = one.select("lang", *(F.col(name).alias(f"peer_{name}") for name in one.columns if name not in ("lang", "terms")))
    pairs = one.join(other, "lang").where("number != peer_number").join(
        shared_totals(index).select("lang", F.col("source").alias("number"), F.col("peer").alias("peer_number"), "shared"),
        ["lang", "number", "peer_number"], "left",
    )
    against_base = "aggregate(coalesce({shares}, array()), 0L, (sum, x) -> sum + x.times * ({apart}))"
    value = " + ".join([
        "coalesce(shared, 0)",
        against_base.format(shares="shares", apart=APART.format(p="x.p", q="peer_base")),
        against_base.format(shares="peer_shares", apart=APART.format(p="x.p", q="base")),
        f"(terms - held - peer_held) * ({APART.format(p='base', q='peer_base')})",
    ])
    distances = pairs.select(
        "lang", "source", F.lit("pair").alias("part"), F.col("peer_source").alias("item"), F.expr(value).alias("value")
    ).withColumn("rank", F.row_number().over(first))
    return distances.select(columns).union(standing_out.select(columns))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distances between the sources of the documents, by language, and the
    ten terms by which each stands out."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text"))
