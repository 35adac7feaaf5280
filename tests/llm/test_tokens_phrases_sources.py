"""Byte-pair encoding, phrases and source distances against brute force."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs, collocations, divergence

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_transducer_gives_the_tokens_of_merging(reference):
    ranks = reference._mergeable_ranks
    transducer, chance = byte_pairs.Transducer(ranks), random.Random(2)
    tokens = list(ranks)
    pieces = [b"".join(chance.choices(tokens, k=chance.randint(2, 5))) for _ in range(3000)]
    pieces += [bytes(chance.choices(b"aeinost \xc3\xa9", k=chance.randint(1, 30))) for _ in range(3000)]
    pieces += [unit * n for unit in (b"a", b"ab", b"=-", b" ", "ж".encode()) for n in (1, 2, 17, 300)]
    for piece in pieces:
        assert transducer.encode(piece) == reference._encode_single_piece(piece), piece


def test_every_character_is_split_alike(spark, documents, ranks_path, reference):
    codes = [*range(0x20000, 0x20100), *range(0xD800), *range(0xE000, 0x11000)]
    texts = ["".join(f"a{chr(c)}1{chr(c)}!{chr(c)} {chr(c)}" for c in codes[at : at + 64]) for at in range(0, len(codes), 64)]
    found = byte_pairs.encode_texts(documents(*texts).select("doc_id", "text"), ranks_path)
    ids = {r.doc_id: r.ids for r in found.select("row.doc_id", "ids").collect()}
    assert all(ids[i] == reference.encode_ordinary(text) for i, text in enumerate(texts))


def test_texts_come_back_from_their_tokens(odd_documents, ranks_path, reference):
    encoded = byte_pairs.encode_texts(odd_documents, ranks_path)
    texts = odd_documents.select(F.coalesce("text", F.lit("")).alias("text")).collect()
    assert sorted(r.ids for r in encoded.collect()) == sorted(reference.encode_ordinary(r.text) for r in texts)
    assert sorted(byte_pairs.decode_ids(encoded, ranks_path).select("text").collect()) == sorted(texts)
    empty = encoded.where("false")
    assert byte_pairs.decode_ids(empty, ranks_path).isEmpty()
    missing = encoded.limit(1).withColumn("ids", F.lit(None).cast("array<int>"))
    assert [r.text for r in byte_pairs.decode_ids(missing, ranks_path).collect()] == [""]


def test_characters_wait_for_their_last_byte(reference):
    tokens = {i: bytes([i]) for i in range(256)}
    stream = byte_pairs.StreamedText(tokens)
    given = [stream.feed(np.array([byte])) for byte in "aж€".encode()]
    assert given == ["a", "", "ж", "", "", "€"]
    cut = byte_pairs.StreamedText(tokens)
    assert cut.feed(np.array([0xE2, 0x82])) + cut.feed(np.array([], int), last=True) == "�"


def phrases_by_hand(rows, least, covered=50, reported=2000):
    found, n, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, counts in found.items():
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        parts = {part for phrase, a in frequent.items() if len(phrase) == 3
                 for part in (phrase[:2], phrase[1:]) if 100 * a >= covered * frequent[part]}
        scored = []
        for phrase in set(frequent) - parts:
            a = frequent[phrase]
            score, cut = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def chatter():
    """Made-up texts of few words, so that phrases repeat."""
    chance = random.Random(4)
    words = ["a", "b", "B", "c", "ä", "Ä", "d.", "e,f", "g\n", "h\t", " i", "\x1c"]
    texts = [" ".join(chance.choices(words, weights=range(12, 0, -1), k=chance.randint(0, 60))) for _ in range(120)]
    langs = chance.choices(["en", "en", "en", "de", None, ""], k=120)
    return [*zip(langs, texts, strict=True), ("en", None), ("en", "a b c " * 5000), ("en", "a b c " * 5000)]


@pytest.mark.parametrize("run_words", [1 << 20, 500, 7])
def test_collocations_match_counting_everything(spark, chatter, monkeypatch, run_words):
    monkeypatch.setattr(collocations, "RUN_WORDS", run_words)
    monkeypatch.setattr(collocations, "SHARD_BYTES", 9 * run_words)
    docs = spark.createDataFrame(chatter[:123 if run_words > 7 else 121], "lang string, text string").repartition(3)
    rows = [tuple(r) for r in docs.collect()]
    for least in (2, 10):
        found = collocations.collocations(docs, least=least, reported=40)
        assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows, least, reported=40)


def test_shards_hold_back_only_what_cannot_be_frequent(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 100)
    # Ten occurrences, spread evenly over five texts in five shards.
    rows = [("en", "x y . " * 2 + f"only{i} here . " * 9) for i in range(5)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert [r.phrase for r in collocations.collocations(docs).collect()] == ["x y"]


def distances_by_hand(rows, least, reported=10):
    documents, counts, result = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        words = [w.translate(ASCII_LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in documents[lang].items() if n >= least]
        sources = {source: n for (name, source), n in counts.items() if name == lang}

        def shares(n, kept=kept):
            total = sum(n[term] for term in kept)
            return [1 + 10**9 * (n[term] + 2) // (total + 2 * len(kept)) for term in kept]

        own = {source: shares(n) for source, n in sources.items()}
        common = shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(map(apart, p, own[peer])), peer) for peer in own if peer != source]
            terms = [(-apart(a, b), term) for term, a, b in zip(kept, p, common, strict=True) if sources[source][term] and a > b]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:reported])):
                result += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)]
    return sorted(result)


def test_divergence_matches_dense_sums(spark, chatter, monkeypatch):
    chance = random.Random(5)
    rows = [(lang, chance.choice(["s1", "s1", "s1", "s2", "s3", None]), text) for lang, text in chatter]
    rows += [("en", "silent", "12 34"), ("xx", "alone", "word"), ("xx", "other", None), ("en", "apart", "zebra " * 40)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    for least in (1, 3):
        found = divergence.source_divergence(docs, least_documents=least)
        assert sorted(map(tuple, found.collect())) == distances_by_hand(rows, least)
    monkeypatch.setattr(divergence, "HELD_TOTALS", 5)
    monkeypatch.setattr(divergence, "BLOCK", 3)
    assert sorted(map(tuple, divergence.source_divergence(docs, least_documents=3).collect())) == distances_by_hand(rows, 3)


def test_odd_tables_have_defined_results(odd_documents):
    rows = [tuple(r) for r in odd_documents.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, divergence.source_divergence(odd_documents, 1).collect())) == distances_by_hand(rows, 1)
    phrases = collocations.collocations(odd_documents, least=2)
    assert sorted(map(tuple, phrases.collect())) == phrases_by_hand([(r[0], r[2]) for r in rows], 2)
    nothing = odd_documents.where("false")
    assert divergence.source_divergence(nothing).isEmpty()
    assert collocations.collocations(nothing).isEmpty()
