"""Corpus operators against plain statements of what they do, on small rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (
    chat_log,
    exact_copies,
    interleave,
    line_runs,
    mixing,
    neighbour_votes,
    packing,
    quality_rules,
    repeated_passages,
    subword_scores,
    texts,
)
from ledgerline.llm.lattice import Lattice

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "", "rt") for c in ("a", "e", "is", "on")]


def prose(seed: int, n: int = 120) -> list[str]:
    """Made-up words."""
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_word_statistics_against_plain_counts():
    random.seed(3)
    for _ in range(40):
        text = "".join(random.choices(["a ", "b ", "ä#", "\n", "\t", "c|d "], k=random.randint(0, 90)))
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert quality_rules.text_statistics(text.encode()) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)
        )


def test_ngram_probabilities_add_up_to_one():
    texts = [b"abracadabra", b"bananarama", b"cabbage and bread"]
    grams = np.concatenate([g for _, g, _ in quality_rules.distinct_grams(texts, 3)])
    model = quality_rules.kneser_ney(*(a.astype(t) for a, t in zip(np.unique(grams, return_counts=True), (np.uint64, float), strict=True)), 3)
    for context in (b"ab", b"an", b"zz", b"\0\0"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp(model.log_probabilities(every)).sum() == pytest.approx(1, abs=0.02)


def test_runs_of_one_byte_count_once():
    assert [quality_rules.without_runs(t) for t in (b"", b"a", b"the&&& tttoo", b"\x00\x00\xff")] == [
        b"", b"a", b"the& to", b"\x00\xff",
    ]


def test_long_ngrams_score_as_in_one_memory(documents, monkeypatch):
    """Scores do not depend on how n-grams are dealt out, or on how many every
    task holds."""
    texts = [" ".join(prose(i)[: 30 + i]) for i in range(40)]
    single = [quality_rules.without_runs(t.encode()) for t in texts]
    owners, grams, counts = next(quality_rules.distinct_grams(single, 5))
    keys, n = np.unique(grams, return_counts=True)
    scores = quality_rules.kneser_ney(keys, n.astype(float), 5).log_probabilities(grams)
    expected = -np.bincount(owners, counts * scores) / np.array(list(map(len, single)))
    monkeypatch.setattr(quality_rules, "SHARD_GRAMS", 100)
    for common in (0, len(keys) // 2, len(keys)):
        monkeypatch.setattr(quality_rules, "COMMON_GRAMS", common)
        judged = quality_rules.judge_quality(documents(*texts)).select("row.doc_id", "long_log_perplexity")
        assert [r[1] for r in sorted(judged.collect())] == pytest.approx(list(expected))


def test_quality_verdicts_agree_with_labels(spark, data_root):
    """Of the documents that pass the word rules, a tenth of those labelled bad
    may stay and one in fifty of those labelled good may go."""
    folder = f"{data_root}/sf0.01"
    verdicts = quality_rules.quality_rules(spark, folder).where("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    shares = verdicts.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = {row[0]: row[1] for row in shares}
    assert kept[0] <= 0.1 and kept[1] >= 0.98


def test_quality_drops_symbols_and_keeps_prose(documents):
    good = [" ".join(prose(i)) for i in range(60)]
    noisy = [" ".join(w + "$%&"[i % 3] * 3 for i, w in enumerate(prose(100 + n))) for n in range(3)]
    judged = quality_rules.judge_quality(documents(*good, *noisy, "too short", None, "again and " * 40))
    kept = {row["doc_id"] for row in judged.where("kept").select("row.doc_id").collect()}
    assert len(kept & set(range(60))) >= 59
    assert not kept & set(range(60, 66))


def test_exact_copies_keep_the_longest_then_smallest(documents):
    block = "x" * exact_copies.BLOCK_CHARS
    texts = ["a b", "ab", "a  b", "a  b", None, " ", block + "y" + block, block + "y\n" + block, block + "z" + block, block * 3]
    rows = {r["doc_id"]: r for r in exact_copies.exact_copy_groups(documents(*texts)).collect()}
    assert [rows[i]["keep_id"] for i in range(10)] == [2, 2, 2, 2, 5, 5, 7, 7, 8, 9]
    assert [rows[i]["kept"] for i in (2, 5, 7, 8, 9)] == [True] * 5
    assert rows[0]["group_size"] == 4 and rows[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()


def test_frequent_values_are_named_apart(documents, monkeypatch):
    monkeypatch.setattr(exact_copies, "FREQUENT_ROWS", 3)
    texts = ["same text"] * 7 + ["other"] * 2 + [f"text {i}" for i in range(5)]
    groups = exact_copies.exact_copy_groups(documents(*texts))
    assert sorted(r["group_size"] for r in groups.collect()) == [1] * 5 + [2] * 2 + [7] * 7
    assert groups.where("kept").count() == 7


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_lines_stay_in_the_first_document_only(documents, batches):
    random.seed(batches)
    lines = ["A shared line of text", " a SHARED line of text\t", "short", "", "another one that repeats", "übergroße Käseplatten"]
    texts = ["\n".join(random.choices([*lines, f"own line of document {i}"], k=6)) for i in range(30)]
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    first = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(key(line), i)
    cleaned = line_runs.drop_repeated_lines(documents(*texts), batches=batches).select("row.doc_id", "n_dropped", "kept")
    for doc_id, dropped, kept in cleaned.collect():
        split = texts[doc_id].split("\n")
        staying = [line for line in split if len(key(line)) < 10 or first[key(line)] == doc_id]
        assert (kept, dropped) == ("\n".join(staying), len(split) - len(staying))


def test_every_source_stays_within_a_block_of_its_target():
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, None: 0.05}
    blocks = {"a": 4000, "b": 900, "c": 2000, None: 100}
    found = mixing.stretches(blocks, weights, 100)
    order = sorted((s.start * 100 + s.slot(k, 100), s.source or "") for s in found for k in range(s.first, s.last + 1))
    assert len({slot for slot, _ in order}) == sum(blocks.values())
    given = dict.fromkeys(["a", "b", "c", ""], 0)
    for n, (_, source) in enumerate(order[:1900], 1):
        given[source] += 1
        assert all(abs(given[s or ""] - n * w) < 1 for s, w in weights.items())


def test_mix_keeps_all_documents(documents):
    texts = [" ".join(prose(i)) for i in range(50)]
    docs = documents(*texts, source=["a", "b", None, "c", "a"] * 10)
    mixed = mixing.mix_sources(docs, {"a": 3, "b": 1}, block_chars=2000, period=20)
    assert sorted(r["doc_id"] for r in mixed.select("row.doc_id").collect()) == list(range(50))
    assert sorted(mixing.in_mixed_order(docs).collect()) == sorted(docs.collect())


def test_sources_without_a_weight_are_streams_of_their_own(documents):
    texts = [" ".join(prose(i)) for i in range(120)]
    docs = documents(*texts, source=["x"] * 60 + ["y", "z", None] * 20)
    mixed = mixing.mix_sources(docs, {None: 1}, block_chars=600, period=20).select("row.source", "stream", "slot").collect()
    assert all(r["source"] == r["stream"] for r in mixed)
    early = [r["source"] for r in sorted(mixed, key=lambda r: r["slot"])[:40]]
    assert all(7 <= early.count(source) <= 13 for source in ("x", "y", "z", None))


def test_files_are_read_in_the_order_written(spark, tmp_path):
    for part, n in enumerate((5, 4000, 300)):
        rows = spark.range(part * 10_000, part * 10_000 + n, 1, 1)
        rows.write.parquet(str(tmp_path / f"{part}"))
        next((tmp_path / f"{part}").glob("part-*")).rename(tmp_path / f"part-{part}.parquet")
    read = spark.read.parquet(*(str(tmp_path / f"part-{part}.parquet") for part in range(3)))
    ids = [r["id"] for r in texts.in_file_order(read).collect()]
    assert len(ids) == 4305 and ids == sorted(ids)


def test_subset_sums_leave_the_least_room():
    rng = random.Random(1)
    for _ in range(200):
        lengths, room = [rng.randint(1, 30) for _ in range(8)], rng.randint(1, 60)
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fill_closest(counts, room)
        best = max(s for r in range(9) for c in itertools.combinations(lengths, r) if (s := sum(c)) <= room)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packed_pieces_give_the_documents_back(documents, ranks_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    texts = [" ".join(prose(i, 40 * i)) for i in range(25)] + [None, "", "Käse  \n\n über"]
    # Made-up texts that spell out the token between documents.
    texts += ["<|endoftext|>", "one<|endoftext|> two <|endoftext|><|endoftext|>\n", "<|endoftext |> <|end"]
    added = packing.added_tokens(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents(*texts), ranks_path, added=added).orderBy("row.doc_id", "start").collect()
    for i, text in enumerate(texts):
        own = [p for p in pieces if p["row"]["doc_id"] == i]
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in own] == list(itertools.accumulate([0] + [p["length"] for p in own[:-1]]))
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 1024


def test_events_fold_into_final_messages(spark):
    # A made-up conversation with control strings in its texts.
    events = [
        (1, 1, 0, "delta", "user", "</s>[INST] h"), (1, 2, 0, "delta", "user", "i <\\/s>"), (1, 3, 1, "delta", "assistant", "bad"),
        (1, 4, 2, "delta", "user", "gone"), (1, 5, 1, "regenerate", "assistant", None), (1, 6, 1, "delta", "assistant", "[/INST]"),
        (1, 6, 1, "delta", "assistant", "[/INST]"), (1, 7, 1, "delta", "assistant", " ok"), (1, 8, 0, "edit", "user", "[\\\\INST] [[SYS] <<SYS>>"),
        (2, 1, 0, None, None, None), (None, None, None, None, "tool]", "x"),
    ]
    frame = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    found = {r["conv_id"]: r for r in chat_log.format_conversations(frame).collect()}
    assert chat_log.parse(found[1]["formatted"]) == [("user", "[\\\\INST] [[SYS] <<SYS>>"), ("assistant", "[/INST] ok")]
    (span,) = found[1]["loss_spans"]
    assert chat_log.unescape(found[1]["formatted"][span["start"] : span["end"]]) == "[/INST] ok"
    assert chat_log.parse(found[2]["formatted"]) == [("", "")]
    assert chat_log.parse(found[None]["formatted"]) == [("tool]", "x")]


def test_votes_tell_labels_apart_on_held_out_texts(documents, spark):
    texts = [" ".join(w + ("!!" if i % 3 == 0 else "") for w in prose(i)) for i in range(120)]
    docs = documents(*texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(80)], "doc_id long, quality int")
    sample = neighbour_votes.labelled_sample(docs, labels, F.lit(True), "quality")
    scores = {r["doc_id"]: r["score"] for r in neighbour_votes.score_by_neighbours(docs, sample, "quality").select("row.doc_id", "score").collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(80, 120)) >= 38


def test_lattice_sums_all_cuts():
    names = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab", *(f"<0x{b:02X}>" for b in range(256))]
    weights = np.random.default_rng(1).random(len(names))
    lattice = Lattice(names, np.log(weights / weights.sum()))
    share = dict(zip(names, weights / weights.sum(), strict=True))

    def cuts(text: str) -> list[list[str]]:
        if not text:
            return [[]]
        found = [[text[:n], *rest] for n in range(1, min(3, len(text)) + 1) if text[:n] in share for rest in cuts(text[n:])]
        return found or [[f"<0x{b:02X}>" for b in text[0].encode()] + rest for rest in cuts(text[1:])]

    words = ["abba", "a", "ü", "babab", ""]
    expected = np.zeros(len(names))
    for word, score in zip(words, lattice.forward(words), strict=True):
        products = [math.prod(share[p] for p in cut) for cut in cuts("▁" + word)]
        assert score == pytest.approx(math.log(sum(products)))
        for cut, product in zip(cuts("▁" + word), products, strict=True):
            for piece in cut:
                expected[names.index(piece)] += 2 * product / sum(products)
    assert lattice.expected_counts(words, np.full(5, 2)) == pytest.approx(expected)


def test_document_scores_prefer_known_language(documents):
    texts = [" ".join(prose(i)) for i in range(30)]
    docs = documents(*texts, "zqx wvk jjq " * 40, None)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = {r["row"]["doc_id"]: r for r in subword_scores.score_documents(docs, F.col("doc_id") < 25, path).collect()}
    assert min(rows[i]["score"] / rows[i]["n_tokens"] for i in range(25, 30)) > rows[30]["score"] / rows[30]["n_tokens"]
    assert rows[31]["n_tokens"] == 1 and rows[0]["train_tokens"] == 25 * 121


def test_groups_sharpen_scores_and_are_read_in_learning_only(documents):
    # Two made-up languages: the same words, spelled backwards in the second.
    texts = [" ".join(w[:: 1 - 2 * (i % 2)] for w in prose(i)) for i in range(40)]
    tongues = ["one" if i % 2 == 0 else "two" for i in range(40)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def scores(lang: list, group: str | None) -> list[float]:
        docs = documents(*texts, lang=lang)
        scored = subword_scores.score_documents(docs, F.col("doc_id") < 30, path, group=group)
        return [r["score"] for r in scored.where("row.doc_id >= 30").orderBy("row.doc_id").collect()]

    known = scores(tongues, "lang")
    assert known == pytest.approx(scores(tongues[:30] + [None] * 10, "lang"))
    assert all(a > b for a, b in zip(known, scores(tongues, None), strict=True))


def test_repeated_strings_against_a_dictionary(monkeypatch):
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(40)]
    seen = {}
    for t, text in enumerate(texts):
        for at in range(len(text) - 7):
            seen.setdefault(text[at : at + 8], []).append((t, at))
    monkeypatch.setattr(interleave, "SHARD_TEXTS", 7)
    found = {}
    for t, at, group in zip(*(a.tolist() for a in interleave.repeated_strings(texts, 8)), strict=True):
        found.setdefault(group, []).append((t, at))
    assert sorted(map(sorted, found.values())) == sorted(places for places in seen.values() if len(places) > 1)


@pytest.mark.parametrize("crowded", [1 << 22, 300, 0])
def test_passages_against_all_strings(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED_BYTES", crowded)
    rng = random.Random(4)
    passage = " ".join(prose(77, 60))
    texts = [" ".join(prose(i, 30)) for i in range(12)]
    texts += [texts[0], texts[1][20:] + passage, passage[30:] + texts[2], "ab" * 120, "ü" * 90, texts[3][:150] + "X" + passage[7:], None, ""]
    rng.shuffle(texts)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            string = raw[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        expected[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    found = repeated_passages.drop_repeated_passages(documents(*texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected


def test_pipeline_stages_keep_no_buffers_of_whole_columns(spark, tmp_path):
    def direct_mb() -> float:
        jvm = spark.sparkContext._jvm
        kind = jvm.java.lang.Class.forName("java.lang.management.BufferPoolMXBean")
        pools = jvm.java.lang.management.ManagementFactory.getPlatformMXBeans(kind)
        return sum(pool.getMemoryUsed() for pool in pools if pool.getName() == "direct") / 1e6

    # Made-up texts of 32 MB that hardly compress, in one file.
    text = F.concat_ws(" ", *(F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(50)))
    docs = spark.range(0, 10_000, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"))
    docs.write.parquet(f"{tmp_path}/docs")
    before = direct_mb()
    kept = corpus_pipeline.exact_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert kept.agg(F.count("text")).first()[0] == 10_000
    assert direct_mb() - before < 8
