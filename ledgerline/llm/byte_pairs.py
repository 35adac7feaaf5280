"""Byte-level BPE as a finite-state transducer.

Merging pairs by rank looks at a whole piece of text at once. Its result can be
read from left to right all the same: the tokens of a text's beginning, up to
any token border, are the tokens of that beginning alone, and a row of tokens
is the right one exactly when merging each two neighbours by themselves gives
these two again. So after every byte one token can end there, and the row that
ends with it is known.

The transducer reads bytes. Its state holds the rows that a token may still
continue: how far into which tokens the bytes since their ends lead, and the
tokens that the rows don't share yet. Tokens that all of them share are
emitted, which happens within a few bytes. States and transitions are made
when first met and looked up after that. Once there are many, the ends of rare
words are followed without being remembered.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import kept_row, map_batches, portions

#: How a text is split into the pieces that are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts with ``newer`` letters or numbers, which count as neither.
SPLIT_NEWER = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\P{L}newer]+| ?[^\P{N}newer]+| ?(?:[^\s\p{L}\p{N}]|[newer])+|\s+(?!\S)|\s+"""
#: The same with the characters of each kind written out, which ``re`` needs.
SPLIT_LISTED = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
#: Transitions that a worker remembers.
REMEMBERED_MOVES = 50_000
#: Pieces with their tokens, and pairs of tokens, that a worker remembers.
REMEMBERED = 500_000
#: Tokens decoded at a time.
DECODED_TOKENS = 65_536


class Transducer:
    """The tokens of byte strings under a vocabulary of ``{token: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[int, bool] = {}
        self.ends: dict[int, tuple[list, list, bool]] = {}
        # How tokens begin, as a tree: what a byte leads to from each node, as
        # the next branches, their number and the token that ends there.
        nodes = defaultdict(count(1).__next__, {b"": 0})
        for token in ranks:
            for n in range(1, len(token)):
                nodes[token[:n]]
        self.branches: list[dict[int, tuple]] = [{} for _ in nodes]
        for start, node in nodes.items():
            if start:
                self.branches[nodes[start[:-1]]][start[-1]] = self.branches[node], node, ranks.get(start, -1)
        for token, rank in ranks.items():
            if token not in nodes:
                self.branches[nodes[token[:-1]]][token[-1]] = None, 0, rank
        # A state lists, for each row that a token may continue, the node its
        # bytes lead to, the row's last token and the tokens not emitted yet.
        self.states: list[tuple] = [((0, -1, ()),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def edges(self, token: int) -> tuple[list, list, bool]:
        """What stands at both ends of a token while it is merged: first parts
        and last parts, each with the rank of the merge that ends it; and
        whether merging gives the token at all."""
        known = self.ends.get(token)
        if known is None:
            text, never = self.tokens[token], len(self.tokens)
            parts, time = [text[i : i + 1] for i in range(len(text))], -1
            firsts, lasts = [], []
            while len(parts) > 1:
                ranked = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
                rank = min(ranked)
                if rank == never:
                    break
                at, time = ranked.index(rank), max(time, rank)
                if at == 0:
                    firsts.append((parts[0], time))
                if at == len(parts) - 2:
                    lasts.append((parts[-1], time))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.ends[token] = [*firsts, (parts[0], never)], [*lasts, (parts[-1], never)], parts == [text]
        return known

    def neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are side by side; -1 is the start.
        They do unless parts at their border make a pair that is merged before
        either part is merged away from the border."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            firsts, _, known = self.edges(right)
            if left >= 0 and known:
                lasts = self.edges(left)[1]
                i = j = 0
                while i < len(lasts) and j < len(firsts):
                    (a, a_ends), (b, b_ends) = lasts[i], firsts[j]
                    rank = self.ranks.get(a + b)
                    if rank is not None and rank < a_ends and rank <= b_ends:
                        known = False
                        break
                    i, j = i + (a_ends <= b_ends), j + (b_ends <= a_ends)
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            self.pairs[pair] = known
        return known

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens emitted on the way."""
        rows, ended = [], None
        for node, last, waiting in self.states[state]:
            found = self.branches[node].get(byte)
            if found is None:
                continue
            _, following, token = found
            if token >= 0 and ended is None and self.neighbours(last, token):
                ended = (*waiting, token)
            if following:
                rows.append((following, last, waiting))
        if ended is None:
            raise ValueError("the vocabulary lacks a token for a single byte")
        shared = min([len(ended), *(len(row[2]) for row in rows)])
        for _, _, waiting in rows:
            while waiting[:shared] != ended[:shared]:
                shared -= 1
        if shared:
            rows = [(node, last, waiting[shared:]) for node, last, waiting in rows]
        following = (*rows, (0, ended[-1], ended[shared:]))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        return number, ended[:shared]

    def follow(self, state: int, text: bytes) -> list[int]:
        """The tokens not emitted yet in ``state`` and those of ``text`` after
        it, without making states. For each place in the text it notes the
        token that ends there and where that begins; rows of the state begin
        before the text and count down from -1."""
        root, pairs, size = self.branches[0], self.pairs, len(text)
        ends, begins = [-1] * (size + 1), [0] * (size + 1)
        rows = self.states[state]
        # The last row begins with the text; longer tokens come first.
        for begin in range(-len(rows), size):
            if begin < 0:
                node, last, _ = rows[begin]
                branches, at = self.branches[node], 0
            elif begin:
                branches, last, at = root, ends[begin], begin
            else:
                continue
            while at < size:
                found = branches.get(text[at])
                if found is None:
                    break
                at += 1
                branches, _, token = found
                if token >= 0 and ends[at] < 0:
                    fit = pairs.get(last << 32 | token)
                    if fit or (fit is None and self.neighbours(last, token)):
                        ends[at], begins[at] = token, begin
                if branches is None:
                    break
            if begin >= 0 and ends[begin + 1] < 0:
                raise ValueError("the vocabulary lacks a token for a single byte")
        tokens, at = [], size
        while at > 0:
            tokens.append(ends[at])
            at = begins[at]
        return [*rows[at or -1][2], *reversed(tokens)]

    def encode(self, text: bytes) -> list[int]:
        """The tokens of one piece of text."""
        if text in self.ranks:
            return [self.ranks[text]]
        found, state, moves = [], 0, self.moves
        for at, byte in enumerate(text):
            known = moves.get(state << 8 | byte)
            if known is None:
                if len(moves) >= REMEMBERED_MOVES:
                    return found + self.follow(state, text[at:])
                known = moves[state << 8 | byte] = self.move(state, byte)
            state, emitted = known
            if emitted:
                found += emitted
        return found + list(self.states[state][-1][2])


class Pieces(dict):
    """The tokens of pieces of text, as 32-bit integers, found when first asked
    for."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        tokens = np.array(self.transducer.encode(piece.encode()), "<i4").tobytes()
        if len(piece) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = tokens
        return tokens


@lru_cache(maxsize=2)
def pieces_of(ranks_file: bytes) -> Pieces:
    """The encoder of a rank file (``base64 token, rank`` per line)."""
    lines = map(bytes.split, ranks_file.splitlines())
    return Pieces(Transducer({base64.b64decode(token): int(rank) for token, rank in lines}))


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and numbers that ``regex`` knows from a later edition of Unicode
    than ``tiktoken``, whose splits count."""
    characters = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    either = r"[\p{L}\p{N}]"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    theirs = tiktoken.Encoding("bytes", pat_str=either, mergeable_ranks=single_bytes, special_tokens={})
    known = set(bytes(theirs.encode_ordinary(characters)).decode())
    return "".join(c for c in regex.findall(either, characters) if c not in known)


def listed_characters(kind: str, without: str, end: int = 0x10000) -> str:
    """The characters below ``end`` of a ``regex`` class, as ranges."""
    every = "".join(chr(code) for code in range(end) if not 0xD800 <= code < 0xE000)
    codes = np.array([ord(c) for c in regex.findall(kind, every) if c not in without])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs)


@lru_cache(maxsize=1)
def splitter(newer: str) -> Callable[[str], list[str]]:
    """A function that splits a text into pieces. ``re`` takes half the time of
    ``regex`` as long as no character needs more than 16 bits."""
    kinds = {name: listed_characters(kind, newer) for name, kind in (("L", r"\p{L}"), ("N", r"\p{N}"), ("s", r"\s"))}
    split = re.compile(SPLIT_LISTED.format(**kinds)).findall
    split_any = regex.compile(SPLIT_NEWER.replace("newer", newer) if newer else SPLIT).findall
    return lambda text: split(text) if len(text.encode("utf-16-le")) == 2 * len(text) else split_any(text)


class StreamedText:
    """Text decoded from tokens that arrive in any portions. A character whose
    bytes are spread over portions is given out with its last byte; bytes that
    make no character become U+FFFD."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """The text that ``ids`` complete."""
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids.tolist())), last)


def _rank_file(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """The tokens of every text under the vocabulary in ``ranks_path``.

    Returns ``row``, the caller's other columns as a struct, and ``ids``. NULL
    and empty texts have no tokens; repeated rows are encoded each by itself;
    an empty table gives an empty result.
    """
    ranks = _rank_file(docs.sparkSession, ranks_path)
    newer = newer_characters()

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known, split = pieces_of(ranks.value), splitter(newer)
        for part in portions(batch, 1):
            found = [
                b"".join(map(known.__getitem__, split(text))) if text else b""
                for text in part.column(1).to_pylist()
            ]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["row", "ids"])

    given = docs.select(kept_row(*(c for c in docs.columns if c != text)).alias("row"), F.col(f"`{text}`"))
    return map_batches(given, encode, f"row {given.schema['row'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The ``text`` of every ``ids`` in ``encoded (row, ids)``; no ids, or
    NULL, give an empty one."""
    ranks = _rank_file(encoded.sparkSession, ranks_path)

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = pieces_of(ranks.value).transducer.tokens
        texts = []
        for ids in batch.column(1):
            stream, ids = StreamedText(tokens), np.asarray(ids.values if ids.is_valid else [], "i4")
            portions = range(0, len(ids), DECODED_TOKENS)
            texts.append("".join(stream.feed(ids[at : at + DECODED_TOKENS]) for at in portions) + stream.feed(ids[:0], True))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    row = encoded.schema["row"].dataType.simpleString()
    return map_batches(encoded.select("row", "ids"), decode, f"row {row}, text string")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its token ids
    and of the text that came back. The vocabulary lies in the folder
    TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    encoded = encode_texts(docs, ranks).select(
        F.struct("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256")).alias("row"),
        "ids",
    )
    return decode_ids(encoded, ranks).select("row.*", F.sha2("text", 256).alias("decoded_sha256"))
