"""Sums over all ways to cut words into the pieces of a vocabulary."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ledgerline.llm.texts import FACTOR

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


class Lattice:
    """Pieces with the natural logarithm of their probabilities.

    ``names`` includes a piece ``<0xNN>`` for every byte, which spell the
    characters that are no piece themselves."""

    def __init__(self, names: list[str], log_probabilities: np.ndarray) -> None:
        self.names, self.log_probabilities = names, log_probabilities
        inner = [i for i, name in enumerate(names) if name and WORD_START not in name[1:] and not name.startswith("<0x")]
        found: dict[int, int] = {}  # By the hash of a piece or the beginning of one: its number, -1 for a mere beginning.
        for i in inner:
            key = 0
            for code in names[i]:
                key = (key * int(FACTOR) + ord(code) + 1) % 2**64
                found.setdefault(key, -1)
            found[key] = i
        self.index, self.inner = pd.Index(np.array(list(found), np.uint64)), np.array([*found.values(), -1], np.int32)
        numbers = {name: i for i, name in enumerate(names)}
        self.bytes = [numbers[f"<0x{byte:02X}>"] for byte in range(256)]

    def _edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Lengths and starts of the marked words in their joined characters,
        and per piece length and character the piece that starts there (-1:
        none, or it passes the word's end) with its weight."""
        marked = [WORD_START + word for word in words]
        codes = _codes("".join(marked))
        lengths = np.array([len(word) for word in marked])
        starts = np.cumsum(lengths) - lengths
        room = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
        rows, alive, keys = [], np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        while len(alive):
            keys = keys * FACTOR + codes[alive + len(rows)] + np.uint64(1)
            at = self.index.get_indexer(keys)
            rows.append(np.full(len(codes), -1, np.int32))
            rows[-1][alive] = self.inner[at]
            # Only the beginnings of longer pieces go on, and only inside the word.
            longer = (at >= 0) & (room[alive] > len(rows))
            alive, keys = alive[longer], keys[longer]
        pieces = np.stack(rows)
        weights = np.where(pieces >= 0, self.log_probabilities[pieces], -np.inf)
        for at in np.flatnonzero(pieces[0] < 0):
            spelled = chr(int(codes[at])).encode("utf-8", "replace")
            weights[0, at] = self.log_probabilities[[self.bytes[b] for b in spelled]].sum()
        return lengths, starts, pieces, weights

    @staticmethod
    def _sweep(lengths: np.ndarray, first: np.ndarray, step: int, weight) -> np.ndarray:
        """Log-sums from one end of every word to each of its places. ``first``
        is the place to start from, ``step`` the direction, ``weight(k, word,
        place)`` that of the pieces of sizes 1 to k that end at ``place``."""
        sums = np.full(int(lengths.sum()) + len(lengths), -np.inf)
        order = np.argsort(-lengths, kind="stable")
        sums[first] = 0.0
        waiting = -lengths[order]
        for t in range(1, int(lengths.max()) + 1):
            active = order[: np.searchsorted(waiting, -t, side="right")]
            place = first[active] + step * t
            sizes, weights = weight(t, active)
            terms = sums[place[None, :] - step * sizes[:, None]] + weights
            top = terms.max(0)
            sums[place] = top + np.log(np.exp(terms - top).sum(0))
        return sums

    def forward(self, words: list[str]) -> np.ndarray:
        """The logarithm of the probability of each word: the sum, over all
        its cuts into pieces, of the product of their probabilities."""
        if not words:
            return np.zeros(0)
        lengths, starts, _, weights = self._edges(words)
        sums, nodes = self._forward(lengths, starts, weights)
        return sums[nodes + lengths]

    def _forward(self, lengths, starts, weights) -> tuple[np.ndarray, np.ndarray]:
        nodes = starts + np.arange(len(lengths))

        def ending(t: int, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes = np.arange(1, min(t, len(weights)) + 1)
            return sizes, weights[sizes[:, None] - 1, starts[active][None, :] + t - sizes[:, None]]

        return self._sweep(lengths, nodes, 1, ending), nodes

    def expected_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each of which occurs
        ``times`` times, when cuts are as likely as their pieces make them."""
        counts = np.zeros(len(self.names))
        if not words:
            return counts
        lengths, starts, pieces, weights = self._edges(words)
        sums, nodes = self._forward(lengths, starts, weights)

        def starting(t: int, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes = np.arange(1, min(t, len(weights)) + 1)
            return sizes, weights[sizes[:, None] - 1, (starts[active] + lengths[active] - t)[None, :]]

        rest = self._sweep(lengths, nodes + lengths, -1, starting)
        whole = np.repeat(sums[nodes + lengths], lengths)
        before = np.arange(len(whole)) + np.repeat(np.arange(len(lengths)), lengths)
        for size in range(1, len(pieces) + 1):
            at = np.flatnonzero(pieces[size - 1] >= 0)
            share = np.exp(sums[before[at]] + weights[size - 1, at] + rest[before[at] + size] - whole[at])
            counts += np.bincount(pieces[size - 1, at], share * np.repeat(times, lengths)[at], len(counts))
        unknown = np.flatnonzero(pieces[0] < 0)
        if len(unknown):
            codes = _codes("".join(WORD_START + word for word in words))
            share = np.exp(sums[before[unknown]] + weights[0, unknown] + rest[before[unknown] + 1] - whole[unknown])
            for at, n in zip(unknown, share * np.repeat(times, lengths)[unknown], strict=True):
                for byte in chr(int(codes[at])).encode("utf-8", "replace"):
                    counts[self.bytes[byte]] += n
        return counts
