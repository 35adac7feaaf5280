"""Repeated strings by merging Burrows-Wheeler transforms.

Texts are dealt to shards. The characters that precede a shard's sorted
suffixes are its transform. Shards are merged without comparing suffixes again:
an interleave says, for each place in the merged order, which shard's suffix
stands there. Each round reads the transforms in the order of the interleave and
sorts it, stably, by the characters read, two at a time, which puts it right for
two more characters of the suffixes. Places that no round tells apart share that
long a prefix; a place that differs from all others is left out from then on.
"""

from __future__ import annotations

import numpy as np

#: Texts in a shard.
SHARD_TEXTS = 2048


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal numbers for equal keys, rising with them, and how many there are."""
    order = np.argsort(keys)
    ordered, ranks = keys[order], np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks, int(ranks[order[-1]]) + 1


def _sorted_places(symbols: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The places of a shard in the order of the circular texts that start
    there, by doubling the length compared."""
    keys, ahead, compared = np.zeros(len(symbols), np.int64), np.arange(len(symbols)), 7
    for _ in range(compared):
        keys, ahead = (keys << 8) | symbols[ahead], following[ahead]
    ranks, distinct = _ranks(keys)
    while distinct < len(symbols) and compared < 2 * len(symbols):
        before = distinct
        ranks, distinct = _ranks(ranks * distinct + ranks[ahead])
        ahead, compared = ahead[ahead], compared * 2
        if distinct == before:
            break
    return np.argsort(ranks, kind="stable")


def repeated_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes that occur more than once start.

    ``texts`` are UTF-8, which never has the byte 255. Returns the text, the offset and a class number of each such place; places
    of a class hold the same string."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    starts = ends - np.array([len(text) + 1 for text in texts])
    symbols = np.zeros(int(ends[-1]), np.uint8)
    for text, start in zip(texts, starts, strict=True):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8) + 1
    following, previous = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    following[ends - 1], previous[starts] = starts, ends - 1

    places = []
    for at in range(0, len(texts), SHARD_TEXTS):
        low, high = int(starts[at]), int(ends[min(at + SHARD_TEXTS, len(texts)) - 1])
        places.append(_sorted_places(symbols[low:high], following[low:high] - low) + low)
    place = np.concatenate(places)
    back = np.empty_like(place)
    back[place] = np.arange(len(place))
    back = back[previous[place]]
    transform = symbols[previous[place]]
    pairs, twice = transform[back].astype(np.uint16) << 8 | transform, back[back]

    # Only places with a whole string before them can end up at the start of one.
    interleave = np.flatnonzero(place - starts[np.searchsorted(ends, place, side="right")] >= length)
    classes = np.zeros(len(interleave), np.int64)
    for read, step in [(transform, back)] * (length % 2) + [(pairs, twice)] * (length // 2):
        symbol = read[interleave]
        order = np.argsort(symbol, kind="stable")
        ordered, before = symbol[order], classes[order]
        edge = np.ones(len(order) + 1, bool)
        edge[1:-1] = (ordered[1:] != ordered[:-1]) | (before[1:] != before[:-1])
        # A place alone in its class stays alone, so the later rounds go without it.
        often = np.flatnonzero(~(edge[:-1] & edge[1:]))
        classes = np.cumsum(edge[:-1])[often]
        interleave = step[interleave[order[often]]]
    merged = place[interleave]
    text = np.searchsorted(ends, merged, side="right")
    return text, merged - starts[text], classes
