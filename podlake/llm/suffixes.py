"""Suffix arrays by induced sorting, vectorised over buckets."""

from __future__ import annotations

import numpy as np


def _types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; ``s`` ends with its one smallest value."""
    n = len(s)
    step = np.sign(s[1:] - s[:-1])
    last = np.where(step != 0, np.arange(n - 1), n)  # equal neighbours follow the next change
    change = np.minimum.accumulate(last[::-1])[::-1]
    return np.append(step[np.minimum(change, n - 2)] > 0, True)


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from ``seeds``, leftmost-smaller suffixes in order.

    Buckets hold the suffixes that start with one value. Going up, every suffix
    puts the larger one before it at the end of its bucket; going down, the
    smaller ones are put before those that are there. A bucket is read in waves,
    since runs of one value feed their own bucket.
    """
    values = int(s.max()) + 1

    def by_value(places: np.ndarray) -> list[tuple[int, np.ndarray]]:
        first = s[places]
        order = np.argsort(first, kind="stable")
        edges = np.flatnonzero(np.diff(first[order], prepend=-1))
        return [(int(first[order[a]]), places[order[a:b]]) for a, b in zip(edges, [*edges[1:], len(order)])]

    def spread(start: list[list[np.ndarray]], kind: bool, buckets: range) -> list[list[np.ndarray]]:
        """``start``: what each bucket reads after its own waves."""
        found: list[list[np.ndarray]] = [[] for _ in range(values)]
        for value in buckets:
            waves, read = found[value], 0
            sources = iter(start[value])
            while True:
                if read < len(waves):
                    wave, read = np.concatenate(waves[read:]), len(waves)
                else:
                    wave = next(sources, None)
                    if wave is None:
                        break
                before = wave[wave > 0] - 1
                before = before[smaller[before] == kind]
                for other, places in by_value(before) if len(before) else ():
                    found[other].append(places)
        return found

    seeded: list[list[np.ndarray]] = [[] for _ in range(values)]
    for value, places in by_value(seeds):
        seeded[value] = [places]
    larger = spread(seeded, False, range(values))
    flipped = [[wave[::-1] for wave in reversed(waves)] for waves in larger]
    lesser = spread(flipped, True, range(values - 1, -1, -1))
    parts = [np.array([len(s) - 1])]  # the end precedes nothing that could put it in
    for up, down in zip(larger, lesser):
        parts += up
        parts += [wave[::-1] for wave in reversed(down)]
    return np.concatenate(parts)


def _ranked(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a short string of names, right for ``depth`` names at least."""
    rank, size = names, 1
    order = np.argsort(rank, kind="stable")
    while size < depth and int(rank.max(initial=0)) < len(rank) - 1:
        pair = rank * (len(rank) + 1)
        pair[:-size] += rank[size:] + 1
        order = np.argsort(pair, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        size *= 2
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte string in order, right for their first ``depth`` bytes at least.

    Leftmost-smaller suffixes split the text into short substrings. These are
    sorted by one round of inducing and named; the string of their names is
    sorted by itself; and its order induces that of all suffixes.
    """
    s = np.append(text.astype(np.int16) + 1, np.int16(0))
    if len(s) < 3:
        return np.arange(len(text))
    smaller = _types(s)
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_mark = np.zeros(len(s), bool)
    is_mark[marks] = True
    order = _induce(s, smaller, marks)
    order = order[is_mark[order]]
    # neighbours get one name if their substrings, the next mark included, are equal
    length = np.append(np.diff(marks) + 1, 1)
    place = np.zeros(len(s), np.int64)
    place[marks] = np.arange(len(marks))
    size = length[place[order]]
    same = size[1:] == size[:-1]
    left = np.flatnonzero(same)
    at = 0
    while len(left):
        equal = s[order[left] + at] == s[order[left + 1] + at]
        same[left[~equal]] = False
        at += 1
        left = left[equal]
        left = left[size[left] > at]
    names = np.zeros(len(marks), np.int64)
    names[place[order]] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(s, smaller, marks[_ranked(names, depth)])[1:]


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that also begins at another of them.

    Neighbours in the suffix array share the longest prefixes, so it is enough
    to know whether theirs reach ``length``; they are compared eight bytes at a time.
    """
    judged = np.zeros(len(text) + 1, bool)
    judged[starts] = True
    order = suffix_array(text, length)
    order = order[judged[order]]
    padded = np.append(text, np.zeros(8, np.uint8))
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))
    same = np.zeros(max(len(order) - 1, 0), bool)
    left = np.arange(len(same))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[chunks[order[left] + at] == chunks[order[left + 1] + at]]
    same[left] = True
    found = np.zeros(len(text) + 1, bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return found[starts]
