"""Suffix arrays by induced sorting, in numpy.

Suffixes are larger (L) or smaller (S) than the one behind them. The leftmost S
suffix of each run is sorted first; a scan of the buckets by first symbol then
puts every L suffix in place, and a scan back every S suffix. Each bucket is one
array operation, so a scan takes time in proportion to the text.

The leftmost-smaller suffixes themselves are sorted through names of their
substrings. Names grow by doubling instead of a further induced sort, as no more
than ``depth`` symbols ever matter here.
"""

from __future__ import annotations

import numpy as np


def _deal(positions: np.ndarray, symbols: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends each position to the bucket of its symbol, keeping their order."""
    if len(positions):
        order = np.argsort(symbols, kind="stable")
        positions, symbols = positions[order], symbols[order]
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        for symbol, part in zip(symbols[starts].tolist(), np.split(positions, starts[1:]), strict=True):
            buckets[symbol].append(part)


def _scan(text: np.ndarray, is_s: np.ndarray, want_s: bool, seeds: list[list[np.ndarray]], size: int) -> list[np.ndarray]:
    """Induces all suffixes of one type from sorted ``seeds`` of the other; returns them by bucket in scanning order."""
    buckets: list[list[np.ndarray]] = [[] for _ in range(size)]
    done = []
    for symbol in reversed(range(size)) if want_s else range(size):
        line = buckets[symbol]
        at = 0
        while at < len(line):  # suffixes in a run of one symbol induce each other
            before = line[at] - 1
            before = before[before >= 0]
            same = before[(text[before] == symbol) & (is_s[before] == want_s)]
            if len(same):
                line.append(same)
            at += 1
        scanned = np.concatenate([*line, *seeds[symbol]]) if line or seeds[symbol] else np.empty(0, dtype=np.int64)
        before = scanned - 1
        before = before[before >= 0]
        symbols = text[before]
        on = (symbols < symbol) if want_s else (symbols > symbol)
        on &= is_s[before] == want_s
        _deal(before[on], symbols[on], buckets)
        done.append(np.concatenate(line) if line else np.empty(0, dtype=np.int64))
    return done[::-1] if want_s else done


def _sorted_starts(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller suffixes in order of their first ``depth`` symbols."""
    ends = np.r_[starts[1:] + 1, len(text)]
    longest = int(min((ends - starts).max(), depth))
    # names of the substrings up to the next start: sorted by four symbols at a time, from the last to the first
    name = np.zeros(len(starts), dtype=np.int64)
    # where one substring ends and the other goes on with larger suffixes, the one that ended comes later
    after = np.full(len(starts), 1023)
    after[-1] = 0
    for at in range((longest - 1) // 4 * 4, -1, -4):
        key = np.zeros(len(starts), dtype=np.int64)
        for k in range(at, at + 4):
            inside = starts + k < ends
            key = key * 1024 + np.where(inside, text[np.minimum(starts + k, len(text) - 1)].astype(np.int64) + 1, after)
        key = np.unique(key, return_inverse=True)[1]
        name = np.unique(key * (len(starts) + 1) + name, return_inverse=True)[1]
    step = 1
    while step < depth and name.max() < len(starts) - 1:
        behind = np.r_[name[step:] + 1, np.zeros(min(step, len(starts)), dtype=np.int64)][: len(starts)]
        name = np.unique(name * (len(starts) + 2) + behind, return_inverse=True)[1]
        step *= 2
    return starts[np.argsort(name, kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, sorted by their first ``depth`` symbols at least.

    ``text`` holds small whole numbers and ends in a 0.
    """
    size, n = int(text.max()) + 1, len(text)
    # the type of a run is that of its last symbol against the next
    differs = np.r_[text[:-1] != text[1:], True]
    rising = np.r_[text[:-1] < text[1:], True]
    ends = np.flatnonzero(differs)
    is_s = np.repeat(rising[ends], np.diff(np.r_[-1, ends]))
    starts = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if not len(starts):
        return np.argsort(text, kind="stable")
    ordered = _sorted_starts(text, starts, depth)
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    _deal(ordered, text[ordered], seeds)
    larger = _scan(text, is_s, False, seeds, size)
    smaller = _scan(text, is_s, True, [[part[::-1]] for part in larger], size)
    # the last 0 has nothing behind it that could have placed it
    found = np.concatenate([x for low, high in zip(larger, smaller, strict=True) for x in (low, high[::-1])])
    return found if len(found) == n else np.r_[n - 1, found]


def equal_to_previous(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in the array.

    Common prefixes are found eight bytes at a time; pairs that differ drop out.
    """
    words = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    left = np.arange(1, len(suffixes))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[words[suffixes[left] + at] == words[suffixes[left - 1] + at]]
    same = np.zeros(len(suffixes), dtype=bool)
    same[left] = True
    return same
