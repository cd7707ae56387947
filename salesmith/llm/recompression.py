"""Recompression of word sequences: equal passages get equal inner symbols.

A round first replaces every run of one symbol by a symbol for that run, then
every pair (left, right) by a symbol for that pair. Whether a symbol is a left
or a right one is drawn from its name, so pairs never overlap. A name is a
fingerprint of what it stands for, hence the same in every task and document.

A symbol also remembers the words that its borders depend on. Where those
words repeat, the symbol repeats, whatever stands around them.
"""

from __future__ import annotations

import numpy as np

from salesmith.llm.words import BASE, digest_groups, mix

RUN = np.uint64(0xA0761D6478BD642F)
PAIR = np.uint64(0xE7037ED1A0B428DB)


class Symbols:
    """Names of consecutive symbols, and the words low:high that fix each of them."""

    def __init__(self, name: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.name, self.low, self.high = name, low, high


def base_symbols(code: np.ndarray) -> Symbols:
    """One symbol for each word."""
    at = np.arange(len(code))
    return Symbols(code, at, at + 1)


def _name_runs(s: Symbols) -> Symbols:
    first = np.flatnonzero(np.concatenate([[True], s.name[1:] != s.name[:-1]]))
    last = np.append(first[1:], len(s.name)) - 1
    length = (last - first + 1).astype(np.uint64)
    name = np.where(length > 1, mix(s.name[first] * RUN + length), s.name[first])
    return Symbols(name, s.low[np.maximum(first - 1, 0)], s.high[np.minimum(last + 1, len(s.name) - 1)])


def _name_pairs(s: Symbols, number: int) -> Symbols:
    left = mix(s.name + np.uint64(number)) & np.uint64(1) == 0
    joined = left[:-1] & ~left[1:]
    begins = np.concatenate([[True], ~joined])
    first = np.flatnonzero(begins)
    double = np.append(joined, False)[first]
    after = np.minimum(first + 1, len(s.name) - 1)
    name = np.where(double, mix(s.name[first] * PAIR + s.name[after]), s.name[first])
    # a single left symbol was not joined because of the next one, a single right one because of the previous one
    low = np.where(double | left[first], s.low[first], s.low[np.maximum(first - 1, 0)])
    high = np.where(double | left[first], s.high[after], s.high[first])
    return Symbols(name, low, high)


def recompress(code: np.ndarray, rounds: int) -> Symbols:
    """Symbols after some rounds of naming runs and pairs."""
    s = base_symbols(code)
    for number in range(rounds if len(code) else 0):
        s = _name_pairs(_name_runs(s), number)
    return s


def _lowest(order: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Index of the smallest order value in each range first:end (not empty); the leftmost one of equals."""
    best = np.arange(len(order))
    span, out = 1, np.zeros(len(first), np.int64)
    length = end - first
    while True:
        here = (length >= span) & (length < 2 * span)
        if here.any():
            a, b = best[first[here]], best[end[here] - span]
            out[here] = np.where(order[b] < order[a], b, a)
        if not (length >= 2 * span).any():
            return out
        best = np.where(order[best[span:]] < order[best[:-span]], best[span:], best[:-span])
        span *= 2


def anchored_stretches(code: np.ndarray, windows: np.ndarray, at: np.ndarray, width: int, rounds: int = 2):
    """Group windows of width words by the high-level symbol that stands for them.

    windows holds the fingerprints of the windows that begin at the words at.
    Each window picks, among the symbols fixed by its own words, the one with
    the smallest scrambled name; equal windows pick equal symbols. A window
    without such a symbol (inside a long run) stands for itself. Neighbouring
    windows with the same symbol form one stretch. Returns for each stretch its
    symbol's name, a fingerprint of its windows, and its first and end index in at.
    """
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    s = recompress(code, rounds)
    first = np.searchsorted(s.low, at, "left")
    end = np.searchsorted(s.high, at + width, "right")
    found = end > first
    symbol = -1 - at  # a window of its own
    symbol[found] = _lowest(mix(s.name ^ RUN), first[found], end[found])
    begins = np.flatnonzero(np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (np.diff(at) != 1)]))
    ends = np.append(begins[1:], len(at))
    chosen = symbol[begins]
    own = chosen < 0
    chosen = np.maximum(chosen, 0)
    # the words around the symbol that fixed it make its name more telling
    near = mix(code[s.low[chosen]] * BASE + code[s.high[chosen] - 1])
    near = mix(near * BASE + code[np.minimum(s.low[chosen] + 2, len(code) - 1)])
    name = np.where(own, windows[begins], mix(s.name[chosen] * BASE + near))
    return name, digest_groups(windows, begins), begins, ends
