"""Words of many texts at once, as numpy arrays over Arrow's own text buffer.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
so words never cut a UTF-8 character. Each word gets a 64-bit fingerprint that
depends on its bytes alone and is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000  # texts are worked on in slices of about this size, which bounds memory
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _odd_constants(seed: int, n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_CODES = _odd_constants(1, 256)
BYTE_CODES[WHITE] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def digest_groups(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each group of consecutive values; groups begin at starts, the first at 0."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    return mix(np.add.reduceat(values * powers(int(place.max()) + 1)[place], starts))


class Words:
    """Words of a slice of texts: text[i] is word i's text, begin[i]:end[i] its bytes, code[i] its fingerprint."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        white = WHITE[data]
        before = np.empty(len(data), bool)
        before[1:] = white[:-1]
        after = np.empty(len(data), bool)
        after[:-1] = white[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        before[filled] = True
        after[offsets[1:][np.diff(offsets) > 0] - 1] = True
        self.begin = np.flatnonzero(before & ~white)
        self.end = np.flatnonzero(after & ~white) + 1
        self.text = np.searchsorted(offsets, self.begin, "right") - 1
        if len(self.begin):
            values = BYTE_CODES[data[self.begin[0]:]]
            self.code = digest_groups(values, self.begin - self.begin[0])
        else:
            self.code = np.zeros(0, np.uint64)
        self.counts = np.bincount(self.text, minlength=len(offsets) - 1)
        self.firsts = np.concatenate([[0], np.cumsum(self.counts)])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column and where each text begins; null is the empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first text, end, words) for consecutive texts of about size bytes; a longer text is a slice of its own."""
    data, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end, Words(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def shingles(code: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every width consecutive codes; result i covers codes i to i + width - 1."""
    if len(code) < width:
        return np.zeros(0, np.uint64)
    out, done, power, bits = None, 0, code, width
    span = 1
    while bits:
        if bits & 1:
            part = power[done:]
            out = part if out is None else mix(out[:len(part)] * BASE + part[:len(out)])
            done += span
        bits >>= 1
        if bits:
            power = mix(power[:-span] * BASE + power[span:])
            span *= 2
    return out[:len(code) - width + 1]
