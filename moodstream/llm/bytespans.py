"""Vectorised work on the UTF-8 bytes of a block of texts: words, hashes, n-grams.

A block is a run of rows whose texts lie end to end in one byte array.  All functions here
are numpy over whole blocks, so their cost does not depend on how long each text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 4096
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Bytes that are part of a word: all but ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that are part of a word: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: One random 64-bit value for each byte; capital ASCII letters share those of small ones.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. size - 1 modulo 2 ** 64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int = BLOCK_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, n + 1 offsets) of runs of rows of about limit bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), low + rows, len(texts))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def prefix_sums(data: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """Running polynomial sums from which span_hash reads the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they lie."""
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of member bytes within a text."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = member[data]
    first = inside[1:] & ~inside[:-1]
    last = np.append(~inside[2:], True) & inside[1:]
    starts, ends = offsets[:-1], offsets[1:]
    filled = ends > starts
    first[starts[filled]] = inside[1:][starts[filled]]
    last[ends[filled] - 1] = inside[1:][ends[filled] - 1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(offsets, begin, "right") - 1


def word_ngrams(words: np.ndarray, owner: np.ndarray, n: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and text numbers of all runs of n words.

    With short, a text of fewer words (but not none) gives its whole word sequence as one.
    """
    count = len(words) - n + 1
    grams, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if count > 0:
        whole = owner[:count] == owner[n - 1 :]
        at = np.flatnonzero(whole)
        total = np.zeros(len(at), np.uint64)
        for j in range(n):
            total = total * np.uint64(0xD1342543DE82EF95) + words[at + j]
        grams, of = mix(total), owner[at]
    if short and len(words):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        length = np.diff(np.append(first, len(words)))
        few = length < n
        first, length = first[few], length[few]
        total = length.astype(np.uint64)
        for j in range(n - 1):
            there = length > j
            total[there] = total[there] * np.uint64(0xD1342543DE82EF95) + words[first[there] + j]
        grams, of = np.append(grams, mix(total)), np.append(of, owner[first])
    return grams, of


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of one length in one value, for few large rows instead of many small ones."""
    return b"".join(a.tobytes() for a in arrays)


def unpacked(value: bytes, *types: type) -> list[np.ndarray]:
    """The arrays of packed, given their types."""
    count, at, out = len(value) // sum(np.dtype(t).itemsize for t in types), 0, []
    for t in types:
        out.append(np.frombuffer(value, t, count, at))
        at += count * np.dtype(t).itemsize
    return out


def joined(values: list[bytes], *types: type) -> list[np.ndarray]:
    """The arrays of several packed values, end to end."""
    parts = [unpacked(v, *types) for v in values]
    return [np.concatenate([p[i] for p in parts] or [np.zeros(0, t)]) for i, t in enumerate(types)]
