"""Words and word shingles of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than space and the ASCII control whitespace
(tab to carriage return), which on UTF-8 text equals the pattern
``[^\\x20\\x09-\\x0D]+``. All work is done on the column's own byte buffer, a
few megabytes at a time, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_rng = np.random.Generator(np.random.PCG64(7))
_MIXED = _rng.integers(1, 2**64, 256, np.uint64, endpoint=False)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_GRAM = _rng.integers(1, 2**64, 64, np.uint64, endpoint=False) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= SLICE_BYTES + 1:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset into them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``max_bytes`` of text; a longer single row stays whole."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size)
    start = 0
    while start < len(size):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, first word of each row, start byte, end byte of each word).

    The second array has one more entry than there are rows. ``lower`` folds A-Z.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    inside = _IS_WORD[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows, starts, ends
    table = _MIXED[_LOWER] if lower else _MIXED
    table = np.where(_IS_WORD, table, np.uint64(0))
    total = np.add.reduceat(table[data] * _power(_STEP, n), starts)
    return mix(total * _power(_BACK, n)[starts]), rows, starts, ends


def shingles(words: np.ndarray, rows: np.ndarray, k: int, short: bool = True
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of each row, and each row's first shingle.

    With ``short``, a row of 1 to k-1 words gives its whole sequence as one shingle.
    """
    count = np.diff(rows)
    n = len(words)
    full = np.zeros(max(n, 1), np.uint64)[:n]
    for j in range(min(k, n)):
        full[:n - j] += words[j:] * _GRAM[j % 64]
    keep = np.zeros(n, bool)
    row_of = np.repeat(np.arange(len(count)), count)
    left = rows[1:][row_of] - np.arange(n)
    keep = left >= k
    if short:
        for row in np.flatnonzero((count > 0) & (count < k)):
            a, b = rows[row], rows[row + 1]
            full[a] = (words[a:b] * _GRAM[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            keep[a] = True
    made = np.zeros(len(rows), np.int64)
    np.cumsum(np.bincount(row_of[keep], minlength=len(count)), out=made[1:])
    return mix(full[keep]), made
