"""Vectorised views of text columns: bytes, words and 64-bit word hashes in numpy.

Arrow hands a text column to Python as one byte buffer with offsets.  The
functions here work on that buffer directly, so no Python string is made per
document.  A batch is walked in slices of half a megabyte, which bounds the
temporary arrays whatever the batch size; a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# White space of the word rule: blank and the bytes 9 to 13.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 9, 10, 11, 12, 13]] = True

# Bytes that belong to a letter run: ASCII letters, digits and every byte of a non-ASCII character.
WORDLIKE = np.zeros(256, bool)
WORDLIKE[list(range(0x30, 0x3A)) + list(range(0x41, 0x5B)) + list(range(0x61, 0x7B)) + list(range(0x80, 0x100))] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets (one more than texts); null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most`` bytes together, or one longer text alone."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def in_parts(use: Callable[..., pa.Array], *columns: pa.Array, rows: int = 500) -> pa.Array:
    """``use(*columns)`` over some hundred rows at a time, so that only results stay in memory for a whole batch."""
    starts = range(0, max(len(columns[0]), 1), rows)
    return pa.concat_arrays([use(*[c.slice(at, rows) for c in columns]) for at in starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Finalising mixer: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors))
        _powers, _inverses = tables
    return _powers, _inverses


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span."""
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes have equal hashes wherever they stand."""
    _, inverses = _power_tables(len(sums) - 1)
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass(frozen=True)
class Words:
    """Words of a run of texts: byte spans, and where each text's words begin in these arrays."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # per text, and one past the last: index of its first word

    @property
    def text(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = ~WHITE) -> Words:
    """Maximal runs of the bytes marked in ``inside``; a run never crosses two texts."""
    member = inside[data]
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(nothing, nothing, np.zeros(len(offsets), np.int64))
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = member[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    starts = np.flatnonzero(member & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = member[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(member & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's items; a text without items has 0."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
