"""Words, lines and fingerprints of many texts at once.

The texts of an Arrow batch lie next to each other in one buffer of UTF-8
bytes.  The functions here find runs of bytes (words, lines) in that buffer and
give them 64-bit fingerprints with whole-array numpy operations.  Two different
runs share a fingerprint with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, so that the arrays of a
# block stay small.  A longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table: True for the bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NEW_LINE = byte_set((0x0A, 0x0A))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: their rows, their bytes, and where each text starts.

    The starts have one more entry, the end of the last text.  A NULL text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        until = int(np.searchsorted(starts, starts[row] + block_bytes, "right")) - 1
        until = min(rows, max(row + 1, until))
        yield (
            slice(row, until),
            data[starts[row] : starts[until]],
            starts[row : until + 1] - starts[row],
        )
        row = until


def portions(text: str, size: int, between: re.Pattern) -> Iterator[str]:
    """``text`` in portions of at least ``size`` characters, cut before matches of ``between``."""
    at = 0
    while len(text) - at > size:
        cut = between.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def runs(
    data: np.ndarray, starts: np.ndarray, outside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that are not ``outside``, never across texts.

    Returns their begins, their ends, and for each text the index of its first
    run (with one more entry, the number of runs).
    """
    inside = ~outside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = starts[:-1][starts[:-1] < len(data)]
    opens[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    closes[edges] = inside[edges]
    begins = np.flatnonzero(opens)
    return begins, np.flatnonzero(closes) + 1, np.searchsorted(begins, starts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


# Powers for texts of up to this size are kept; longer texts get their own.
_KEPT_POWERS = 1 << 20
_power_tables: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, ``size`` of them at least."""

    def powers(base: int, count: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, out=factors)

    bases = int(_BASE), pow(int(_BASE), -1, 1 << 64)
    if size > _KEPT_POWERS:
        return [powers(base, size) for base in bases]
    if not _power_tables:
        _power_tables.extend(powers(base, _KEPT_POWERS) for base in bases)
    return _power_tables


def give_back_memory() -> None:
    """Returns freed memory to the machine.

    Spark keeps Python workers for later tasks, and an allocator would keep what the largest
    of their batches needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)


Batches = Iterator[pa.RecordBatch]


def tidy(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``task`` over the batches of a partition, which gives its memory back at the end."""

    @wraps(task)
    def run(batches: Batches) -> Batches:
        try:
            yield from task(batches)
        finally:
            give_back_memory()

    return run


class Fingerprints:
    """Fingerprints of any stretches of one buffer of bytes, or of one array of 64-bit values."""

    def __init__(self, data: np.ndarray):
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else mixed(data)
        self._power, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * self._power[: len(data)], out=self._sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One value for each stretch ``begins[i]:ends[i]``."""
        return mixed((self._sums[ends] - self._sums[begins]) * self._inverse[begins])


def word_windows(
    values: np.ndarray, firsts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``width`` successive values of a text.

    Returns the index of each window's first value, and the window fingerprints.
    ``firsts`` is the index of each text's first value, with one more entry.
    """
    if len(values) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(values) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total *= _BASE
        total += values[k : k + count]
    ends = np.repeat(firsts[1:], np.diff(firsts))[:count]
    at = np.flatnonzero(np.arange(count) + width <= ends)
    return at, mixed(total[at])


def owners(firsts: np.ndarray) -> np.ndarray:
    """The text of each run, from the index of each text's first run."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return again, shared
