"""Vectorised scanning of text columns inside Arrow tasks.

Texts are read from the Arrow buffers as UTF-8 bytes, many documents at once,
so no Python string is built for a word. Hashes are 64-bit and depend only on
the hashed bytes: equal text gives equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of about this many bytes are scanned at once; a longer text is one piece.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_for(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(PIECE_BYTES.bit_length(), int(n).bit_length()))


def byte_class(word_bytes) -> np.ndarray:
    """Lookup table: is this byte part of a word?"""
    table = np.zeros(256, bool)
    table[list(word_bytes)] = True
    return table


#: Words are runs without ASCII white space.
NOT_SPACE = byte_class(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
LETTERS = byte_class(b for b in range(256) if b >= 0x80 or chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of about ``limit`` bytes.

    Yields ``(first_row, data, offsets)``: text ``i`` of the piece is
    ``data[offsets[i]:offsets[i + 1]]``. A null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    kind = pa.large_binary()
    column = column.cast(pa.large_string()).cast(kind) if pa.types.is_string(column.type) else column.cast(kind)
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z become a-z; all other bytes stay."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word.

    Words never cross texts. The third array has one more entry than there are
    texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts]]
    begins[cuts] = True
    stops[cuts[inside[cuts - 1]]] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_for(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes ``starts[i]:ends[i]``, the same wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_for(_BASE_INVERSE, len(sums))[starts])


def window_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring tokens, by its first token."""
    size = max(0, len(tokens) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + tokens[k:k + size]
    return mix(out)
