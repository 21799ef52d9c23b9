"""Words and n-grams of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

Words are runs of characters other than ASCII white space, with A to Z
lower-cased.  UTF-8 never uses these bytes inside a longer character, so the
work runs on the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows) for runs of rows; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start byte of every word, and the offsets of the rows in them.

    `separators` tells for each byte value whether it ends words.
    """
    data = _LOWER[data]
    space = separators[data]
    first = ~space
    first[1:] &= space[:-1]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    first[bounds] = ~space[bounds]
    starts = np.flatnonzero(first)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), starts, rows
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE[data[starts[0] :]] * powers[place]
    values[space[starts[0] :]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), starts, rows


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its `width`-word shingles).

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64))
    for row, data, offsets in text_chunks(column):
        words, _, rows = word_hashes(data, offsets)
        grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            grams += words[k : k + len(grams)] * factors[k]
        grams = mixed(grams)
        for i in range(len(offsets) - 1):
            a, b = rows[i], rows[i + 1]
            if b - a >= width:
                yield row + i, np.unique(grams[a : b - width + 1])
            elif b > a:
                yield row + i, mixed((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield row + i, grams[:0]
