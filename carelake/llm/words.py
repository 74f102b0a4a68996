"""Hash the words of whole Arrow text columns with array operations.

The near-duplicate, decontamination and repeat-removal operators all compare runs of
words or bytes. Here a block of texts is one byte array: words are found by comparing
neighbouring bytes, and each word gets a 64-bit hash from one running sum, so the cost is
a few nanoseconds per byte and memory is bounded by the block (or by the longest text).
UTF-8 keeps bytes below 0x80 for ASCII, so byte classes treat other letters right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for a block's arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 18

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1 | 2  # odd, and 3 modulo 4, so its powers minus one keep their high bits
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | _U64(1)

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Letters, digits and every non-ASCII byte; the rest separates words.
ALPHANUMERIC = bytes(48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256))

#: Everything but blanks and the control characters tab to carriage return.
NON_BLANK = bytes(not (b == 32 or 9 <= b <= 13) for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class _Powers:
    """Powers of the base and of its inverse, extended to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = 1 << (n - 1).bit_length()
            for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) blocks; NULL reads as empty.

    A block ends before the text that would take it past ``max_bytes``; one longer text
    is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span of bytes."""
    up, _ = _powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = data.astype(np.uint64)
    values += _U64(1)
    values *= up[:len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _powers.get(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of a block, and each text's bounds among them."""
    raw = data.tobytes()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(raw.translate(word_bytes), bool)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = span_hashes(prefix_hashes(np.frombuffer(raw.translate(_LOWER), np.uint8)), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total += words[i:i + count] * _PLACE[i % 64]
    return mix(total)


def shingles(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word n-gram hashes of every text, and each text's bounds among them.

    A text with fewer words than ``length``, but not none, has its whole sequence as one.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    firsts = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(out_bounds[-1])
    full = run_hashes(words, length)
    hashes = np.zeros(len(firsts), np.uint64)
    long_text = np.repeat(sizes >= length, counts)
    hashes[long_text] = full[firsts[long_text]]
    for n in range(1, length):
        short = np.flatnonzero(sizes == n)
        if len(short):
            total = np.full(len(short), n, np.uint64)
            for i in range(n):
                total += words[bounds[short] + i] * _PLACE[i % 64]
            hashes[out_bounds[short]] = mix(total)
    return hashes, out_bounds


def distinct_per_text(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's tokens and drop its repeats; returns tokens and bounds again."""
    tokens = tokens.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        tokens[start:end].sort()
    new = np.ones(len(tokens) + 1, bool)
    np.not_equal(tokens[1:], tokens[:-1], out=new[1:-1])
    new[bounds] = True
    new = new[:-1]
    return tokens[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
