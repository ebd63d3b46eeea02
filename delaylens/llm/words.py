"""Words, word hashes and word windows of whole texts, computed over Arrow columns at once.

Texts are cut at ASCII white space (bytes 0x20 and 0x09-0x0D) and nowhere else. All arrays refer to one
*chunk*: consecutive texts of one Arrow column holding a few megabytes, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in chunks of about this many bytes, so that working arrays stay near 100 MB.
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES + 1:
            _powers[base] = have
    return have


@dataclass
class Words:
    """The words of one chunk of texts."""

    first_row: int  # position of the chunk's first text in the Arrow column
    data: np.ndarray  # bytes of all texts, one after the other
    text_at: np.ndarray  # where each text starts in ``data``, and the end of the last
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    word_at: np.ndarray  # index of each text's first word, and the number of words

    @property
    def n_texts(self) -> int:
        return len(self.text_at) - 1

    def span_hashes(self, start: np.ndarray, end: np.ndarray, lower: bool, size: int = CHUNK_BYTES) -> np.ndarray:
        """A 64-bit hash of the bytes from each ``start`` to its ``end``; equal bytes have equal hashes.

        Spans are in order and don't overlap. With ``lower``, A-Z count as a-z. A long text is hashed in pieces of up to
        ``size`` bytes, as the running sums take many times the memory of the text.
        """
        code, out, first = _BYTE_CODE[_LOWER] if lower else _BYTE_CODE, np.zeros(len(start), np.uint64), 0
        while first < len(start):
            at = start[first]
            to = int(np.searchsorted(end, at + size, "right"))
            if to <= first:  # one span that is longer than a piece
                total = 0
                for piece in range(at, end[first], size):
                    data = code[self.data[piece : min(piece + size, end[first])]]
                    total += int((data * _power(_BASE, len(data))[: len(data)]).sum()) * pow(_BASE, int(piece - at), 1 << 64)
                out[first] = mix(np.array([total % (1 << 64)], np.uint64))[0]
                first += 1
                continue
            data, here, there = self.data[at : end[to - 1]], start[first:to] - at, end[first:to] - at
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(code[data] * _power(_BASE, len(data))[: len(data)], out=total[1:])
            out[first:to] = mix((total[there] - total[here]) * _power(_BASE_INVERSE, len(data) + 1)[here])
            first = to
        return out

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, where A-Z count as a-z."""
        return self.span_hashes(self.start, self.end, lower=True)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and start offsets of a string or binary column; null texts have no bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into ``(first row, bytes, offsets)`` of about ``size`` bytes; texts stay whole."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        to = min(to, len(column))
        yield row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def split_words(column: pa.Array) -> Iterator[Words]:
    """The words of every text of an Arrow column, chunk by chunk."""
    for row, data, text_at in chunks(column):
        solid = ~_SPACE[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        edge = text_at[1:-1]
        edge = edge[(edge > 0) & (edge < len(data))]  # a text's first byte starts a word even after another text's letter
        begins[edge] = solid[edge]
        ends[edge - 1] = solid[edge - 1]
        start = np.flatnonzero(begins)
        yield Words(row, data, text_at, start, np.flatnonzero(ends) + 1, np.searchsorted(start, text_at))


def windows(hashes: np.ndarray, word_at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie in one text, and where each text's runs start.

    A text with fewer words has one run, the whole text; a text without words has none.
    """
    n = np.diff(word_at)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_BASE) + hashes[k : k + len(runs)]
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    at = np.concatenate(([0], np.cumsum(count)))
    out = np.zeros(at[-1], np.uint64)
    full = np.repeat(n >= width, count)
    out[full] = runs[(np.arange(at[-1]) + np.repeat(word_at[:-1] - at[:-1], count))[full]]
    short = np.flatnonzero((n > 0) & (n < width))
    for k in range(width - 1):
        more = short[n[short] > k]
        out[at[more]] = out[at[more]] * np.uint64(_BASE) + hashes[word_at[more] + k]
    return mix(out), at
