"""Word and shingle hashes for whole Arrow batches of texts.

A batch is hashed as one byte array, so the cost per word does not include a
Python call. Words are told apart by 64-bit hashes, and a shingle hash is a
weighted sum of its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_LONG_WORD = 64
_random = np.random.Generator(np.random.PCG64(20240611))
_BYTE_CODES = _random.integers(0, 1 << 64, size=(_LONG_WORD, 256), dtype=np.uint64)
_PLACE = _random.integers(0, 1 << 64, size=256, dtype=np.uint64) | np.uint64(1)
_SHORT = _random.integers(0, 1 << 64, size=256, dtype=np.uint64)
MULTIPLIERS = _random.integers(0, 1 << 64, size=1024, dtype=np.uint64) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[ord("0"):ord("9") + 1] = True
LETTERS_AND_DIGITS[ord("a"):ord("z") + 1] = True
LETTERS_AND_DIGITS[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` of text.

    Yields the first row, the text bytes and the rows' byte offsets. A text
    longer than ``max_bytes`` is a run of its own, never cut. Null is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a run of texts.

    ``hashes`` holds the words of all rows in order; those of row ``i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``. ``starts`` and ``ends`` are their byte
    positions in the run. With ``prefixes``, ``prefix(n)`` hashes the first n bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        low = _LOWER[data]
        inside = word_bytes[low]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]
        finishes[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.rows = len(offsets) - 1
        lengths = self.ends - self.starts
        self._first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(self._first, lengths)
        codes = _BYTE_CODES[place % _LONG_WORD, low[inside]]
        if len(place) and place.max() >= _LONG_WORD:
            codes = codes * (2 * (place // _LONG_WORD) + 1).astype(np.uint64)
        self._codes, self._lengths = codes, lengths
        self.hashes = mix(np.add.reduceat(codes, self._first)) if len(codes) else np.zeros(0, np.uint64)

    def prefix(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words longer than that, and which words those are."""
        long = np.flatnonzero(self._lengths > size)
        total = np.zeros(len(long), np.uint64)
        for i in range(size):
            total += self._codes[self._first[long] + i]
        return mix(total + _SHORT[size]), long

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside a row, and each one's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total += self.hashes[i:i + n] * _PLACE[i % len(_PLACE)]
        whole = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n] >= np.arange(n) + size
        at = np.flatnonzero(whole)
        return mix(total[at] + np.uint64(size)), at

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row's distinct shingles, sorted, and the bounds of the rows in them.

        A row with fewer words than ``size`` has its whole sequence as the only shingle.
        """
        hashes, at = self.shingles(size)
        bounds = np.searchsorted(at, self.bounds)
        counts = np.diff(self.bounds)
        short = np.flatnonzero((counts > 0) & (counts < size))
        for first, last in zip(bounds[:-1], bounds[1:]):
            hashes[first:last].sort()
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for i in range(size - 1):
                has = counts[short] > i
                total[has] += self.hashes[self.bounds[short[has]] + i] * _PLACE[i]
            hashes = np.insert(hashes, bounds[short], mix(total + counts[short].astype(np.uint64)))
            bounds = bounds + np.concatenate([[0], np.cumsum((counts > 0) & (counts < size))])
        fresh = np.ones(len(hashes), dtype=bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        fresh[bounds[:-1][bounds[:-1] < len(hashes)]] = True
        return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def hash_words(text: str, word_bytes: np.ndarray) -> Words:
    """The words of a single text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Words(data, np.array([0, len(data)]), word_bytes)


FLAG_BITS = 24


def flag_places(hashes: np.ndarray) -> np.ndarray:
    """The two places of each hash among ``2 << FLAG_BITS`` flags, by its top bits and by middle ones."""
    middle = (hashes >> np.uint64(16)) & np.uint64((1 << FLAG_BITS) - 1)
    return np.stack([hashes >> np.uint64(64 - FLAG_BITS), middle | np.uint64(1 << FLAG_BITS)]).astype(np.int64)


def pack_flags(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` as 64-bit words of flags: the words' numbers, and the words."""
    places = np.unique(places)
    words, at = np.unique(places >> 6, return_index=True)
    bits = np.uint64(1) << (places & 63).astype(np.uint64)
    return words, signed(np.bitwise_or.reduceat(bits, at) if len(at) else bits)


def flag_table(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """All flags from the words that have any; 4 MB."""
    table = np.zeros(1 << (FLAG_BITS - 5), np.int64)
    table[words] = bits
    return table


def flagged(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` have both their flags set, and so may be among those that ``table`` was made from."""
    top, middle = ((table[place >> 6] >> (place & 63)) & 1 for place in flag_places(hashes))
    return (top & middle).astype(bool)


def list_column(rows: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.Array:
    """A two-dimensional array as an Arrow list column."""
    width = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width),
                                    pa.array(np.ascontiguousarray(rows).reshape(-1), kind))


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed longs that Spark stores."""
    return np.ascontiguousarray(x).view(np.int64)
