"""Hashing the words of whole Arrow text columns at once.

A column's bytes are hashed in blocks with numpy: a running polynomial sum
over the bytes gives the hash of any byte range, so every word, or the first
few bytes of every word, costs a few array operations and no Python loop.
Blocks are cut between words, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)

#: Bytes that separate words: ASCII white space.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate terms: every ASCII byte but letters and digits.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)])
_CODES = np.random.default_rng(0x5EED).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def sized(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_P, n), _powers(_P_INVERSE, n)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a text column, in order.

    hashes: one 64-bit hash per word, A-Z read as a-z. prefixes: for each
    asked length the hash of the word's first bytes (whole if shorter).
    lengths and starts: bytes per word and its first byte in the column. bounds: row i's words are bounds[i]:bounds[i+1].
    """

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    prefixes: list[np.ndarray]

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def _block_end(data: np.ndarray, separator: np.ndarray, at: int) -> int:
    """Where a block from `at` may end: after a separator, or the end of data."""
    if at + _BLOCK >= len(data):
        return len(data)
    back = np.flatnonzero(separator[data[at:at + _BLOCK]])
    if len(back):
        return at + int(back[-1]) + 1
    for start in range(at + _BLOCK, len(data), _BLOCK):
        ahead = np.flatnonzero(separator[data[start:start + _BLOCK]])
        if len(ahead):
            return start + int(ahead[0]) + 1
    return len(data)


def scan_words(column: pa.Array, separator: np.ndarray = WHITESPACE, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of a text column; words end at separator bytes and at row ends."""
    data, offsets = text_bytes(column)
    hashes, lengths, starts = [], [], []
    short: list[list[np.ndarray]] = [[] for _ in prefixes]
    at = 0
    while at < len(data):
        end = _block_end(data, separator, at)
        block = data[at:end]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = ~separator[block]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        cuts = np.unique(offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")]) - at
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # row ends inside a run of word bytes
        opens[cuts] = True
        first = np.flatnonzero(opens)
        last = np.flatnonzero(closes)
        if len(cuts):
            last = np.sort(np.concatenate([last, cuts]))
        up, down = _POWERS.sized(len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_CODES[block] * up[:len(block)], out=total[1:])
        scale = down[first]
        hashes.append(mix((total[last] - total[first]) * scale))
        for k, n in enumerate(prefixes):
            short[k].append(mix((total[np.minimum(first + n, last)] - total[first]) * scale + np.uint64(n)))
        lengths.append(last - first)
        starts.append(first + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begins = join(starts, np.int64)
    return Words(join(hashes, np.uint64), join(lengths, np.int64), np.searchsorted(begins, offsets, "left"), begins,
                 [join(p, np.uint64) for p in short])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; the whole sequence if it is shorter."""
    n = min(size, len(words))
    if n == 0:
        return np.zeros(0, np.int64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_P) + words[i:len(words) - n + 1 + i])
    return out.view(np.int64)


def in_parts(batch: pa.RecordBatch, rows: int = 500):
    """Slices of a batch, so that arrays over all its words stay small."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
    # Workers go on to other tasks, and would keep what they once took.
    pa.default_memory_pool().release_unused()


def shingle_sets(column: pa.Array, size: int):
    """For each row, the sorted distinct hashes of its word shingles."""
    words = scan_words(column)
    at = words.bounds
    long_runs = shingles(words.hashes, size) if len(words.hashes) >= size else None
    for i in range(len(at) - 1):
        if at[i + 1] - at[i] >= size:
            yield np.unique(long_runs[at[i]:at[i + 1] - size + 1])
        else:
            yield shingles(words.hashes[at[i]:at[i + 1]], size)
