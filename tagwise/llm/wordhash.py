"""64-bit hashes of all words of a column of texts, computed on whole byte blocks.

Texts stay UTF-8 bytes.  A table of 256 entries says which bytes belong to words and
what each counts as (lower-casing A-Z, for example); bytes mapped to 0 separate words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Every byte as itself, ``separators`` as 0 and, with ``lower``, A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and where each begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(texts):
        return flat[:0], np.zeros(1, np.int64)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        _powers[:] = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers[0], _powers[1]


def _blocks(data: np.ndarray, bounds: np.ndarray, table: np.ndarray):
    """Word begins and ends with running hash sums, block by block.

    Memory is bounded by the block size and the longest single word.
    """
    at, n = 0, len(data)
    while at < n:
        end = _next_break(data, bounds, table, min(at + _BLOCK, n))
        chars = table[data[at:end]]
        inside = np.zeros(len(chars) + 2, bool)
        inside[1:-1] = chars != 0
        new_text = np.zeros(len(chars) + 1, bool)
        new_text[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, "right")] - at] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
        up, down = _power_tables(max(_BLOCK, len(chars) + 1))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[chars] * up[:len(chars)], out=sums[1:])
        yield at, first, last, sums, down
        at = end


def _span_hash(sums: np.ndarray, down: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


class RunHashes:
    """Hashes of any runs of bytes of ``data``, from running sums worked out once."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        up, self.down = _power_tables(max(_BLOCK, self.size + 1))
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:self.size], out=self.sums[1:])

    def __call__(self, first: np.ndarray, length) -> np.ndarray:
        return _span_hash(self.sums, self.down, first, first + length)


def word_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin.

    Text ``i`` has the words ``hashes[first[i]:first[i + 1]]``.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, first, last, sums, down in _blocks(data, bounds, table):
        hashes.append(_span_hash(sums, down, first, last))
        starts.append(first + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def prefix_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray,
                  lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of all words and the number of the text each is from.

    Every word gives one hash for each of ``lengths`` that it exceeds and one for the whole.
    """
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, first, last, sums, down in _blocks(data, bounds, table):
        owner = np.searchsorted(bounds, first + at, "right") - 1
        hashes.append(_span_hash(sums, down, first, last))
        owners.append(owner)
        for length in lengths:
            longer = last - first > length
            hashes.append(_span_hash(sums, down, first[longer], first[longer] + length))
            owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _next_break(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word of one text continues."""
    limit = int(bounds[np.searchsorted(bounds, at)])
    while at < limit:
        gap = np.flatnonzero(table[data[at:min(at + 4096, limit)]] == 0)
        if len(gap):
            return at + int(gap[0])
        at = min(at + 4096, limit)
    return limit
