"""Vectorised reading of Arrow text columns: whole texts as one byte array.

A batch of texts is one contiguous UTF-8 buffer with offsets, so words, hashes
and windows of many documents are found with a few NumPy passes. Batches are
cut into slices of bounded size first; a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BLOCK_BYTES = 128  # of a span that is hashed at once

# White space between words: blank, tab, line feed, vertical tab, form feed, return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value for each byte; the second table folds A-Z to a-z.
BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED_BYTE_VALUES = BYTE_VALUES[_FOLD]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below n."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts have about ``size`` bytes; a longer text stands alone."""
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, total[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of all words; words of text i are first[i] to first[i + 1]."""
    inside = ~_IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[offsets < len(data)]
    before[edges] = False
    edges = offsets[offsets > 0] - 1
    after[edges] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand.

    Sums of bytes times powers of one base tell short spans apart, but not all
    long ones, so those are hashed block by block.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])

    def block(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))

    longer = np.flatnonzero(ends - starts > BLOCK_BYTES)
    if not len(longer):
        return block(starts, ends)
    at = np.minimum(ends, starts + BLOCK_BYTES)
    total, at = block(starts, at), at[longer]
    while len(longer):
        end = np.minimum(ends[longer], at + BLOCK_BYTES)
        total[longer] = _mixed(total[longer] * _BASE + block(at, end))
        going = end < ends[longer]
        longer, at = longer[going], end[going]
    return total


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of the runs of ``size`` words in each text; fewer words give one shingle, none give none."""
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    owner = np.repeat(np.arange(len(counts)), made)
    at = np.arange(begin[-1]) - begin[owner] + first[owner]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = counts[owner] < size
    total = np.where(short, counts[owner], 0).astype(np.uint64) * _BASE
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(short & (k >= counts[owner]), np.uint64(0), word)
        total = _mixed(total + word)
    return total, begin
