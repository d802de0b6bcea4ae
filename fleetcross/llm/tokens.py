"""Token ids of many texts at once, each distinct stretch of text encoded only once.

A byte-level tokenizer splits texts by its pattern before it joins bytes: never
does it join the last white space before a word with what stands before it, nor
a letter with the mark, digit or white space after it. Texts are therefore cut
at such places, each distinct piece is encoded once, and the ids are put
together again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from fleetcross.llm.tables import named
from fleetcross.llm.textblocks import slices, span_hashes, text_bytes

# First bytes of what may follow white space at a cut: visible ASCII, and two-byte letters that are no white space.
_STARTS = np.zeros(256, bool)
_STARTS[0x21:0x7F] = True
_STARTS[0xC3:0xE0] = True

_SPACE, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[0x20, 0x0A]] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = ~_LETTER & (np.arange(256) < 0x80)
# Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_ACCENTED = (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0) & ~np.isin(np.arange(256), [0x97, 0xB7])

KEPT_PIECES = 1 << 20  # beyond them, the store forgets what came only once; with their ids they take about 40 MB


def _put(into: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``into`` with ``values`` from ``at`` on, in a copy with some room to spare if they do not fit."""
    if at + len(values) > len(into):
        into = np.concatenate([into[:at], np.zeros(at // 4 + len(values), into.dtype)])
    into[at : at + len(values)] = values
    return into


class Encoder:
    """Encodes texts with the tokenizer file at ``path`` and keeps the ids of pieces that it has seen."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, at in self.tokenizer.get_vocab().items():
            self.sizes[at] = len(token)  # byte-level tokens have one character for each byte
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        # The store: ids of piece i are pool[first[i] : first[i + 1]], and slots is a hash table of i + 1.
        self.pieces, self.hashes, self.again, self.first = 0, np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint16 if len(self.sizes) <= 1 << 16 else np.uint32)
        self.slots = np.zeros(1 << 10, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The stored piece of each hash, -1 for unknown ones."""
        at = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)
        found = self.slots[at].astype(np.int64) - 1
        left = np.flatnonzero(found >= 0)
        while len(left := left[self.hashes[found[left]] != hashes[left]]):
            at[left] = (at[left] + 1) & (len(self.slots) - 1)
            found[left] = self.slots[at[left]].astype(np.int64) - 1
            left = left[found[left] >= 0]
        return found

    def _place(self, start: int) -> None:
        """Give the pieces from ``start`` on a slot; a table that would be over half full is made anew."""
        if 2 * self.pieces > len(self.slots):
            start, self.slots = 0, np.zeros(1 << (2 * self.pieces).bit_length(), np.uint32)
        mask = len(self.slots) - 1
        left = np.arange(start, self.pieces)
        at = (self.hashes[start : self.pieces] & np.uint64(mask)).astype(np.int64)
        while len(left):
            free = self.slots[at] == 0
            self.slots[at[free]] = left[free] + 1
            other = self.slots[at] != left + 1
            left, at = left[other], (at[other] + 1) & mask

    def _ids(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first) of stored ``pieces``, one after the other."""
        many = self.first[pieces + 1] - self.first[pieces]
        total = np.concatenate([[0], np.cumsum(many)])
        return self.pool[np.arange(total[-1]) + np.repeat(self.first[pieces] - total[:-1], many)], total

    def _forget(self) -> None:
        """Keep the pieces that came again since the last time, at most half of what the store holds."""
        kept = np.flatnonzero(self.again)[: KEPT_PIECES // 2]
        self.pool, self.first = self._ids(kept)
        self.pieces, self.hashes, self.again = len(kept), self.hashes[kept], np.zeros(len(kept), bool)
        self.slots = np.zeros(1 << 10, np.uint32)
        self._place(0)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], joins: np.ndarray) -> None:
        """Encode new ``pieces``; those that ``joins`` may follow each other in one text."""
        alone, joined = np.flatnonzero(~joins), np.flatnonzero(joins)
        found = [np.array(x.ids, self.pool.dtype) for x in self.tokenizer.encode_batch_fast([pieces[k].decode() for k in alone], add_special_tokens=False)]
        counts, ids = [np.array([len(x) for x in found], np.int64)], found
        for part in np.array_split(joined, max(1, len(joined) // 100)) if len(joined) else []:
            text = b"".join(pieces[k] for k in part).decode()
            ids.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.pool.dtype))
            ends = np.searchsorted(np.cumsum(self.sizes[ids[-1]]), np.cumsum([len(pieces[k]) for k in part])) + 1
            counts.append(np.diff(ends, prepend=0))
        known, used = self.pieces, self.first[self.pieces]
        self.pieces += len(hashes)
        self.first = _put(self.first, known + 1, used + np.cumsum(np.concatenate(counts)))
        self.pool = _put(self.pool, used, np.concatenate(ids))
        self.hashes = _put(self.hashes, known, hashes[np.concatenate([alone, joined])])
        self.again = _put(self.again, known, np.zeros(len(hashes), bool))
        self._place(known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first) of all ``texts``; ids of text i are first[i] to first[i + 1]. A null text has none."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        if any(x in raw for x in self.special):
            found = self.tokenizer.encode_batch_fast([x or "" for x in texts.to_pylist()], add_special_tokens=False)
            first = np.concatenate([[0], np.cumsum([len(x.ids) for x in found])]).astype(np.int64)
            return np.concatenate([np.array(x.ids, np.uint32) for x in found]), first
        word = np.zeros(len(data), bool)
        word[:-1] = _SPACE[data[:-1]] & _STARTS[data[1:]]
        word[offsets[1:][np.diff(offsets) > 0] - 1] = False  # the next byte is another text's
        cut = word.copy()
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
        cut[1:] |= letter[:-1] & _MARK[data[1:]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        if self.pieces > KEPT_PIECES:
            self._forget()
        where = self._find(hashes)
        new = np.flatnonzero(where < 0)
        self.again[where[where >= 0]] = True
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            at = new[at]
            self._learn(distinct, [raw[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], word[starts[at]])
            where[new] = self._find(hashes[new])
        ids, total = self._ids(where)
        return ids.astype(np.uint32), total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)


def tokenizer_file() -> str:
    """The tokenizer of production settings, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str, text: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, text)):
        _, first = encoder(tokenizer).encode(batch.column(text))
        doc = pa.StructArray.from_arrays(batch.columns[: len(columns)], names=columns)
        yield pa.RecordBatch.from_arrays([doc, pa.array(np.diff(first), pa.int64())], ["doc", "n_tokens"])


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    columns: list[str] | None = None,
    then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    fields: Sequence[StructField] = (StructField("n_tokens", LongType()),),
) -> DataFrame:
    """Each row's ``columns`` (all by default) as the struct ``doc``, with ``n_tokens`` of its ``text``; a null text has none.

    A task may work on with these rows at once: ``then`` maps them to rows of
    ``doc`` and ``fields``.
    """
    columns = columns or docs.columns
    schema = StructType([StructField("doc", docs.select(named(columns)).schema), *fields])
    # Numbered names, as Spark hands no column with a dot in its name to Python.
    rows = [x.alias(f"c{i}") for i, x in enumerate(named([*columns, *({"text"} - set(columns))]))]
    text = f"c{[*columns, 'text'].index('text')}"
    return docs.select(rows).mapInArrow(lambda b: then(_count(b, tokenizer, text, columns)), schema)
