"""Token ids in wavelet-matrix files that answer queries without being unpacked.

A shard file holds one bit-plane for each bit of the largest id, from the
highest down. Each plane is ordered by the planes above it, so counting bits
leads from plane to plane: to the id at a place, to the number of times that
an id occurs in a range, and to the places where it occurs.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.llm.tables import stored
from fleetcross.llm.textblocks import slices
from fleetcross.llm.tokens import encoder
from fleetcross.session import run_dir

MAGIC = b"WAVELET1"
SHARD_TOKENS = 4_000_000


class WaveletMatrix:
    """A sequence of ids below ``2**bits`` as bit-planes of 64-bit words, with the ones before each word."""

    def __init__(self, size: int, planes: np.ndarray) -> None:
        self.size, self.planes = size, planes
        self.bits = len(planes)
        ones = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate([np.zeros((self.bits, 1), np.int64), np.cumsum(ones, 1)], 1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = np.zeros((bits, len(ids) // 64 + 1), "<u8")
        rows = ids.astype(np.uint16) if bits <= 16 else ids
        for plane in range(bits):
            one = (rows >> (bits - 1 - plane) & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[plane].view(np.uint8)[: len(packed)] = packed
            rows = np.concatenate([rows[~one], rows[one]])
        return cls(len(ids), planes)

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[plane, word] + np.bitwise_count(self.planes[plane, word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for plane in range(self.bits):
            ones = self._ones(plane, at)
            one = self._ones(plane, at + 1) > ones
            at = np.where(one, self.zeros[plane] + ones, at - ones)
            ids = ids << np.uint32(1) | one
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) stand below the last plane."""
        if token >> self.bits:
            return 0, 0
        ends = np.array([start, end], np.int64)
        for plane in range(self.bits):
            ones = self._ones(plane, ends)
            ends = self.zeros[plane] + ones if token >> (self.bits - 1 - plane) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in [start, end)."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        at = np.arange(*self._range(token, 0, self.size))
        for plane in reversed(range(self.bits)):
            one = token >> (self.bits - 1 - plane) & 1
            wanted = at - self.zeros[plane] if one else at
            # The word with the wanted bit, then the bit in it.
            before = self.before[plane] if one else np.arange(len(self.before[plane])) * 64 - self.before[plane]
            word = np.searchsorted(before, wanted, "right") - 1
            words = self.planes[plane, word] if one else ~self.planes[plane, word]
            inside = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at = word * 64 + np.argmax(np.cumsum(inside, 1) > (wanted - before[word])[:, None], 1)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in reversed(range(self.bits)):
            one = np.unpackbits(self.planes[plane].view(np.uint8), bitorder="little", count=self.size).astype(bool)
            above = np.empty_like(ids)
            above[~one] = ids[: self.zeros[plane]]
            above[one] = ids[self.zeros[plane] :] | ids.dtype.type(1 << (self.bits - 1 - plane))
            ids = above
        return ids.astype(np.uint32)


def write_shard(path: str, doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> None:
    """One file: the mark, four sizes, doc ids, a byte for each that is null, where documents end, and the planes."""
    matrix = WaveletMatrix.build(ids)
    files, place = fs.FileSystem.from_uri(path)
    files.create_dir(place.rpartition("/")[0], recursive=True)
    with files.open_output_stream(place) as out:
        out.write(MAGIC + np.array([len(doc_ids), matrix.size, *matrix.planes.shape], "<i8").tobytes())
        out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes() + bytes(x is None for x in doc_ids) + ends.astype("<i8").tobytes())
        out.write(matrix.planes.tobytes())


def read_shard(path: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """(doc ids, where documents end, ids) of one file."""
    files, place = fs.FileSystem.from_uri(path)
    with files.open_input_stream(place) as source:
        if source.read(8) != MAGIC:
            raise ValueError(f"{path} is not a wavelet shard")
        docs, size, bits, words = np.frombuffer(source.read(32), "<i8")
        doc_ids, missing = np.frombuffer(source.read(8 * docs), "<i8"), source.read(docs)
        ends = np.frombuffer(source.read(8 * docs), "<i8")
        planes = np.frombuffer(source.read(8 * bits * words), "<u8").reshape(bits, words)
    return [None if gone else int(x) for x, gone in zip(doc_ids, missing, strict=True)], ends, WaveletMatrix(int(size), planes)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the documents of one partition; a row for each file. A task that runs again writes files of other names."""
    part, number, run = TaskContext.get().partitionId(), 0, uuid.uuid4().hex
    doc_ids, ids, sizes = [], [], []

    def flush() -> pa.RecordBatch:
        path = f"{folder}/{part:06}-{number:06}-{run}.wavelet"
        tokens = np.concatenate(ids)
        write_shard(path, doc_ids, np.cumsum(np.concatenate(sizes)), tokens)
        return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "tokens": [len(tokens)]})

    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        found, first = encoder(tokenizer).encode(batch.column("text"))
        doc_ids += batch.column("doc_id").to_pylist()
        ids.append(np.insert(found, first[1:], np.uint32(end_id)))
        sizes.append(np.diff(first) + 1)
        if sum(map(len, ids)) >= SHARD_TOKENS:
            yield flush()
            doc_ids, ids, sizes, number = [], [], [], number + 1
    if doc_ids:
        yield flush()


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` in the order of doc_id and write shard files of whole documents.

    Returns ``path, tokens, start`` for each file; start counts the ids in all
    files before it. Each document gets ``end_id`` after its text; a null or
    empty text has that id alone. Null doc_ids come first; rows that share a
    doc_id stand in the order of a hash of their text. An empty table gives
    no files. Files lie in the shared folder, which Arrow must be able to
    write.
    """
    folder = run_dir(docs.sparkSession, "tokens")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "content").select("doc_id", "text")
    files = stored(texts.mapInArrow(lambda b: _write(b, folder, tokenizer, end_id), "part long, number long, path string, tokens long"), "token_files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select("path", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            doc_ids, ends, matrix = read_shard(path)
            begins, ids = np.concatenate([[0], ends[:-1]]), matrix.decode().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(begins + start), pa.array(ends - begins), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``files(path, start)``, read back from them."""
    files = stored(files, "token_starts")
    return files.repartition(max(1, files.count())).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
