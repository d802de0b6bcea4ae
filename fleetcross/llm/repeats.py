"""Passages that repeat across documents, found by merging Burrows-Wheeler transforms.

Every string of 50 bytes that also starts in a document with a smaller id is
removed. Such strings are found by suffix order: suffixes that start with the
same 50 bytes stand side by side.

To let many tasks share the work, strings are dealt out by their minimizer,
the 16 bytes with the smallest hash among them: equal strings have equal
minimizers and meet in one part. Neighbouring strings mostly share a
minimizer and travel as one segment.

1. Each chunk of documents names its segments by hash; each part answers which
   of them occur more than once or share their minimizer with another segment.
   Others cannot hold a repeat. Only for those that share it strings have to be
   compared: of the chunks that hold such a segment, one is to send its text.
2. Each chunk sends that text as Burrows-Wheeler transforms, one for each part.
   Each part merges the transforms of all chunks by refining how they
   interleave: after h rounds suffixes are in the order of their first h bytes,
   and the places where prefixes begin to differ are known, without sorting a
   suffix again.
3. Each chunk learns the smallest document of every string it holds, and
   removes what smaller documents hold too.

A passage that millions of documents share is one segment for each chunk. A
phrase that stands between other words each time would give one part a segment
for each document, so very frequent grams are minimizers only of strings that
hold no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.textblocks import BYTE_VALUES, _mixed, slices, span_hashes, text_bytes

LENGTH = 50  # bytes of a repeated string
GRAM = 24  # bytes of a minimizer
RUN = 64  # strings that one segment covers at most
CHUNK_BYTES = 12_000_000
SLICE_BYTES = 1 << 19  # of text looked at once, so that its hashes stay in a processor's cache
PART_BYTES = 1_000_000  # text for each part; about a fifth of it repeats
COUNTED = 64  # one in so many documents tells which grams are frequent
MOST_SEGMENTS = 20_000  # of one minimizer in all documents; above that, its gram is a frequent one
MOST_FREQUENT = 100_000  # frequent grams that are told apart; results do not depend on them
_STEP = np.uint64(0xD1342543DE82EF95)
_NO_ID = np.iinfo(np.int64).max
_NO_GRAMS = np.zeros(0, np.uint64)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the bytes of the gram that starts at each place."""
    hashes, size = BYTE_VALUES[data], 1
    while size < GRAM:
        step = min(size, GRAM - size)
        hashes = hashes[:-step] * _STEP + (hashes[step:] ^ hashes[step:] >> np.uint64(29))
        size += step
    return _mixed(hashes) >> np.uint64(1)


def _minimizers(data: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The smallest gram in each string of 50 bytes; the sorted ``frequent`` ones count as larger than all others."""
    least, size, grams = _grams(data), 1, LENGTH - GRAM + 1
    if len(frequent):
        likely = np.zeros(1 << 16, bool)
        likely[frequent & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(likely[least & np.uint64(0xFFFF)])
        at = at[np.isin(least[at], frequent)]
        least[at] |= np.uint64(1 << 63)
    while size < grams:
        step = min(size, grams - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def segments(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray = _NO_GRAMS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, strings, minimizer) of the runs of strings in each text that share a minimizer."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = _minimizers(data, frequent)
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets[1:]] = True
    # A string lies within one text if no text ends inside it.
    texts_before = np.cumsum(ends)
    inside = texts_before[: len(least)] == texts_before[LENGTH - 1 : LENGTH - 1 + len(least)]
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | ends[1 : len(least)]
    begin = np.flatnonzero(new)
    count = np.diff(begin)
    begin = begin[:-1]
    begin, count = begin[inside[begin]], count[inside[begin]]
    pieces = (count + RUN - 1) // RUN
    if len(pieces) and pieces.max() > 1:
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, count = np.repeat(begin, pieces) + number * RUN, np.repeat(count, pieces) - number * RUN
        count = np.minimum(count, RUN)
    return np.searchsorted(offsets, begin, "right") - 1, begin, count, least[begin]


def _count_grams(batches: Iterator[pa.RecordBatch], around: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How many segments have each minimizer or, given some, how often each gram stands in their strings."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets = text_bytes(batch.column("text"))
        _, begin, count, grams = segments(data, offsets)
        if around is not None:
            near = np.zeros(len(data) + 1, np.int64)
            rows = np.isin(grams, around)
            np.add.at(near, begin[rows], 1)
            np.add.at(near, (begin + count + LENGTH - GRAM)[rows], -1)
            grams = _grams(data)[np.flatnonzero(np.cumsum(near))] if rows.any() else _NO_GRAMS
        grams, counts = np.unique(grams, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())], ["gram", "n"])


def frequent_grams(docs: DataFrame, most: int = MOST_SEGMENTS) -> np.ndarray:
    """The grams that would be minimizers of more than ``most`` segments in all ``docs``, by a count over one document in ``COUNTED``.

    Those next to a frequent minimizer are counted as well, since one of them
    would take its place. They only spread the work; the result is the same
    with any of them.
    """
    some, found = docs.where(F.pmod(F.xxhash64("text"), F.lit(COUNTED)) == 0).select("text"), None
    for _ in range(2):
        counts = some.mapInArrow(lambda b, around=found: _count_grams(b, around), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        rows = counts.where(F.col("n") * COUNTED > most).orderBy(F.desc("n"), "gram").limit(MOST_FREQUENT).collect()
        found = np.sort(np.array([row["gram"] for row in rows], np.int64).view(np.uint64))
        if not len(found):
            break
    return found


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    keys = _mixed(keys)
    return ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _texts(chunk: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc ids, bytes, offsets) of slices of a chunk."""
    for batch in (part for whole in chunk.to_batches() for part in slices(whole, "text", SLICE_BYTES)):
        yield batch.column("id").to_numpy(), *text_bytes(batch.column("text"))


class _Finder:
    """Looks hashes up in a sorted array of distinct ones; most of them are not in it and are sorted out by their first bits."""

    def __init__(self, known: np.ndarray) -> None:
        self.known, self.likely = known, np.zeros(1 << 20, bool)
        self.likely[known >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows of ``hashes`` that are known, where)."""
        rows = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.known, hashes[rows]), len(self.known) - 1)
        held = self.known[at] == hashes[rows]
        return rows[held], at[held]


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
        if len(rows):
            yield int(parts[rows[0]]), rows


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"part": pa.int64(), "chunk": pa.int64()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({name: pa.array(column, kinds.get(name, pa.binary())) for name, column in zip(names, columns, strict=True)})


def _name_segments(key: tuple, chunk: pa.Table, parts: int, frequent: np.ndarray) -> pa.Table:
    """Minimizer and hash of the segments of a chunk for each part; those that occur more than once in it stand twice."""
    keys, hashes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for _, data, offsets in _texts(chunk):
        _, begin, count, minimizer = segments(data, offsets, frequent)
        keys.append(minimizer)
        hashes.append(span_hashes(data, begin, begin + count + LENGTH - 1))
    hashes, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
    rows = np.repeat(np.arange(len(hashes)), np.minimum(counts, 2))
    keys, hashes = np.concatenate(keys)[first[rows]], hashes[rows]
    out = [(part, key[0].as_py(), keys[rows].astype(np.uint32).tobytes(), hashes[rows].tobytes()) for part, rows in _by_part(_parts(keys, parts))]
    return _table(out, ("part", "chunk", "keys", "hashes"))


def _wanted_segments(group: pa.Table) -> pa.Table:
    """For each chunk, the segments that it is to send, and others that repeat or share their minimizer."""
    sent = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
    hashes, first, which, times = np.unique(np.concatenate(sent), return_index=True, return_inverse=True, return_counts=True)
    keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.uint32)[first]
    _, key, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = counts[key] > 1
    wanted, own = (shared | (times > 1))[which], np.zeros(len(which), bool)
    own[first[shared]] = True
    part, rows, begin = group.column("part")[0].as_py(), [], 0
    for chunk, mine in zip(group.column("chunk").to_pylist(), sent, strict=True):
        here = slice(begin, begin + len(mine))
        begin += len(mine)
        if wanted[here].any():
            send = mine[own[here]]
            other = np.setdiff1d(mine[wanted[here]], send)
            rows.append((part, chunk, send.tobytes(), other.tobytes()))
    return _table(rows, ("part", "chunk", "send", "other"))


def transform(strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of distinct strings, and their lexical order.

    ``strings`` holds them row by row, each byte one up and padded with 0,
    the end mark. End marks count in the order of their strings.
    """
    width = strings.shape[1]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel(), kind="stable")
    strings, lengths = strings[order], lengths[order]
    # Eight bytes at a time as one number; only suffixes that are still tied look further.
    padded, heads = np.concatenate([strings, np.zeros((len(strings), 8), np.uint8)], 1), np.zeros(strings.shape, np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | padded[:, k : k + width]
    heads = np.append(heads.ravel(), np.zeros(width, np.uint64))
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    place = owner * width + at
    keys = heads[place]
    rank = np.argsort(keys, kind="stable")
    keys = keys[rank]
    differs, depth, tied = np.ones(len(rank) + 1, bool), 8, np.arange(len(rank))
    differs[1:-1] = keys[1:] != keys[:-1]
    while True:
        # A key that ends in 0 holds the end mark: such suffixes are equal and stay in the order of their strings.
        tied = tied[~(differs[tied] & differs[tied + 1]) & (keys & np.uint64(255) > 0)]
        if not len(tied):
            break
        group, rows = np.cumsum(differs)[tied], rank[tied]
        keys = heads[place[rows] + depth]
        order_in = np.lexsort((keys, group))
        keys, rank[tied] = keys[order_in], rows[order_in]
        differs[tied[1:]] |= keys[1:] != keys[:-1]
        depth += 8
    return np.where(at[rank] > 0, strings[owner[rank], at[rank] - 1], 0).astype(np.uint8), order


def _send_segments(key: tuple, chunk: pa.Table, wanted: pa.Table, frequent: np.ndarray) -> pa.Table:
    """For each part, the transform of the segments that this chunk sends, and the smallest document here of all that it holds.

    ``hashes`` and ``docs`` list the segments of the transform first, in its order.
    """
    names = ("part", "chunk", "bwt", "hashes", "docs")
    if not wanted.num_rows or not chunk.num_rows:
        return _table([], names)
    known, sends, places = [], [], []
    for part, *both in zip(*(wanted.column(c).to_pylist() for c in ("part", "send", "other")), strict=True):
        for send, hashes in zip((True, False), both, strict=True):
            known.append(np.frombuffer(hashes, np.uint64))
            sends.append(np.full(len(known[-1]), send))
            places.append(np.full(len(known[-1]), part))
    known, sends, places = map(np.concatenate, (known, sends, places))
    order = np.argsort(known)
    known, sends, places = known[order], sends[order], places[order]
    docs, seen, find = np.full(len(known), _NO_ID), np.zeros(len(known), bool), _Finder(known)
    texts, width = np.zeros((int(sends.sum()), LENGTH + RUN), np.uint8), LENGTH + RUN
    row_of = np.cumsum(sends) - 1
    for ids, data, offsets in _texts(chunk):
        text, begin, count, _ = segments(data, offsets, frequent)
        end = begin + count + LENGTH - 1
        hashes = span_hashes(data, begin, end)
        held, at = find(hashes)
        begin, end = begin[held], end[held]
        np.minimum.at(docs, at, ids[text[held]])
        new, first = np.unique(at, return_index=True)
        first = first[sends[new] & ~seen[new]]
        seen[new] = True
        cells = np.concatenate([data, np.zeros(width, np.uint8)])[begin[first][:, None] + np.arange(width)] + np.uint8(1)
        cells[np.arange(width) >= (end - begin)[first][:, None]] = 0
        texts[row_of[at[first]]] = cells
    out = []
    for part, rows in _by_part(places):
        send, other = rows[sends[rows]], rows[~sends[rows]]
        own = texts[row_of[send]]
        bwt, order = transform(own, np.count_nonzero(own, 1)) if len(send) else (np.zeros(0, np.uint8), send)
        rows = np.concatenate([send[order], other]) if len(send) else other
        out.append((part, key[0].as_py(), bwt.tobytes(), known[rows].tobytes(), docs[rows].tobytes()))
    return _table(out, names)


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interleave transforms so that suffixes are in the order of their first ``depth`` bytes, an even number.

    Returns the rows of the joined transforms in merged order, where a prefix
    of ``depth`` bytes begins to differ from the one before, and the step from
    each row to the suffix that is one byte longer. Each round moves suffixes
    to where the two bytes before them belong; it only counts bytes.
    """
    begins = np.cumsum([0, *map(len, transforms)])
    last = np.concatenate(transforms)
    longer = np.empty(len(last), np.int64)
    for begin, own in zip(begins[:-1], transforms, strict=True):
        longer[begin + np.argsort(own, kind="stable")] = np.arange(begin, begin + len(own))
    pairs, longer_by_two = last | last[longer].astype(np.uint16) << np.uint16(8), longer[longer]
    # One look-up gives both the two bytes before a suffix and the suffix that they start.
    both = longer_by_two << 16 | pairs
    # Every round ends in the same order of pairs, so they begin to differ at the same places.
    in_order = np.sort(pairs, kind="stable")
    new_pair = in_order[1:] != in_order[:-1]
    rows, differs = np.arange(len(last)), np.zeros(len(last), bool)
    differs[:1] = True
    for _ in range(depth // 2):
        found = both.take(rows)
        order = np.argsort(found.astype(np.uint16), kind="stable")
        group = np.cumsum(differs, dtype=np.int32).take(order)
        differs[1:] = (group[1:] != group[:-1]) | new_pair
        rows = found.take(order) >> 16
    return rows, differs, longer


def _least_by_string(bwt: list[np.ndarray], least_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of (segment, first string, smallest document) over the segments of the transforms, whose own smallest documents are given."""
    rows, differs, longer = merge(bwt, LENGTH)
    last, begins = np.concatenate(bwt), np.cumsum([0, *map(len, bwt)])
    # Each segment of a transform has one end mark; end marks are its first rows. From there, longer suffixes lead through each segment.
    at = np.concatenate([begin + np.arange(np.count_nonzero(x == 0)) for begin, x in zip(begins[:-1], bwt, strict=True)])
    owner, length = np.full(len(last), -1, np.int32), np.zeros(len(last), np.int32)
    who, size = np.arange(len(least_doc), dtype=np.int32), 0
    sizes = np.zeros(len(least_doc), np.int32)
    while len(who):
        owner[at], length[at] = who, size
        sizes[who] = size
        going = last[at] > 0
        at, who, size = longer[at[going]], who[going], size + 1
    whole = length >= LENGTH
    values = np.where(whole, least_doc[owner], _NO_ID)[rows]
    starts = np.flatnonzero(differs)
    least = np.empty(len(last), np.int64)
    least[rows] = np.repeat(np.minimum.reduceat(values, starts), np.diff(np.append(starts, len(last))))
    # Strings in the order of their segments, then runs of equal answers.
    rows = np.flatnonzero(whole)
    place = sizes[owner[rows]] - length[rows]
    order = np.argsort(owner[rows].astype(np.int64) * (LENGTH + RUN) + place)
    owner, place, least = owner[rows][order], place[order], least[rows][order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])
    return owner[new], place[new], least[new]


def _smallest_documents(group: pa.Table) -> pa.Table:
    """For each segment that a chunk holds, the smallest document of its strings, as runs of (segment, first string, document)."""
    bwt, held, docs = ([np.frombuffer(x, kind) for x in group.column(c).to_pylist()] for c, kind in (("bwt", np.uint8), ("hashes", np.uint64), ("docs", np.int64)))
    hashes, which = np.unique(np.concatenate(held), return_inverse=True)
    least_doc = np.full(len(hashes), _NO_ID)
    np.minimum.at(least_doc, which, np.concatenate(docs))
    which = np.split(which, np.cumsum([len(x) for x in held])[:-1])
    compared = np.concatenate([mine[: np.count_nonzero(x == 0)] for mine, x in zip(which, bwt, strict=True)])
    alone = np.setdiff1d(np.arange(len(hashes)), compared)
    # A segment that shares no minimizer repeats as a whole or not at all.
    owner, place, least = alone, np.zeros(len(alone), np.int64), least_doc[alone]
    if len(compared):
        found = _least_by_string([x for x in bwt if len(x)], least_doc[compared])
        owner, place, least = (np.concatenate(x) for x in zip((owner, place, least), (compared[found[0]], *found[1:]), strict=True))
        order = np.argsort(owner, kind="stable")
        owner, place, least = owner[order], place[order], least[order]
    place, bounds = place.astype(np.uint8), np.searchsorted(owner, np.arange(len(hashes) + 1))
    part, out = group.column("part")[0].as_py(), []
    for chunk, mine in zip(group.column("chunk").to_pylist(), which, strict=True):
        many = bounds[mine + 1] - bounds[mine]
        runs = np.arange(many.sum()) + np.repeat(bounds[mine] - np.cumsum(many) + many, many)
        out.append((part, chunk, hashes[owner[runs]].tobytes(), place[runs].tobytes(), least[runs].tobytes()))
    return _table(out, ("part", "chunk", "hashes", "places", "docs"))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _remove(chunk: pa.Table, answers: pa.Table, frequent: np.ndarray) -> pa.Table:
    """Cut what smaller documents hold out of the texts of a chunk."""
    hashes, places, docs = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in answers.column(c).to_pylist())]) for c, kind in (("hashes", np.uint64), ("places", np.uint8), ("docs", np.int64)))
    order = np.lexsort((places, hashes))
    hashes, places, docs = hashes[order], places[order].astype(np.int64), docs[order]
    known, first, runs = np.unique(hashes, return_index=True, return_counts=True)
    find, out = _Finder(known), []
    for ids, data, offsets in _texts(chunk):
        text, begin, count, _ = segments(data, offsets, frequent)
        own = span_hashes(data, begin, begin + count + LENGTH - 1)
        held, at = find(own)
        many = runs[at]
        segment = np.repeat(held, many)
        run = np.arange(len(segment)) - np.repeat(np.cumsum(many) - many - first[at], many)
        final = run + 1 == np.repeat(first[at] + many, many)
        end = np.where(final, count[segment], places[np.minimum(run + 1, len(places) - 1)] if len(places) else 0)
        gone = docs[run] < ids[text[segment]]
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, (begin[segment] + places[run])[gone], 1)
        np.add.at(change, (begin[segment] + end + LENGTH - 1)[gone], -1)
        removed = np.cumsum(change)[:-1] > 0
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            edges = np.flatnonzero(np.diff(removed[a:b], prepend=False, append=False)).tolist()
            spans = [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2], strict=True)]
            out.append((None if ids[i] == _NO_ID else ids[i], b - a, spans, data[a:b][~removed[a:b]].tobytes()))
    ids, sizes, spans, kept = zip(*out, strict=True) if out else ([], [], [], [])
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(spans, _SPANS), "kept_bytes": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` each byte covered by a 50-byte string that also starts in a smaller doc_id.

    Returns ``doc_id, n_bytes, removed, kept_bytes`` for each row: the size of
    the text in UTF-8, the removed runs as (start, end) in bytes, and the bytes
    that stay. Strings are judged on the input, so overlaps count. A null text
    is empty, and texts under 50 bytes stay whole. A null doc_id counts as
    larger than all others; rows that share a doc_id remove nothing from each
    other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts, frequent = max(1, total // CHUNK_BYTES), max(1, total // PART_BYTES), frequent_grams(docs)
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    texts = docs.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).alias("chunk"), ids.alias("id"), "text")
    by_chunk = texts.groupBy("chunk")
    named = by_chunk.applyInArrow(lambda k, t: _name_segments(k, t, parts, frequent), "part long, chunk long, keys binary, hashes binary")
    wanted = named.groupBy("part").applyInArrow(_wanted_segments, "part long, chunk long, send binary, other binary")
    sent = by_chunk.cogroup(wanted.groupBy("chunk")).applyInArrow(lambda k, t, w: _send_segments(k, t, w, frequent), "part long, chunk long, bwt binary, hashes binary, docs binary")
    answers = sent.groupBy("part").applyInArrow(_smallest_documents, "part long, chunk long, hashes binary, places binary, docs binary")
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(lambda t, a: _remove(t, a, frequent), "doc_id long, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept_bytes binary")
