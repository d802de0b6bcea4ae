"""Credentials in texts, linked from their parts.

Clear credentials (assigned passwords and tokens, access identifiers, long
hexadecimal strings) are reported wherever they stand. Parts that are weak
evidence by themselves (a 40-character key, a short password, a service
address) are reported only when a part that completes them stands within the
same scope of the text, found by an interval join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcross.llm.tables import broadcast_up_to, stored
from fleetcross.llm.textblocks import slices

KEY = ["id", "no_id", "content"]  # of a row: its doc_id, whether that is null, and a hash of the text
SCOPE = 400  # characters between parts of one credential
CLEAR = ("assign", "access", "hex")
KINDS = (*CLEAR, "key", "short", "endpoint")
# What completes each weak part.
COMPLEMENTS = {"key": ("access", "endpoint"), "short": ("access", "hex", "endpoint"), "endpoint": (*CLEAR, "key", "short")}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_MIXED = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]")))  # a key has some of each
_ENDPOINT = re.compile(r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|s3)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]+""")
# Every part but an endpoint holds one of these; texts without them are not searched.
_ANY = r"AKIA|[0-9a-f]{16}|[A-Za-z0-9+/]{40}|(?i:password|passwd|secret|token|api_?key)"

_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("shared", pa.bool_())]))
_SCHEMA = "array<struct<kind:int,start:bigint,end:bigint,shared:boolean>>"


def parts(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, shared) of all parts of one text, in code points; none where no part could complete another.

    ``shared`` tells that the part overlaps an endpoint, like a long path in a link.
    """
    found = []
    for m in _ASSIGN.finditer(text):
        found.append((0 if len(m[2]) >= 12 else 4, *m.span()))
    found += [(1, *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    found = [x for x in found if x[0] != 4 or x[2] - x[1] > 10]
    found += [(3, *m.span()) for m in _KEY.finditer(text) if all(x.search(m[0]) for x in _MIXED)]
    if not found:
        return []
    endpoints = [m.span() for m in _ENDPOINT.finditer(text)]
    if not endpoints and all(kind >= len(CLEAR) for kind, *_ in found):
        return []
    rows, at = [(5, *x, False) for x in endpoints], 0
    for kind, start, end in sorted(found, key=lambda x: x[1]):
        while at < len(endpoints) and endpoints[at][1] <= start:
            at += 1
        rows.append((kind, start, end, at < len(endpoints) and endpoints[at][0] < end))
    return sorted(rows, key=lambda x: (x[1], x[0]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        texts = batch.column("text")
        likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
        found = [parts(texts[i].as_py()) if some else [] for i, some in enumerate(likely)]
        rows = pa.array([[dict(zip(("kind", "start", "end", "shared"), x, strict=True)) for x in row] for row in found], _FOUND)
        yield pa.RecordBatch.from_arrays([*map(batch.column, KEY), rows], [*KEY, "parts"])


def _linked(found: DataFrame) -> DataFrame:
    """``weak`` by ``KEY``: the weak parts with a complementary part at most ``SCOPE`` characters away.

    Both sides meet in cells of ``SCOPE`` characters, a weak part in the cells
    that its scope touches. A weak part that overlaps an endpoint belongs to a link,
    so no endpoint completes it, nor does it complete one.
    """
    each = found.where(F.exists("parts", lambda x: x["kind"] >= len(CLEAR))).select(*KEY, F.explode("parts").alias("part"))
    each = each.select(*KEY, "part", *(F.col("part")[c].alias(c) for c in ("kind", "start", "end", "shared")))
    others = each.select(
        *KEY, F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))).alias("cell"),
        F.col("kind").alias("by"), F.col("start").alias("a"), F.col("end").alias("b"), F.col("shared").alias("by_shared"),
    )
    cells = F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE))
    weak = each.where(F.col("kind") >= len(CLEAR)).withColumn("cell", F.explode(cells))
    completes = F.lit(False)
    for kind, by in COMPLEMENTS.items():
        completes |= (F.col("kind") == KINDS.index(kind)) & F.col("by").isin([KINDS.index(x) for x in by])
    # Clear parts in a link still complete an endpoint.
    endpoint, weak_by = KINDS.index("endpoint"), F.col("by") >= len(CLEAR)
    completes &= ~(weak_by & ((F.col("by") == endpoint) & F.col("shared") | (F.col("kind") == endpoint) & F.col("by_shared")))
    apart = (F.col("a") <= F.col("end") + SCOPE) & (F.col("b") >= F.col("start") - SCOPE)
    own = (F.col("a") < F.col("end")) & (F.col("b") > F.col("start"))  # the same characters complete nothing
    return weak.join(others, [*KEY, "cell"]).where(completes & apart & ~own).groupBy(*KEY).agg(F.collect_set("part").alias("weak"))


def _key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), F.xxhash64("text").alias("content")]


def find_secrets(docs: DataFrame) -> DataFrame:
    """All credentials of ``docs(doc_id, text)``: ``doc_id, content, clear, all_parts`` for each row.

    ``clear`` and ``all_parts`` are arrays of (kind, start, end), ordered by
    start, then kind; kind is a position in ``KINDS``, and places are code
    points, the end exclusive. A null or empty text has none. ``content`` is
    a hash of the text, which tells rows apart that share a doc_id.
    """
    found = stored(docs.select(*_key(), "text").mapInArrow(_search, f"id long, no_id boolean, content long, parts {_SCHEMA}"), "secrets")

    def ordered(spans: Column) -> Column:
        by_start = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))
        return F.transform(by_start, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    clear = F.filter("parts", lambda x: x["kind"] < len(CLEAR))
    every = F.concat(clear, F.coalesce("weak", F.array().cast(_SCHEMA)))
    rows = found.join(_linked(found), KEY, "left")
    return rows.select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), "content", ordered(clear).alias("clear"), ordered(every).alias("all_parts"))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _redact(batches: Iterator[pa.RecordBatch], mark: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            if spans:
                kept, at = [], 0
                for span in spans:
                    if span["end"] > at:
                        kept += [text[at : span["start"]], mark] if span["start"] >= at else []
                        at = span["end"]
                text = "".join([*kept, text[at:]])
            texts.append(text)
        columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names if name != "spans"]
        yield pa.RecordBatch.from_arrays(columns, [name for name in batch.schema.names if name != "spans"])


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential replaced by ``mark``; all rows and columns stay.

    A null or empty text stays as it is, and repeated rows are redacted alike.
    """
    found = find_secrets(docs).where(F.size("all_parts") > 0).select("doc_id", "content", F.col("all_parts").alias("spans"))
    found = found.select(*_key()[:2], "content", "spans").dropDuplicates(KEY)
    rows = docs.select(F.struct("*").alias("doc"), *_key()).join(broadcast_up_to(200_000, stored(found, "redactions")), KEY, "left")
    clean = rows.where("spans is null").select("doc.*")
    held = rows.where("spans is not null").select("doc", F.col("doc.text").alias("text"), "spans")
    held = held.mapInArrow(lambda b: _redact(b, mark), StructType(held.schema.fields[:2]))
    return clean.unionByName(held.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*"))
