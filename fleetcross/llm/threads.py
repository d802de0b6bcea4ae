"""Conversations rebuilt from quotations.

Replies quote what they answer, line by line behind ``>`` marks, and quotes
quote in turn. Each quoted passage is looked up among the earlier messages that
said it, and the latest of them is taken; these links give reply threads, whose
messages no longer need their quotes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.llm.components import chain_ends
from fleetcross.llm.tables import stored

_MARKS = re.compile(r"^(?:\x20?>)+\x20?")
LEAST_CHARACTERS = 20  # shorter passages ("Thanks!") tell who is quoted only together with what they answer


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, text) of the stretches of lines with one level; what the author wrote has level 0."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level, line = (marks[0].count(">"), line[marks.end() :]) if marks else (0, line)
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line)
    return [(level, "\n".join(lines)) for level, lines in found]


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def passage_hashes(found: list[tuple[int, str]]) -> set[tuple[int, int]]:
    """(quote level, hash) of all passages of a message; hashes ignore case and white space.

    A short passage is hashed with each passage beside it that is quoted one
    level deeper, which is what it answers. One that answers nothing began a
    thread; below the first level, though, what it answers may be cut off.
    """
    plain, hashes = [(level, _plain(x)) for level, x in found], set()
    for at, (level, text) in enumerate(plain):
        if len(text) >= LEAST_CHARACTERS:
            hashes.add((level, _hash(text)))
        elif text:
            answered = [x for deeper, x in plain[max(0, at - 1) : at + 2] if deeper == level + 1 and x]
            hashes |= {(level, _hash(f"{x}\n{text}")) for x in answered or [""] if x or level < 2}
    # A reply may quote all of what the author wrote, or a paragraph.
    own = [x for level, x in found if level == 0 and x.strip()]
    units = map(_plain, ["\n".join(own), *(p for x in own for p in x.split("\n\n"))])
    return hashes | {(0, _hash(x)) for x in units if len(x) >= LEAST_CHARACTERS}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owns, hashes = [], []
        for text in batch.column("text").to_pylist():
            found = passages(text or "")
            owns.append(None if text is None else "\n".join(x for level, x in found if level == 0 and x.strip()).strip("\n"))
            hashes.append([{"level": level, "hash": h} for level, h in sorted(passage_hashes(found))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("message_id"), pa.array(owns, pa.string()), pa.array(hashes, pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64())])))],
            ["message_id", "text", "passages"],
        )


def quoted_messages(said: DataFrame) -> DataFrame:
    """(message_id, level, source): for each quote in ``said(message_id, level, hash)`` the latest earlier message that said it.

    Level 0 is what a message says itself. Messages are cut into blocks by
    time, so a phrase that stands everywhere is spread over many tasks; each
    block starts with the last message that said the phrase before it.
    """
    said = stored(said.repartitionByRange("message_id").withColumn("block", F.spark_partition_id()), "passages")
    source = F.max(F.when(F.col("level") == 0, F.col("message_id")))
    blocks = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = said.groupBy("hash", "block").agg(source.alias("last")).select(F.max("last").over(blocks).alias("message_id"), F.lit(0).alias("level"), "hash", "block")
    earlier = Window.partitionBy("hash", "block").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = said.unionByName(before.where("message_id is not null")).withColumn("source", source.over(earlier))
    return found.where("level > 0 and source is not null").select("message_id", "level", "source")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Threads of ``messages(message_id, text)``, whose ids rise with time.

    Returns ``thread_id, message_id, reply_to, text`` for each row. reply_to
    is the message quoted at the lowest level (of several, the latest);
    thread_id is the first message of the thread, and ordered by message_id a
    thread has every message after the one it answers. ``text`` has no quotes
    and is null where it was null. A passage belongs to the latest earlier
    message that said it; a message that quotes nothing known starts a thread. Rows without
    message_id stand alone, and rows that share one are one message.
    """
    parsed = stored(messages.select(F.col("message_id").cast("long").alias("message_id"), "text").mapInArrow(
        _parse, "message_id long, text string, passages array<struct<level:int,hash:bigint>>"
    ), "messages")
    quotes = quoted_messages(parsed.where("message_id is not null").select("message_id", F.inline("passages")))
    replies = stored(quotes.groupBy("message_id").agg(F.min(F.struct("level", (-F.col("source")).alias("back"))).alias("best")).select("message_id", (-F.col("best.back")).alias("reply_to")), "replies")
    threads = chain_ends(replies.toDF("node", "next")).toDF("message_id", "thread_id")
    rows = parsed.select("message_id", "text").join(replies, "message_id", "left").join(threads, "message_id", "left")
    return rows.select(F.coalesce("thread_id", "message_id").alias("thread_id"), "message_id", "reply_to", "text")
