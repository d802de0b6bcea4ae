"""Spelling variants: frequent words that differ by one letter, and the common form of each.

Two words that differ by one inserted, deleted or replaced letter agree in
the first or in the last half of the shorter one, so words meet by these
halves. Words that meet are laid out as rows of code points, and blocks of
them are compared as whole matrices: where the common prefix and the common
suffix of two words together reach the length of the longer one less one,
a single edit parts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.components import chain_ends
from fleetcross.llm.tables import stored

RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5  # a form occurs this many times as often as its variant
BLOCK = 1024  # words of a group that are compared with each other or with another block at once
BLOCK_LETTERS = 1 << 22  # fewer of them where words are very long
SHARD_ROWS = 40_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lowered(word: Column) -> Column:
    """``word`` with A-Z in lower case; accented letters stay."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, _UPPER, _LOWER)).otherwise(word)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all ``docs(text)``: runs of letters, A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return runs.groupBy(lowered(F.col("run")).alias("word")).agg(F.count("*").alias("n"))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first code points each row of ``a`` shares with each row of ``b``; padding counts as shared."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.int32)
    for left, right in zip(a.T, b.T, strict=True):
        same &= left[:, None] == right
        if not same.any():
            break
        total += same
    return total


def single_edits(a: list[str], b: list[str], shorter: int, half: int, from_end: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart, as a matrix.

    All have ``shorter`` letters or one more, and share their first ``half``
    letters, or their last with ``from_end``. Left out are pairs without a
    word of ``shorter`` letters and, with ``from_end``, those that share
    their first half too: they meet elsewhere.
    """
    def rows(words: list[str]) -> np.ndarray:
        return np.array(words, f"<U{shorter + 1}").view(np.uint32).reshape(len(words), shorter + 1)

    ends = [np.array([len(x) for x in words]) for words in (a, b)]
    prefix = _common(rows(a), rows(b))
    suffix = _common(rows([x[::-1] for x in a]), rows([x[::-1] for x in b]))
    longer = np.maximum.outer(*ends)
    near = (np.minimum.outer(*ends) == shorter) & (np.minimum(prefix, longer) + np.minimum(suffix, longer) >= longer - 1)
    near &= prefix <= shorter if not from_end else prefix < half  # equal words share their padding as well
    return near


def _compare(shard: pa.Table) -> pa.Table:
    """For each word and tile of the shard, how many near words it has there, and the most frequent one."""
    words, counts = shard.column("word").to_pylist(), shard.column("n").to_numpy()
    # From the most frequent word on, ties in code-point order: the first near word is the best.
    order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
    keys = [shard.column(c).to_numpy()[order] for c in ("shorter", "from_end", "group", "low", "high", "block")]
    by_tile = np.lexsort(keys[::-1])
    keys, order = [x[by_tile] for x in keys], order[by_tile]
    new = np.zeros(len(order), bool)
    for key in keys[:-1]:
        new[1:] |= key[1:] != key[:-1]
    found: list[tuple[str, int, int, str]] = []

    def note(rows: np.ndarray, others: np.ndarray, near: np.ndarray) -> None:
        many, best = near.sum(1), near.argmax(1)
        for i in np.flatnonzero(many):
            form = others[best[i]]
            found.append((words[rows[i]], int(many[i]), int(counts[form]), words[form]))

    for start, end in zip(*(lambda x: (x[:-1], x[1:]))([0, *np.flatnonzero(new), len(order)]), strict=True):
        if end - start < 2:
            continue
        shorter, from_end, _, low, high, _ = (int(x[start]) for x in keys)
        middle = end if low == high else start + int(np.searchsorted(keys[5][start:end], high))
        a, b = order[start:middle], order[start if low == high else middle : end]
        near = single_edits([words[i] for i in a], [words[i] for i in b], shorter, shorter // 2, bool(from_end))
        note(a, b, near)
        if low != high:
            note(b, a, near.T)
    word, n_near, form_n, form = zip(*found, strict=True) if found else ((), (), (), ())
    return pa.table({"word": pa.array(word, pa.string()), "n_near": pa.array(n_near, pa.int64()), "form_n": pa.array(form_n, pa.int64()), "form": pa.array(form, pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` of each word in ``words(word, n)`` that has near words; form is the most frequent of them.

    Words are distinct. A half that many words share is split into blocks,
    and each pair of blocks is a tile of its own.
    """
    halves = F.array(*(
        F.struct((F.length("word") - less).alias("shorter"), F.lit(end).alias("from_end"), part.alias("half"))
        for less in (0, 1)
        for end, part in ((0, F.left("word", F.floor((F.length("word") - less) / 2))), (1, F.right("word", F.floor((F.length("word") - less) / 2))))
    ))
    keys = ["shorter", "from_end", "half"]
    met = words.select("word", "n", F.inline(halves))
    size = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(F.lit(BLOCK_LETTERS) / F.greatest("shorter", F.lit(1)))))
    groups = met.groupBy(*keys).agg(F.count("*").alias("many")).where("many > 1")
    met = met.join(groups.select(*keys, F.ceil(F.col("many") / size).cast("int").alias("blocks")), keys)
    met = met.withColumn("block", F.pmod(F.hash("word"), F.col("blocks")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = stored(met.select("word", "n", "shorter", "from_end", F.xxhash64("half").alias("group"), "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")), "word_tiles")
    shards = max(1, tiles.count() // SHARD_ROWS)
    shard = F.pmod(F.xxhash64("group", "shorter", "from_end", "low", "high"), F.lit(shards))
    found = tiles.groupBy(shard.alias("shard")).applyInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("back"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.back")).alias("form_n"), F.col("best.form").alias("form"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the frequent words of all ``docs(text)`` by spelling: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters of 6 code points or more that occur 5
    times or more (``n``); ``n_near`` counts those one edit away. ``form`` is
    the most frequent of them, ties to the first by code point, if it occurs at
    least 5 times as often, else null like ``form_n``. ``root`` is the last
    word that forms lead to. A null or empty text has no words, repeated rows
    count each time, and an empty table gives no rows.
    """
    words = stored(word_counts(docs).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "words")
    near = stored(near_words(words), "near_words")
    forms = words.join(near, "word").where(F.col("form_n") >= RATIO * F.col("n")).select("word", "form", "form_n")
    roots = chain_ends(forms.select(F.col("word").alias("node"), F.col("form").alias("next")))
    rows = words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(roots.withColumnRenamed("node", "word"), "word", "left")
    return rows.select("word", "form", F.coalesce("end", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
