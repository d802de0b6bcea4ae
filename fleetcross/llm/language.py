"""Language of web pages from several kinds of evidence.

The text, the language that the markup declares, and the address each say
something about the language; Bayes' rule adds them up. What an address says
is learnt from all pages: shares of languages by host, drawn towards those of
the domain, of the address suffix and of all pages where a host has few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.tables import stored
from fleetcross.llm.textblocks import FOLDED_BYTE_VALUES, _mixed, slices, text_bytes

BINS = 4096  # hashed runs of three bytes
TEXT_WEIGHT = 0.2  # runs overlap, so each counts as a fifth of a witness
DECLARED_RIGHT = 0.9
PSEUDO_PAGES = 10.0  # pages of the level above that a host, domain or suffix starts with


def _bins(data: np.ndarray) -> np.ndarray:
    """The bin of the three bytes that start at each place; case of A-Z does not count."""
    padded = FOLDED_BYTE_VALUES[np.concatenate([data, np.zeros(2, np.uint8)])]
    return (_mixed(padded[:-2] + np.uint64(3) * padded[1:-1] + np.uint64(5) * padded[2:]) % np.uint64(BINS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets = text_bytes(batch.column("text"))
        bins, languages = _bins(data), np.array(batch.column("lang").to_pylist(), object)
        owner = np.repeat(languages, np.diff(offsets))
        for language in set(languages.tolist()):
            sums[language] = sums.get(language, 0) + np.bincount(bins[owner == language], minlength=BINS)
    for language, counts in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [language] * BINS, "bin": np.arange(BINS), "n": counts})


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each bin in each, from all ``docs(text, lang)`` that have a language."""
    counts = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(_count, "lang string, bin long, n long")
    rows = counts.groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in rows})
    table = np.ones((len(languages), BINS))
    for r in rows:
        table[languages.index(r["lang"]), r["bin"]] += r["n"]
    return languages, np.log(table / table.sum(1, keepdims=True))


def _score(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets = text_bytes(batch.column("text"))
        found = np.zeros((len(table), len(data) + 1))
        np.cumsum(table[:, _bins(data)], axis=1, out=found[:, 1:])
        scores = TEXT_WEIGHT * (found[:, offsets[1:]] - found[:, offsets[:-1]]).T
        columns = [batch.column(c) for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(list(scores), pa.list_(pa.float64()))], [*(c for c in batch.schema.names if c != "text"), "scores"])


def identify_languages(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``page_id, language, probability, text_language, declared`` for each row of ``pages(page_id, url, html)``.

    ``languages`` and ``table`` come from ``train``. A page without text is
    judged by its markup and address, one without address by the shares of
    all pages; ties go to the first language. Without trained languages every
    result is null.
    """
    visible = F.regexp_replace(F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    rows = pages.select("page_id", F.nullif(declared, F.lit("")).alias("declared"), host.alias("host"), visible.alias("text"))
    if not languages:
        return rows.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"), "declared")
    rows = stored(rows.mapInArrow(lambda b: _score(b, table), "page_id long, declared string, host string, scores array<double>"), "page_scores")
    names = F.array(*map(F.lit, languages))
    best = F.get(names, F.array_position("scores", F.array_max("scores")).cast("int") - 1)
    rows = rows.withColumns({"text_language": F.when(F.array_max("scores") < 0, best), "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})

    # One row for each host, with a count for each language; hosts are summed before they are shuffled.
    counts = [F.count_if(F.col("text_language") == x).alias(f"n{i}") for i, x in enumerate(languages)]
    shares = stored(rows.groupBy("host", "domain", "suffix").agg(*counts), "hosts")
    whole = shares.agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages)))).first()
    every = sum(x or 0 for x in whole)
    prior = [F.lit(((x or 0) + 1.0) / (every + len(languages))) for x in whole]
    above: list[str] = []
    table_above = None
    for level in ("suffix", "domain", "host"):
        # One row for each suffix, domain or host: sums join those of the level above, so no group meets in one task.
        above.append(level)
        sums = shares.groupBy(*above).agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))))
        sums = sums if table_above is None else sums.join(table_above, above[:-1])
        total = sum((F.col(f"n{i}") for i in range(1, len(languages))), F.col("n0"))
        drawn = [((F.col(f"n{i}") + PSEUDO_PAGES * prior[i]) / (total + PSEUDO_PAGES)).alias(f"{level}{i}") for i in range(len(languages))]
        table_above = sums.select(*above, *drawn)
        prior = [F.col(f"{level}{i}") for i in range(len(languages))]
    shares = table_above
    shares = shares.select("host", F.array(*(F.log(x) for x in prior)).alias("prior"))

    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    said = F.transform(names, lambda x: F.when(~F.coalesce(F.col("declared").isin(languages), F.lit(False)), 0.0).when(F.col("declared") == x, float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(wrong))))
    rows = rows.join(shares, "host").withColumn("sum", F.zip_with(F.zip_with("scores", "prior", lambda a, b: a + b), said, lambda a, b: a + b))
    rows = rows.withColumn("most", F.array_max("sum"))
    spread = F.aggregate("sum", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    return rows.select("page_id", F.get(names, F.array_position("sum", F.col("most")).cast("int") - 1).alias("language"), (1 / spread).alias("probability"), "text_language", "declared")
