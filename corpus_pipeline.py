"""Prepare documents for training: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet and hands what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcross.llm.minhash import near_duplicates
from fleetcross.llm.mixing import mixed_documents
from fleetcross.llm.packing import pack_by_tokens
from fleetcross.llm.quality import quality_rules
from fleetcross.llm.secrets import redact_secrets
from fleetcross.llm.tables import free_names, stored, with_row_ids
from fleetcross.llm.tokens import tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text among them; repeated rows are judged alike."""
    return quality_rules(docs).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, whatever the ids of its rows; rows without words all stay."""
    rows = with_row_ids(docs)
    dropped = near_duplicates(rows.select(F.col("id").alias("doc_id"), "doc.text")).where(~F.col("kept")).select(F.col("doc_id").alias("id"))
    return rows.join(stored(dropped, "dropped"), "id", "left_anti").select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts; every row stays, and a null text stays null."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its target, in shuffled shards; a null source is one of its own, and rows without words are not taken."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the padded batch of each document by its tokens, an end token included; a null text has that alone.

    The added columns are ``length, padded_length, batch, place``; where
    ``docs`` has a column of that name, the new one ends in an underscore.
    """
    added = ["length", "padded_length", "batch", "place"]
    packed = pack_by_tokens(docs, tokenizer_file())
    return packed.select("doc.*", *(F.col(old).alias(new) for old, new in zip(added, free_names(added, docs.columns), strict=True)))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
