"""The corpus operators as jobs of (spark, folder) over whole tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcross.llm import language, minhash, mixing, neighbours, packing, personal, quality, repeats, secrets, tokens, wavelet


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of all documents, and whether each is kept."""
    return quality.quality_rules(_table(spark, folder, "documents"), ["doc_id"]).select("doc.doc_id", *quality.COUNTS, "kept", "character_distance", "word_distance")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=4)


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Padded batches of all documents by their tokens; each document has an end token."""
    packed = packing.pack_by_tokens(_table(spark, folder, "documents"), tokens.tokenizer_file(), ["doc_id"])
    return packed.select("doc.doc_id", "length", "padded_length", "batch", "place")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in all documents."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = F.transform("clear", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(secrets.CLEAR)]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text("clear"), 256).alias("base_sha256"), secrets.spans_text("all_parts").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"), ["doc_id"]).select("doc.doc_id", "size", "source_size", "target", "taken", "shards")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return neighbours.near_vectors(_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of each document's token ids, read back from the files written."""
    return wavelet.read_tokens(wavelet.write_tokens(_table(spark, folder, "documents"), tokens.tokenizer_file(), end_id=2))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 50-byte strings leaves of each document."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept_bytes")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all pages, learnt from the documents that have one."""
    return language.identify_languages(_table(spark, folder, "pages"), *language.train(_table(spark, folder, "documents")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal.KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["label"] - 1), x["start"].cast("string"), x["end"].cast("string"))), ",")

    labels = F.col("certain.label")
    counts = [(F.size(labels) - F.size(F.array_remove(labels, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal.KINDS[:4], 1)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("certain")), 256).alias("base_sha256"), written(F.array_sort(F.concat("certain", "linked"))).alias("spans"))
