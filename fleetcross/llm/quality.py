"""Quality rules: word and line counts, and distance from what a language looks like.

Every rule is a column expression. A document's characters and its common
words are counted as two histograms and compared with those of all documents
in its language by Jensen-Shannon distance. Both histograms of short texts
are noise, so a minimum length guards each comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.tables import named, stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that it",
    "de": "der die und in den von zu das",
    "fr": "de la le et les des en un",
    "es": "de la que el en y a los",
}

# Characters that a class takes from what the classes before it left; the rest is the last class.
CHARACTER_CLASSES = ("[a-z]+", "[A-Z]+", "[^\\x00-\\x7F]+", "[.,;:!?'\"()-]+", "[0-9]+")

MIN_CHARACTERS = 200  # for the character classes; in shorter texts one telephone number weighs too much
MIN_JUDGED_WORDS = 60  # for the common words
MAX_CHARACTER_DISTANCE = 0.35
MAX_WORD_DISTANCE = 0.22  # two in a thousand texts of prose are further away; a text without common words is at about 0.27


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def with_counts(rows: DataFrame) -> DataFrame:
    """Add the word and line counts of ``text``, given its ``words`` and its ``letters`` without white space."""
    def neighbour(x: Column, k: Column, step: int) -> Column:
        return F.coalesce(F.get("placed", k + step)["hash"] == x["hash"], F.lit(False))

    def joined(hashes: str, step: int) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + step)))

    # Hashes of runs of 1, 2, 4 and 8 words; the last seven runs of eight are cut off by the end of the text.
    rows = rows.withColumns({"n_words": F.size("words").cast("long"), "run1": F.transform("words", lambda x: F.xxhash64(x))})
    rows = rows.withColumn("run2", joined("run1", 1)).withColumn("run4", joined("run2", 2)).withColumn("run8", joined("run4", 4))
    rows = rows.withColumn("windows", F.slice("run8", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
    # Few texts repeat a window; for those, equal hashes stand side by side once sorted.
    placed = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    repeated = F.filter("placed", lambda x, k: neighbour(x, k, -1) | neighbour(x, k, 1))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.transform("repeated", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - i, F.lit(WINDOW))))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({"n_repeat_words": F.coalesce(_total(covered), F.lit(0)).cast("long"), "lines": lines})
    return rows.withColumns(
        {
            "word_chars": F.length("letters").cast("long"),
            "n_symbols": (F.length("letters") - F.length(F.regexp_replace("letters", "[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        }
    )


def with_histograms(rows: DataFrame) -> DataFrame:
    """Add ``characters`` (by class) and ``usual_words`` (each common word of ``language``, then all other words)."""
    rest, counts = "letters", []
    for k, kind in enumerate(CHARACTER_CLASSES):
        rows = rows.withColumn(f"rest{k}", F.regexp_replace(rest, kind, ""))
        counts.append(F.length(rest) - F.length(f"rest{k}"))
        rest = f"rest{k}"
    every = sorted({word for line in COMMON_WORDS.values() for word in line.split()})
    rows = rows.withColumn("common", F.filter("words", lambda x: x.isin(every)))
    own = F.lit(None).cast("array<int>")
    for language, line in COMMON_WORDS.items():
        found = F.array(*(_count("common", word) for word in line.split()))
        own = F.when(F.col("language") == language, found).otherwise(own)
    rows = rows.withColumns({"characters": F.array(*counts, F.length(rest)), "own": own})
    return rows.withColumn("usual_words", F.concat("own", F.array(F.size("words") - _total(F.col("own")))))


def _count(words: str, word: str) -> Column:
    return F.size(F.filter(words, lambda x: x == word))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def language_references(rows: DataFrame) -> DataFrame:
    """Both histograms summed over all documents of each language, and of those without one: a row for each."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "usual_words": 1 + max(len(x.split()) for x in COMMON_WORDS.values())}
    sums = [F.array(*(F.sum(F.get(name, F.lit(i)).cast("double")) for i in range(n))).alias(f"all_{name}") for name, n in sizes.items()]
    return rows.groupBy("language").agg(*sums)


def divergence(found: Column, expected: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of counts; null if either is empty."""
    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda a, b: a + F.coalesce(b.cast("double"), F.lit(0.0)))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    n, m = F.nullif(total(found), F.lit(0.0)), F.nullif(total(expected), F.lit(0.0))
    terms = F.zip_with(found, expected, lambda a, b: F.struct((F.coalesce(a.cast("double"), F.lit(0.0))).alias("a"), F.coalesce(b, F.lit(0.0)).alias("b")))
    terms = F.transform(terms, lambda x: part(x["a"] / n, x["b"] / m) + part(x["b"] / m, x["a"] / n))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def quality_rules(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Judge ``docs(text, lang, ...)``: each row's ``columns`` (all by default) as the struct ``doc``, with counts and verdict.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    eight-word windows. ``kept``: neither that nor a histogram far from its
    language. A null or empty text has no words and fails. A language without
    a word list is judged by its characters alone. So is a text without a
    language, by those of the language that it is nearest to. Rows are judged
    one by one, so repeated rows get equal verdicts. Texts are read once:
    their counts are stored, summed by language, and compared with the sums.
    """
    rows = docs.select(F.struct(*named(columns or docs.columns)).alias("doc"), "text", F.col("lang").alias("language"), words_of(F.col("text")).alias("words"))
    rows = with_histograms(with_counts(rows.withColumn("letters", F.array_join("words", ""))))
    rows = stored(rows.select("doc", "language", "characters", "usual_words", *COUNTS), "quality")
    # One row for each language: a few rows at any size.
    references = stored(language_references(rows), "languages")
    pools = references.where("language is not null").agg(F.collect_list("all_characters").alias("named"))
    references = references.withColumnRenamed("language", "of").crossJoin(F.broadcast(pools))
    rows = rows.join(F.broadcast(references), F.col("language").eqNullSafe(F.col("of")))
    nearest = F.array_min(F.transform("named", lambda x: divergence(F.col("characters"), x)))
    # Where no text has a language, all are compared with each other.
    distance = F.when(F.col("language").isNull() & (F.size("named") > 0), nearest).otherwise(divergence(F.col("characters"), F.col("all_characters")))
    rows = rows.withColumns(
        {
            "character_distance": F.when(F.col("word_chars") >= MIN_CHARACTERS, distance),
            "word_distance": F.when(F.col("n_words") >= MIN_JUDGED_WORDS, divergence(F.col("usual_words"), F.col("all_usual_words"))),
        }
    )
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    kept = ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    return rows.select("doc", *COUNTS, kept.alias("kept"), "character_distance", "word_distance")
