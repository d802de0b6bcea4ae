"""Mixing sources to target weights.

Each source has a target in words. Its documents stand in a random order;
the mix takes them all as often as the target allows, and then once more from
the front until the target is met, so at most one document of a source is cut.

What a source gives is dealt to the output shards in blocks. A tree halves the
shards again and again; at each node, the number of blocks of every source
that go left is drawn from the multivariate hypergeometric distribution, so
shards are random samples of the mix while all quotas stay exact. Everything
is stated in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.llm.quality import words_of
from fleetcross.llm.tables import broadcast_up_to, named, stored, with_row_ids, with_running_total

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
SHARD_WORDS = 4_000_000
BLOCKS_PER_SHARD = 256
MOST_PLANNED = 2_000_000  # rows of 40 bytes that are broadcast; with more, texts are joined by shuffling
SEED = 11


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of ``sizes(name, source, source_size)``: one row for each source.

    Sources take the weights in turn, by code point, null last. The total is
    shared by weight; where a share is over the cap, the source gets the cap
    and the others share the rest. Sources fill up in the order of cap by
    weight, so the level at which each would fill up tells who does.
    """
    turn = Window.orderBy(F.col("source").isNull(), "source")  # one row for each source
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(turn) - 1) % len(WEIGHTS) + 1))
    rows = rows.withColumns({"cap": F.col("source_size") * float(MOST_REPEATS), "total": F.sum("source_size").over(Window.partitionBy()) * SHARE})
    rows = rows.withColumn("level", F.col("cap") / F.col("weight"))
    filled = Window.orderBy("level", "name").rowsBetween(Window.unboundedPreceding, -1)
    others = Window.orderBy("level", "name").rowsBetween(0, Window.unboundedFollowing)
    share = (F.col("total") - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(others)
    rows = rows.withColumn("share", share)
    # The first source that does not fill up sets the level of all that follow.
    level = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(Window.partitionBy())
    return rows.withColumn("target", F.least("cap", F.coalesce(level["share"], F.lit(math.inf)) * F.col("weight"))).select("name", "source_size", "target")


def _hypergeometric(every: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``good`` among ``every`` come with ``drawn``: the quantile ``chance`` of the distribution.

    Sums the probabilities over 8 standard deviations on either side.
    """
    mean = drawn * good / F.greatest(every, F.lit(1))
    spread = 8 * F.sqrt(mean * (1 - good / F.greatest(every, F.lit(1))) * (every - drawn) / F.greatest(every - 1, F.lit(1))) + 8
    low = F.greatest(F.lit(0), drawn - (every - good), F.floor(mean - spread)).cast("long")
    high = F.least(drawn, good, F.ceil(mean + spread)).cast("long")

    def following(weight: Column, k: Column) -> Column:
        return weight * (good - k) * (drawn - k) / F.greatest((k + 1) * (every - good - drawn + k + 1), F.lit(1))

    def start(*more: Column) -> Column:
        return F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), *more)

    range_ = F.sequence(low, F.greatest(low, high))
    total = F.aggregate(range_, start(), lambda a, k: F.struct(following(a["weight"], k).alias("weight"), (a["sum"] + a["weight"]).alias("sum")), lambda a: a["sum"])
    below = F.aggregate(
        range_,
        start(F.lit(0).cast("long").alias("n"), total.alias("total")),
        lambda a, k: F.struct(
            following(a["weight"], k).alias("weight"),
            (a["sum"] + a["weight"]).alias("sum"),
            (a["n"] + F.when(a["sum"] + a["weight"] < chance * a["total"], 1).otherwise(0)).alias("n"),
            a["total"].alias("total"),
        ),
        lambda a: a["n"],
    )
    return F.least(high, low + below)


def shard_quotas(blocks: DataFrame, levels: int) -> DataFrame:
    """Deal ``blocks(name, n)`` to ``2**levels`` shards: ``name, shard, quota``; quotas of a source add up to its n."""
    nodes = blocks.agg(F.sort_array(F.collect_list(F.struct("name", "n"))).alias("have")).withColumn("shard", F.lit(0))
    for _ in range(levels):
        nodes = nodes.withColumn("every", F.aggregate("have", F.lit(0).cast("long"), lambda a, x: a + x["n"]))
        first = F.struct(
            F.col("every").alias("every"),
            F.floor(F.col("every") / 2).alias("drawn"),
            F.lit(0).alias("i"),
            F.array().cast("array<bigint>").alias("left"),
        )

        def draw(state: Column, x: Column) -> Column:
            bits = F.xxhash64(F.lit(SEED), F.col("shard"), F.col("every"), state["i"])
            chance = F.pmod(bits, F.lit(1 << 40)) / float(1 << 40)
            taken = _hypergeometric(state["every"], x["n"], state["drawn"], chance)
            return F.struct(
                (state["every"] - x["n"]).alias("every"),
                (state["drawn"] - taken).alias("drawn"),
                (state["i"] + 1).alias("i"),
                F.concat(state["left"], F.array(taken)).alias("left"),
            )

        nodes = nodes.withColumn("left", F.aggregate("have", first, draw, lambda a: a["left"]))
        nodes = nodes.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
        own = F.transform("have", lambda x, i: F.struct(x["name"].alias("name"), F.when(F.col("side") == 0, F.get("left", i)).otherwise(x["n"] - F.get("left", i)).alias("n")))
        nodes = stored(nodes.select(own.alias("have"), (F.col("shard") * 2 + F.col("side")).alias("shard")), "quotas")
    return nodes.select("shard", F.inline("have")).withColumnRenamed("n", "quota")


def shard_blocks(quotas: DataFrame) -> DataFrame:
    """``name, block, shard`` from ``shard_quotas``: the blocks of each source go to the shards in turn."""
    end = F.sum("quota").over(Window.partitionBy("name").orderBy("shard"))
    return quotas.withColumn("end", end).where("quota > 0").select("name", "shard", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("block"))


def mix_sources(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """What the mix takes of each row of ``docs(doc_id, source, text, ...)``.

    Returns ``doc`` (a struct of ``columns``, all by default), ``size`` (words
    of the text), ``source_size``, ``target`` (both of its source), ``taken``
    (words taken, repeats counted) and ``shards``: the output shard of each
    copy, whole copies first. A null or empty text has no words and is never
    taken. A null source is a source of its own. Repeated rows are taken one
    by one. The same input gives the same mix.
    """
    order = F.xxhash64(F.lit(SEED), "doc_id", F.length("text"))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    # Words are counted once; all that follows works on the stored sizes.
    rows = stored(docs.select(
        F.struct(*named(columns or docs.columns)).alias("doc"), name.alias("name"), F.col("source").alias("of"), order.alias("order"), F.size(words_of(F.col("text"))).cast("long").alias("size")
    ), "sizes")
    sizes = stored(rows.groupBy("name").agg(F.first("of").alias("source"), F.sum("size").alias("source_size")), "sources")
    targets = stored(source_targets(sizes), "targets")
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    levels = max(0, math.ceil(math.log2(max(1.0, words / SHARD_WORDS))))
    block = max(1, math.ceil(words / (BLOCKS_PER_SHARD << levels)))
    # The last block of a source may begin with a copy that ends past its target.
    quotas = shard_quotas(targets.select("name", (F.floor(F.col("target") / block) + 1).alias("n")), levels)
    blocks = stored(shard_blocks(quotas), "blocks")

    rows = with_running_total(rows.drop("of"), "name", "order", "size", "before").join(targets, "name")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target")).cast("long") - whole * F.col("source_size")
    part = F.least("size", F.greatest(F.lit(0), rest - F.col("before")))
    rows = rows.withColumns({"whole": whole, "part": part})
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)).otherwise(0)
    shards = []
    for k in range(MOST_REPEATS):
        at = F.when(copies > k, F.floor((k * F.col("source_size") + F.col("before")) / block))
        rows = rows.withColumn("block", at).join(blocks.withColumnRenamed("shard", f"shard{k}"), ["name", "block"], "left").drop("block")
        shards.append(F.col(f"shard{k}"))
    taken = (F.col("whole") * F.col("size") + F.col("part")).alias("taken")
    return rows.select("doc", "size", "source_size", "target", taken, F.array_compact(F.array(*shards)).alias("shards"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each copy taken, in shards of shuffled rows.

    A document that is taken in part keeps its first words, parted by blanks.
    The mix is planned on ids and sizes; texts join the plan when it is made.
    """
    rows = with_row_ids(docs)
    plan = mix_sources(rows.select("id", "doc.doc_id", "doc.source", "doc.text"), ["id"]).where("taken > 0")
    plan = stored(plan.select("doc.id", "size", "taken", "shards"), "mix")
    rows = rows.join(broadcast_up_to(MOST_PLANNED, plan), "id").select("*", F.posexplode("shards").alias("copy", "shard"))
    left = F.col("taken") - F.col("copy") * F.col("size")
    text = F.when(left >= F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(words_of(F.col("doc.text")), 1, left.cast("int")), " "))
    rows = rows.select(F.col("doc").withField("text", text).alias("doc"), "shard", F.xxhash64(F.lit(SEED + 1), "id", "copy").alias("order"))
    return rows.repartition("shard").sortWithinPartitions("shard", "order").select("doc.*")
