"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are dealt into blocks by a seeded hash, and the blocks
are put in random order. A source's word target then is a quota of block draws:
whole passes over its blocks, further blocks in their random order, and a part
of one last block. All draws are divided among the output shards by a tree: the
draws of a range of shards are permuted and cut between its two halves, so the
number of draws that a half gets from each source follows the multivariate
hypergeometric distribution. No two shards get the same draw.

Decisions are made on tables with one row per source or per block. Documents
meet them in one join on source and block, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
ORDERS = 1 << 40


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], passes: float, max_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` in words.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``passes`` times all words by weight. No target exceeds ``max_repeats`` times
    its source; what is above goes to the others by weight. This is a common
    level per unit of weight at which the targets add up: the highest of the
    levels found by capping the first 0, 1, 2, ... sources that fill up.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, F.pmod(turn, F.lit(len(weights))))).withColumn(
        "cap", F.col("source_size") * max_repeats
    )
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * passes - capped) / sharing
    return weighted.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def split_among_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draws`` (source, block, copy) with the ``shard`` of each, equally many per shard within one."""
    node = draws.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "copy")
        here = Window.partitionBy("low", "high")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        left = F.floor(F.count("*").over(here) * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        ranked = node.withColumns(
            {
                "middle": middle,
                "left": F.row_number().over(here.orderBy(order, "source", "block", "copy")) <= left,
            }
        )
        single = F.col("high") - F.col("low") == 1
        node = ranked.select(
            "source",
            "block",
            "copy",
            F.when(single | F.col("left"), F.col("low")).otherwise(F.col("middle")).alias("low"),
            F.when(single | ~F.col("left"), F.col("high")).otherwise(F.col("middle")).alias("high"),
        )
    return node.select("source", "block", "copy", F.col("low").alias("shard"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    passes: float = 1.5,
    max_repeats: int = 2,
    shards: int = 8,
    blocks: int = 256,
    seed: int = 0,
    carry: list[str] | None = None,
) -> DataFrame:
    """How much of each document the mix takes, beside the columns ``carry`` (default: all) as struct ``row``.

    Adds ``size`` (words), ``source_size``, ``target`` (words of its source),
    ``taken`` (words, repeats counted), ``order`` (the document's place in
    random order) and ``shards`` (the output shard of each time it is drawn).
    The last document that a source needs gives only as many words as are
    missing, so a source's taken words meet its target to within rounding. A
    NULL text has size 0; NULL is a source like any other. Repeated rows share
    what falls to their place. Reruns give the same mix.
    """
    place = F.xxhash64(F.lit(seed), key)
    dealt = docs.select(
        F.struct(*(carry or ["*"])).alias("row"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
        F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
        F.pmod(F.shiftrightunsigned(place, 16), F.lit(ORDERS)).alias("order"),
    )
    places = stored(dealt.select("source", "block", "order", "size"))
    block_sizes = places.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    sources = source_targets(
        block_sizes.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, passes, max_repeats
    )

    # Whole passes over a source, then blocks in random order until the rest of the target is met.
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    quotas = (
        block_sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("before", F.sum("block_size").over(permuted) - F.col("block_size"))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size") - F.col("before"))
        .select(
            "source",
            "block",
            "source_size",
            "target",
            "whole",
            F.least(F.greatest("missing", F.lit(0.0)), F.col("block_size").cast("double")).alias("extra"),
            "block_size",
        )
    )
    quotas = stored(quotas)

    # In the one block of a source that is taken in part, the place where the rest is reached.
    partial = quotas.where((F.col("extra") > 0) & (F.col("extra") < F.col("block_size"))).select(
        F.col("source").alias("of"), F.col("block").alias("in"), "extra"
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))
    running = F.sum("size").over(Window.partitionBy("source", "block").orderBy("order")) - F.col("size")
    cuts = (
        places.join(partial, same)
        .groupBy("source", "block", "extra", "order")
        .agg(F.sum("size").alias("size"))
        .withColumn("share", (F.col("extra") - running) / F.nullif(F.col("size"), F.lit(0)))
        .where((F.col("share") > 0) & (F.col("share") <= 1))
        .select(F.col("source").alias("of"), F.col("block").alias("in"), F.col("order").alias("cut"), "share")
    )

    times = (F.col("whole") + (F.col("extra") > 0).cast("int")).cast("int")
    draws = quotas.where(times > 0).select("source", "block", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    shares = (
        split_among_shards(draws, shards, seed)
        .groupBy("source", "block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda d: d["shard"]).alias("shards"))
        .select(F.col("source").alias("of"), F.col("block").alias("in"), "shards")
    )
    plan = (
        quotas.join(cuts, same, "left")
        .drop("of", "in")
        .join(shares, same, "left")
        .select(F.col("source").alias("of"), F.col("block").alias("in"), "source_size", "target", "whole", "extra", "cut", "share", "shards")
    )

    part = (
        F.when(F.col("extra") == 0, 0.0)
        .when(F.col("cut").isNull() | (F.col("order") < F.col("cut")), 1.0)
        .when(F.col("order") == F.col("cut"), F.col("share"))
        .otherwise(0.0)
    )
    return (
        dealt.join(plan, same)
        .withColumn("part", part)
        .select(
            "row",
            "size",
            "source_size",
            "target",
            (F.col("whole") * F.col("size") + F.round(F.col("part") * F.col("size"))).cast("long").alias("taken"),
            "order",
            F.slice(
                F.coalesce("shards", F.array().cast("array<int>")),
                F.lit(1),
                (F.col("whole") + F.ceil("part")).cast("int"),
            ).alias("shards"),
        )
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is drawn, in random order within each shard.

    Documents stay whole: the one that completes a source's target comes with
    its whole text if at least half of it was needed, else not at all.
    """
    drawn = F.least(F.size("shards"), F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    times = F.when(F.col("size") == 0, F.size("shards")).otherwise(drawn)
    copies = mixed.select("row", "order", F.posexplode(F.slice("shards", F.lit(1), times)).alias("copy", "shard"))
    return copies.sort("shard", F.xxhash64("order", "copy")).select("row.*")
