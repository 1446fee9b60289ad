"""Mixing sources to target weights by Sainte-Laguë apportionment, with Spark's own functions only.

The mix holds as many words as the documents together. Every source has a weight,
and its target is its share of the mix by weight. No source is repeated more than
`MOST` times: what goes beyond is shared among the others by weight.

The documents of a source are dealt to shards by a hash. The mix consists of
blocks with equal numbers of words. Each block goes to the party with the highest
quotient votes / (2 * blocks + 1): first to sources, voting with their targets,
then within a source to its shards, voting with their words. So every shard gets
a whole number of blocks, its quota. The documents of a shard stand in an order
drawn with a seed, and blocks are cut from that row, starting again at its front
when it ends. At most one document of a shard is taken in part.

There are about as many shards as documents in each, so that both the documents
of a shard and the shards of a source are few enough to be sorted together.

A word is a run of characters other than white space. A null text has no words
and gets a row with none taken. Null is a source of its own, the last in order.
Repeated rows are taken like different documents. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (1, 2, 3)
MOST = 3
BLOCKS = 1_000
SEED = 11


def words(text: str) -> Column:
    """The number of words of a text column."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: str, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `quota`: the party's share of the `seats` of its group, by highest quotients.

    `within` names the columns of a group and `order` those that break ties. All seats
    but about two for each party follow from its share; only the rest are ranked.
    """
    group = Window.partitionBy(*within)
    some = parties.where(F.col(votes) > 0).select("*", F.sum(votes).over(group).alias("_votes"), F.count("*").over(group).alias("_parties"))
    share, half = F.col(votes) / F.col("_votes"), F.col("_parties") / 2
    sure = F.greatest(F.floor(share * (F.col(seats) - half) - 0.5), F.lit(0))
    most = F.greatest(F.ceil(share * (F.col(seats) + half) + 0.5), F.lit(1))
    some = some.select("*", sure.alias("_sure")).select("*", (F.col(seats) - F.sum("_sure").over(group)).alias("_open"), most.alias("_most"))
    tried = some.select(*within, *[name for name in order if name not in within], "_open",
                        F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))).alias("_seat"),
                        F.col(votes).alias("_own"))
    rank = F.row_number().over(group.orderBy((F.col("_own") / (2 * F.col("_seat") - 1)).desc(), *order, "_seat"))
    keys = list(dict.fromkeys([*within, *order]))
    won = (tried.select(*keys, "_open", rank.alias("_rank")).where("_rank <= _open")
           .groupBy(*keys).agg(F.count("*").alias("_won")))
    sure = some.select(*keys, "_sure")
    return (parties.join(sure, keys, "left").join(won, keys, "left")
            .withColumn("quota", F.coalesce("_sure", F.lit(0)) + F.coalesce("_won", F.lit(0))).drop("_sure", "_won"))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Add to `source` and `source_size`: `number` in the order of sources, `target` and the `mix_size` of all.

    The weights repeat along the order. Sources reach their limit in the order of
    limit / weight. The first that doesn't, and all after it, share what is left.
    """
    everything, order = Window.partitionBy(), Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(x)) for x in weights]), ((F.row_number().over(order) - 1) % len(weights)).cast("int"))
    known = sources.select("*", F.row_number().over(order).alias("number"), weight.alias("weight"),
                           F.sum("source_size").over(everything).alias("mix_size"), (F.col("source_size") * most).alias("limit"))
    after = Window.partitionBy().orderBy(F.col("limit") / F.col("weight"), "number")
    before = after.rowsBetween(Window.unboundedPreceding, -1)
    rest = ((F.col("mix_size") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
            / F.sum("weight").over(after.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    level = known.select("*", F.when(rest * F.col("weight") < F.col("limit"), rest).alias("level"))
    return (level.select("*", F.max("level").over(everything).alias("shared"))
            .select("source", "source_size", "number", "mix_size",
                    F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), "limit")).cast("double").alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, seed: int = SEED) -> DataFrame:
    """Per document (`doc_id`, `text`, `source`): its words, those of its source, the source's target and the words taken."""
    sizes = docs.select("doc_id", "source", words("text").alias("size"))
    shards = math.isqrt(docs.count()) + 1
    place = F.xxhash64(F.lit(seed), "doc_id")
    sizes = stored(sizes.select("*", F.pmod(place, F.lit(shards)).alias("shard")), "sizes")
    parts = sizes.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, most)
    block = F.greatest(F.floor(F.col("mix_size") / (shards * BLOCKS)), F.lit(1))
    sources = sources.select("*", block.alias("block"), F.floor(F.col("mix_size") / block).alias("blocks"), F.lit(0).alias("mix"))
    sources = apportion(sources, "target", "blocks", ["mix"], ["number"]).withColumnRenamed("quota", "source_blocks")
    parts = (parts.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source")))
             .select("number", "shard", "shard_size", "source", "source_size", "target", "block", "source_blocks"))
    parts = apportion(parts, "shard_size", "source_blocks", ["number"], ["shard"])
    taken = F.least(F.col("quota") * F.col("block"), F.floor(F.col("shard_size") * most))
    parts = parts.select(F.col("source").alias("own"), F.col("shard").alias("own_shard"), "source_size", "target", "shard_size", taken.alias("shard_taken"))
    row = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(row.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    passes = F.coalesce(F.floor(F.try_divide("shard_taken", "shard_size")), F.lit(0))
    rest = F.col("shard_taken") - passes * F.col("shard_size") - F.col("start")
    return (sizes.select("*", start.alias("start"))
            .join(parts, F.col("own").eqNullSafe(F.col("source")) & (F.col("own_shard") == F.col("shard")))
            .select("doc_id", "size", "source_size", "target",
                    (passes * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))).cast("long").alias("taken")))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all `documents`."""
    return mix_sources(read_table(spark, folder, "documents"))
