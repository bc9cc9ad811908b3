"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus.  It is cut into blocks of equally many words, and
each block goes to the source with the highest quotient ``target / (2 * blocks won + 1)``.
A source's blocks are dealt to the output shards as quotas.  Shard by shard, a source fills
its quota from its documents in a seeded order, starting over when they run out, so a source
below its target repeats and one above it is cut.

The apportionment is exact but never lists every block: a divisor slightly too large
gives the blocks that each source wins for certain, one slightly too small those it can
win at most, and only the few blocks in between are ranked by their quotients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import SPACES, running_total, sized, stored, words_in

BLOCK_WORDS = 32
MAX_REPEATS = 3
SHARDS = 16


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.pmod(rank - 1, F.lit(cycle)) + 1)


def capped_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the whole size by weight; a source stops at ``max_repeats`` times its own.

    What is above a limit is shared again by weight.  Sources are taken by the ratio of
    limit to weight: those first in line are at their limit, as long as an equal share of
    the rest is above it.  Adds ``limit`` and ``target``.
    """
    line = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    limit, weight = F.col("limit"), F.col("weight")
    level = F.try_divide(
        F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)),
        F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(earlier), F.lit(0)),
    )
    return (
        sources.withColumn("limit", F.col("source_size") * max_repeats)
        .withColumn("ratio", limit / weight)
        .withColumn("level", level)
        .withColumn("full", F.col("ratio") <= F.col("level"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("ratio", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(F.col("level") * weight))
        .drop("ratio", "level", "full")
    )


def apportion(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``blocks``, each source's number of blocks by highest quotients, and ``block_words``.

    Ties go to the source that comes first by code point, null last.  Blocks are smaller than
    ``block_words`` where the smallest target is, so no source with words goes without a block.
    """
    whole = Window.partitionBy(F.lit(0))
    smallest = F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(whole))
    seats = F.floor(F.sum("target").over(whole) / F.col("block_words") + 0.5)
    at = sources.withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(block_words), smallest)).cast("long"))
    at = at.withColumn("_n", F.count("*").over(whole)).withColumn("_seats", seats).withColumn(
        "_total", F.sum("target").over(whole)
    )

    def won(divisor: Column) -> Column:
        return F.coalesce(F.floor(F.try_divide(F.col("target"), divisor) + 0.5), F.lit(0)).cast("long")

    at = at.withColumn("_sure", F.when(
        F.col("_seats") > F.col("_n"), won(F.try_divide(F.col("_total"), F.col("_seats") - F.col("_n")))
    ).otherwise(F.lit(0)).cast("long")).withColumn(
        "_most", won(F.try_divide(F.col("_total"), F.col("_seats") + F.col("_n")))
    ).withColumn("_open", F.col("_seats") - F.sum("_sure").over(whole))
    contested = at.where("_most > _sure").select(
        "source", "target", "_open", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_block")
    )
    quotient = F.col("target") / (2 * F.col("_block") + 1)
    rank = F.row_number().over(Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "_block"))
    extra = contested.withColumn("_rank", rank).where("_rank <= _open").groupBy(
        F.col("source").alias("_source")
    ).agg(F.count("*").alias("_extra"))
    return at.join(extra, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        *sources.columns, "block_words", (F.col("_sure") + F.coalesce("_extra", F.lit(0))).alias("blocks")
    )


def shard_quotas(blocks: Column, shards: int) -> Column:
    """A source's quota of its ``blocks`` in each output shard, as an array.

    Blocks go to the shards in the order of their quotients, so every shard has nearly the same mix.
    """
    def before(shard: Column) -> Column:
        return F.greatest(F.lit(0), F.ceil(shard * blocks / shards - 0.5)).cast("long")

    return F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: before(shard + 1) - before(shard))


def sums_so_far(amounts: Column) -> Column:
    """The sum of an array of whole numbers up to each of its members."""
    return F.transform(amounts, lambda _, k: F.aggregate(F.slice(amounts, 1, k + 1), F.lit(0).cast("long"), lambda s, a: s + a))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights=cycled_weights, seed: int = 17, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and for which output shards.

    ``weights`` adds a column ``weight`` (above 0) to a table of (source, source_size).
    Returns id, source, size, source_size, target, blocks, taken, and ``shard_words``, an array that
    divides ``taken`` among the ``shards`` output shards.  Other columns are ignored.  Null and blank texts have size 0 and take 0.  A null source is a source of
    its own.  Rows that repeat an id are separate documents.  No document is taken more
    than ``max_repeats`` times; the last one that a source needs is taken in part.  An empty
    table gives no rows.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words_in(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
    ), "mix-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    plan = apportion(capped_targets(weights(totals), max_repeats), block_words)
    ends = F.transform(sums_so_far(F.col("quotas")), lambda end: F.least(end * F.col("block_words"), F.col("limit")))
    plan = stored(
        plan.withColumn("quotas", shard_quotas(F.col("blocks"), shards)).withColumn("ends", ends).withColumn(
            "source_key", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        ).select("source", "source_key", "source_size", "target", "blocks", "ends"), "mix-plan")
    keyed = sizes.join(
        sized(plan.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    placed = running_total(keyed, ["source_key"], ["draw", "id", "size"], F.col("size"), "start")

    def taken_before(end: Column) -> Column:
        """Words of this document among the first ``end`` words that its source gives."""
        rest = F.pmod(end, F.col("source_size")) - F.col("start")
        again = F.floor(end / F.col("source_size")) * F.col("size")
        return (again + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long")

    upto = F.when(F.col("size") > 0, F.transform("ends", taken_before)).otherwise(
        F.array_repeat(F.lit(0).cast("long"), shards))
    return placed.withColumn("_upto", upto).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "blocks",
        F.element_at("_upto", -1).alias("taken"),
        F.transform("_upto", lambda end, k: end - F.coalesce(F.get("_upto", k - 1), F.lit(0))).alias("shard_words"),
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, with its own white space."""
    ends = f"(?<=[^{SPACES}])(?=[{SPACES}])"
    return F.array_join(F.slice(F.split(text, ends), F.lit(1), words.cast("int")), "")
