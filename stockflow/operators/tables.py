"""Keyed-table operators: sums of deltas, latest values, and their outer join.

Every operator here groups by the composite key ``(city, product)`` with
partial (map-side) aggregation, so a hot key is combined inside each map task
before the shuffle and never lands in one task whole.

The full outer join of two key-unique tables is written as one aggregation
over the union of both inputs: each key has at most one row per side, so a
``max_by`` per side reproduces the join with a single shuffle and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.int32 import combine_level, wrap_int32
from stockflow.operators.records import KEY

CHANGE_SIDE = "change"
STOCK_SIDE = "stock"
TOTAL_SIDE = "total"


def sum_changes_by_key(changes: DataFrame) -> DataFrame:
    """Per key, the exact sum, the count and the 32-bit wrapped total of changes.

    ``changes`` holds unique valid change records (``city, product, qty``).
    """
    return (
        changes.groupBy(*KEY)
        .agg(F.sum(F.col("qty").cast("bigint")).alias("exact_total"), F.count("qty").alias("n_changes"))
        .withColumn("total", wrap_int32(F.col("exact_total")))
    )


def latest_by_key(records: DataFrame) -> DataFrame:
    """Per key, the record with the largest offset: its ``qty`` and ``offset``.

    ``records`` are keyed table records; a null ``qty`` in the latest record
    means the key is deleted.  Replayed copies need no removal here: copies
    share the offset and the value, so they tie with equal results.
    """
    return records.groupBy(*KEY).agg(
        F.max_by("qty", "offset").alias("qty"),
        F.max("offset").alias("offset"),
        F.max_by("has_value", "offset").alias("has_value"),
        F.max_by("timestamp", "offset").alias("timestamp"),
    )


def _tag(df: DataFrame, side: str) -> DataFrame:
    return df.select(*KEY, F.lit(side).alias("side"), "qty", "offset")


def join_sides(sides: dict[str, DataFrame], summed: tuple[str, ...] = ()) -> DataFrame:
    """Full outer join on the key of several topics, in one shuffle.

    Each input has ``city, product, qty, offset``.  A side named in ``summed``
    is a stream of deltas: its rows are summed (``<side>_exact``,
    ``<side>_count``).  Every other side is read as a table: its latest row by
    offset gives ``<side>`` (null when deleted) and ``<side>_offset`` (null
    when the key never occurs on that side).
    """
    tagged = None
    for name, df in sides.items():
        part = _tag(df, name)
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = []
    for name in sides:
        on_side = F.col("side") == F.lit(name)
        if name in summed:
            qty = F.when(on_side, F.col("qty").cast("bigint"))
            aggs += [F.sum(qty).alias(f"{name}_exact"), F.count(qty).alias(f"{name}_count")]
        else:
            order = F.when(on_side, F.col("offset"))
            aggs += [F.max_by("qty", order).alias(name), F.max(order).alias(f"{name}_offset")]
    return tagged.groupBy(*KEY).agg(*aggs)


def stock_levels(changes: DataFrame, stock: DataFrame) -> DataFrame:
    """Current level per key: latest counted stock plus the sum of all changes.

    ``changes``: unique valid change records; ``stock``: keyed stock records.
    Returns ``city, product, total, amount, level`` with one row per key that
    has a valid change or a live stock amount.
    """
    joined = join_sides({CHANGE_SIDE: changes, STOCK_SIDE: stock}, summed=(CHANGE_SIDE,))
    total = F.when(F.col("change_count") > 0, wrap_int32(F.col("change_exact")))
    return (
        joined.select(*KEY, total.alias("total"), F.col(STOCK_SIDE).alias("amount"))
        .where(F.col("total").isNotNull() | F.col("amount").isNotNull())
        .withColumn("level", combine_level(F.col("total"), F.col("amount")))
    )


def table_levels(totals: DataFrame, stock: DataFrame) -> DataFrame:
    """Level per key from two topics read as tables (running totals, stock).

    Running totals are never summed: only each key's latest total counts.
    Returns ``city, product, total, amount, level`` for keys present on a side.
    """
    joined = join_sides({TOTAL_SIDE: totals, STOCK_SIDE: stock})
    return (
        joined.select(*KEY, F.col(TOTAL_SIDE).alias("total"), F.col(STOCK_SIDE).alias("amount"))
        .where(F.col("total").isNotNull() | F.col("amount").isNotNull())
        .withColumn("level", combine_level(F.col("total"), F.col("amount")))
    )
