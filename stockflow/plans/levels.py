"""Batch plans for stock levels: totals, latest stock and their join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.int32 import combine_level, wrap_int32
from stockflow.operators.records import KEY
from stockflow.operators.tables import (
    join_sides,
    latest_by_key,
    stock_levels,
    sum_changes_by_key as sum_by_key,
    table_levels,
)
from stockflow.plans.inputs import before, table_records, unique_changes
from stockflow.sources.topics import STOCK_RECORDS, TOTAL_RECORDS

LEVEL_COLUMNS = ["city", "product", "total", "amount", "level"]


def batch_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock of each product in each city over the whole log.

    level = latest counted stock + sum of all valid changes (wrapped to 32
    bits), or whichever side exists.  A new stock count does not reset the
    changes.  Columns: city, product, total, amount, level.
    """
    changes = unique_changes(spark, data_dir)
    stock = table_records(spark, data_dir, STOCK_RECORDS)
    return stock_levels(changes, stock).select(*LEVEL_COLUMNS)


def sum_changes_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrapped 32-bit total of every valid change per (city, product)."""
    return sum_by_key(unique_changes(spark, data_dir)).select(*KEY, "total")


def latest_stock_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stock record per key by offset; deleted keys are left out."""
    latest = latest_by_key(table_records(spark, data_dir, STOCK_RECORDS))
    return latest.where(F.col("qty").isNotNull()).select(
        *KEY, F.col("qty").alias("amount"), "offset"
    )


def table_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stock joined with the latest published running total, keys from either side."""
    totals = table_records(spark, data_dir, TOTAL_RECORDS)
    stock = table_records(spark, data_dir, STOCK_RECORDS)
    return table_levels(totals, stock).select(*LEVEL_COLUMNS)


def levels_at(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """Levels computed only from records stamped before ``cutoff``."""
    changes = unique_changes(spark, data_dir, where=before(cutoff))
    stock = table_records(spark, data_dir, STOCK_RECORDS, where=before(cutoff))
    return stock_levels(changes, stock).select(*LEVEL_COLUMNS)


AUDIT_CUTOFF = "2026-03-16T00:00:00Z"


def levels_as_of_time(spark: SparkSession, data_dir: str, cutoff: str = AUDIT_CUTOFF) -> DataFrame:
    """Stock levels as they stood at ``cutoff``: city, product, level."""
    return levels_at(spark, data_dir, cutoff).select(*KEY, "level")


PERIOD_START = "2026-03-08T00:00:00Z"
PERIOD_END = "2026-03-22T00:00:00Z"


def stock_movement_between_times(
    spark: SparkSession, data_dir: str, t1: str = PERIOD_START, t2: str = PERIOD_END
) -> DataFrame:
    """Level at two instants and the movement between them, in one pass.

    Both instants come out of a single aggregation: each record feeds the
    sums and latest-stock picks of every instant it precedes.
    """
    instants = {"t1": F.to_timestamp(F.lit(t1)), "t2": F.to_timestamp(F.lit(t2))}
    counted = F.col("timestamp") < F.greatest(*instants.values())
    columns = ("city", "product", "qty", "timestamp")
    changes = unique_changes(spark, data_dir, columns=columns, where=counted)
    stock = table_records(spark, data_dir, STOCK_RECORDS, where=counted)
    tagged = changes.select(
        *KEY, F.lit(True).alias("is_change"), "qty", "offset", "timestamp"
    ).unionByName(
        stock.select(*KEY, F.lit(False).alias("is_change"), "qty", "offset", "timestamp")
    )
    aggs = []
    for name, instant in instants.items():
        kept = F.col("timestamp") < instant
        delta = F.when(kept & F.col("is_change"), F.col("qty").cast("bigint"))
        order = F.when(kept & ~F.col("is_change"), F.col("offset"))
        aggs += [
            F.sum(delta).alias(f"exact_{name}"),
            F.count(delta).alias(f"n_{name}"),
            F.max_by("qty", order).alias(f"amount_{name}"),
        ]
    per_key = tagged.groupBy(*KEY).agg(*aggs)
    levels = []
    for name in instants:
        total = F.when(F.col(f"n_{name}") > 0, wrap_int32(F.col(f"exact_{name}")))
        levels.append(combine_level(total, F.col(f"amount_{name}")).alias(f"level_{name}"))
    out = per_key.select(*KEY, *levels).where(
        F.col("level_t1").isNotNull() | F.col("level_t2").isNotNull()
    )
    movement = F.coalesce(F.col("level_t2").cast("bigint"), F.lit(0)) - F.coalesce(
        F.col("level_t1").cast("bigint"), F.lit(0)
    )
    return out.withColumn("movement", movement)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals summed from change records against the latest published totals."""
    return compare_totals(unique_changes(spark, data_dir), table_records(spark, data_dir, TOTAL_RECORDS))


def compare_totals(changes: DataFrame, totals: DataFrame) -> DataFrame:
    """Per key, the sum of unique valid changes and the latest of a topic's running totals."""
    joined = join_sides({"change": changes, "total": totals}, summed=("change",))
    summed = F.when(F.col("change_count") > 0, wrap_int32(F.col("change_exact")))
    out = joined.select(*KEY, summed.alias("summed_total"), F.col("total").alias("published_total"))
    out = out.where(F.col("summed_total").isNotNull() | F.col("published_total").isNotNull())
    matches = F.coalesce(F.col("summed_total") == F.col("published_total"), F.lit(False))
    return out.withColumn("matches", matches)
