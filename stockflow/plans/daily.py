"""Levels by day: closing levels, stock-outs, and how long stock will last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockflow.functions.int32 import combine_level, wrap_int32
from stockflow.operators.records import KEY
from stockflow.plans.inputs import raw_records, table_records, unique_changes
from stockflow.plans.reports import utc_day
from stockflow.session import work_dir
from stockflow.sources.topics import CHANGE_RECORDS, STOCK_RECORDS

CHANGE_COLUMNS = ("city", "product", "qty", "timestamp")


def _both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes (``delta``) and stock records (``amount`` at ``stock_offset``) in one table."""
    changes = unique_changes(spark, data_dir, columns=CHANGE_COLUMNS)
    stock = table_records(spark, data_dir, STOCK_RECORDS)
    return changes.select(
        *KEY, "timestamp", F.col("qty").cast("bigint").alias("delta"),
        F.lit(None).cast("int").alias("amount"), F.lit(None).cast("bigint").alias("stock_offset"),
    ).unionByName(stock.select(
        *KEY, "timestamp", F.lit(None).cast("bigint").alias("delta"),
        F.col("qty").alias("amount"), F.col("offset").alias("stock_offset"),
    ))


def _last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the latest UTC day on which any record of either topic is stamped."""
    stamps = raw_records(spark, data_dir, CHANGE_RECORDS).select("timestamp").unionByName(
        raw_records(spark, data_dir, STOCK_RECORDS).select("timestamp")
    )
    return stamps.agg(utc_day(F.max("timestamp")).alias("last_day"))


def closing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and day with a level: ``city, product, day, level`` at the end of that day.

    Records are first summed up per key and day, so the windows see at most one
    row per key and day.  A summary stands until the key's next one.
    """
    daily = _both_sides(spark, data_dir).groupBy(*KEY, utc_day(F.col("timestamp")).alias("day")).agg(
        F.sum("delta").alias("delta"), F.count("delta").alias("n"),
        F.max_by("amount", "stock_offset").alias("amount"), F.max("stock_offset").alias("stock_offset"),
    )
    days = Window.partitionBy(*KEY).orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    total = F.when(F.sum("n").over(so_far) > 0, wrap_int32(F.sum("delta").over(so_far)))
    standing = daily.select(
        *KEY, "day", total.alias("total"),
        F.max_by("amount", "stock_offset").over(so_far).alias("amount"),
        F.date_sub(F.lead("day").over(days), 1).alias("until"),
    ).withColumn("level", combine_level(F.col("total"), F.col("amount")))
    # The calendar's end is a single row.
    ends = standing.where(F.col("level").isNotNull()).join(F.broadcast(_last_day(spark, data_dir)))
    span = F.sequence("day", F.coalesce("until", "last_day"))
    return ends.select(*KEY, F.explode(span).alias("day"), "level")


def daily_closing_levels(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write closing levels as a table partitioned by day, and read it back.

    Without ``table_dir`` the table goes to a new folder under the checkpoint folder.
    """
    table_dir = table_dir or work_dir(spark, "daily-levels")
    levels = closing_levels(spark, data_dir).hint("rebalance", F.col("day"))
    levels.write.partitionBy("day").parquet(table_dir)
    table = spark.read.schema("city string, product string, level int, day date").parquet(table_dir)
    return table.select(*KEY, "day", "level")


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest runs of days on which a key closed at zero or below."""
    out = closing_levels(spark, data_dir).where(F.col("level") <= 0)
    # Consecutive days share the difference between the day and its rank.
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy("day"))
    runs = out.withColumn("run", F.date_sub("day", rank)).groupBy(*KEY, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("n_days"), F.min("level").alias("lowest_level"),
    )
    calendar = _last_day(spark, data_dir).withColumnRenamed("last_day", "calendar_end")
    return runs.join(F.broadcast(calendar)).select(
        *KEY, "first_day", "last_day", "n_days", "lowest_level",
        (F.col("last_day") == F.col("calendar_end")).alias("ongoing"),
    )


COVER_START = "2026-03-24T00:00:00Z"
COVER_DAYS = 7


def stock_cover_days(
    spark: SparkSession, data_dir: str, start: str = COVER_START, days: int = COVER_DAYS
) -> DataFrame:
    """Days that each key's current stock lasts at its rate of sale in ``days`` days from ``start``.

    Deliveries don't lower the rate.  ``cover_days`` is 0 without stock, and
    null where stock is left and nothing was sold.
    """
    since = F.to_timestamp(F.lit(start))
    recent = (F.col("timestamp") >= since) & (F.col("timestamp") < since + F.make_dt_interval(F.lit(days)))
    per_key = _both_sides(spark, data_dir).groupBy(*KEY).agg(
        F.sum("delta").alias("exact"), F.max_by("amount", "stock_offset").alias("amount"),
        F.coalesce(-F.sum(F.when(recent & (F.col("delta") < 0), F.col("delta"))), F.lit(0)).alias("units_out"),
    )
    level = combine_level(wrap_int32(F.col("exact")), F.col("amount"))
    cover = F.when(F.col("level") <= 0, 0.0).when(
        F.col("units_out") > 0, F.col("level") / (F.col("units_out") / days)
    )
    return per_key.select(*KEY, level.alias("level"), "units_out").where(
        F.col("level").isNotNull()
    ).withColumn("cover_days", cover)
