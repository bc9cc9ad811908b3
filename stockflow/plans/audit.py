"""Audits: stock counts against booked changes, and published totals against the change log."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from stockflow.functions.int32 import wrap_int32
from stockflow.functions.json_codec import encode_int_value, encode_key
from stockflow.operators.records import CHANGE_MEMBER, KEY, decode_records, keyed_records, unique_records
from stockflow.operators.scans import SINGLE_BLOCKS, TASK_ROWS, split_large_groups
from stockflow.plans.inputs import raw_records, table_records, unique_changes
from stockflow.plans.levels import compare_totals
from stockflow.session import reliable_checkpoint, work_dir
from stockflow.sources.sink import delete_own_path, rename_path
from stockflow.sources.topics import STOCK_RECORDS, TOTAL_RECORDS, TOTALS_TOPIC, read_topic

# Order in time; a count comes before changes of the same instant.
TIMELINE = ["timestamp", "rank", "offset", "partition"]


def count_variance(
    changes: DataFrame, stock: DataFrame, task_rows: int = TASK_ROWS, blocks: int | None = None
) -> DataFrame:
    """Each stock count against the preceding one plus the changes booked in between.

    ``changes``: unique valid change records; ``stock``: unique keyed stock records.  A key with at
    most ``task_rows`` records is scanned in one task.  The rows of the others are cut into ranges of
    about equal size (``blocks``, by default the session's shuffle partitions), and sums and preceding
    counts are carried over them, so a key with many rows spans many tasks.
    """
    cols = ["partition", "offset", "timestamp", *KEY, "qty"]
    rows = changes.select(*cols, F.lit(1).alias("rank")).unionByName(stock.select(*cols, F.lit(0).alias("rank")))
    small, large = split_large_groups(reliable_checkpoint(rows), KEY, task_rows // SINGLE_BLOCKS)
    inside = Window.partitionBy(*KEY, "_blk").orderBy(*TIMELINE)
    previous = _booked_counts(small, inside).withColumn("_previous", F.lag(F.struct("qty", "booked")).over(inside))
    if large is not None:
        previous = previous.unionByName(_previous_over_ranges(large, inside, blocks))
    expected = F.col("_previous.qty") + F.col("booked") - F.col("_previous.booked")
    return previous.where("qty IS NOT NULL AND _previous.qty IS NOT NULL").select(
        "partition", "offset", *KEY, F.col("timestamp").alias("counted_at"), F.col("qty").alias("amount"),
        expected.alias("expected"), (F.col("qty") - expected).alias("difference"),
    )


def _delta() -> Column:
    return F.when(F.col("rank") == 1, F.col("qty").cast("bigint"))


def _booked_counts(rows: DataFrame, inside: WindowSpec) -> DataFrame:
    """The stock records with ``booked``, the sum of the changes before them in their block."""
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("booked", F.coalesce(F.sum(_delta()).over(upto), F.lit(0))).where("rank = 0")


def _previous_over_ranges(rows: DataFrame, inside: WindowSpec, blocks: int | None) -> DataFrame:
    """The stock records of keys with many rows, with ``booked`` and the preceding record ``_previous``."""
    blocks = blocks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = reliable_checkpoint(
        rows.repartitionByRange(blocks, *KEY, *TIMELINE).withColumn("_blk", F.spark_partition_id()))
    by_block = Window.partitionBy(*KEY).orderBy("_blk")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*KEY, "_blk").agg(F.sum(_delta()).alias("_sum")).select(
        *KEY, "_blk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    counts = reliable_checkpoint(
        _booked_counts(rows, inside).join(sums, [*KEY, "_blk"])
        .withColumn("booked", F.col("booked") + F.col("_before")).drop("_before"))

    count = F.struct("qty", "booked")
    last = counts.groupBy(*KEY, "_blk").agg(F.max_by(count, F.struct(*TIMELINE)).alias("_last"))
    carried = last.select(*KEY, "_blk", F.lag("_last").over(by_block).alias("_carried"))
    return counts.withColumn("_previous", F.lag(count).over(inside)).join(carried, [*KEY, "_blk"]).withColumn(
        "_previous", F.coalesce("_previous", "_carried")).drop("_carried")


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses and booking errors: how far each stock count is from what the books expect.

    Counts are taken in order of their timestamps.  A key's first count, and the first
    after a delete or an undecodable amount, have nothing to be compared with.
    """
    cols = ("timestamp", *KEY, "qty")
    stock = table_records(spark, data_dir, STOCK_RECORDS).select("partition", "offset", *cols)
    return count_variance(unique_changes(spark, data_dir, columns=cols), unique_records(stock))


def repair_totals(changes: DataFrame, totals: DataFrame, topic_dir: str) -> DataFrame:
    """Append a correcting record to a totals topic for each key whose published total is wrong.

    ``changes``: unique valid change records; ``totals``: the topic's keyed records.  A key without
    changes gets a tombstone.  The corrections appear together, after all records of their
    partitions, and repairing again appends nothing.  Returns the corrections.
    """
    spark = changes.sparkSession
    wrong = compare_totals(changes, totals).where(~F.col("matches"))
    home = changes.select(*KEY, "partition").unionByName(totals.select(*KEY, "partition")).groupBy(*KEY).agg(
        F.max("partition").alias("partition"))
    ends = read_topic(spark, topic_dir).groupBy("partition").agg(F.max("offset").alias("end"))
    corrections = wrong.join(home, KEY).join(F.broadcast(ends), "partition", "left").select(
        encode_key("city", "product").alias("key"), encode_int_value("change", "summed_total").alias("value"),
        F.lit(TOTALS_TOPIC).alias("topic"), "partition",
        (F.coalesce("end", F.lit(-1)) + 1 + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"), *KEY, "published_total",
    )
    name = f"repair-{uuid.uuid4().hex}"
    staging = f"{topic_dir.rstrip('/')}/_staging/{name}"
    corrections.write.parquet(staging)
    if not rename_path(spark, staging, f"{topic_dir.rstrip('/')}/{name}"):
        delete_own_path(spark, staging)
        raise FileExistsError(f"{topic_dir}/{name} exists")
    return spark.read.schema(corrections.schema).parquet(f"{topic_dir.rstrip('/')}/{name}").select(
        *KEY, "published_total", "partition", "offset", "key", "value")


def change_balances(changes: DataFrame) -> DataFrame:
    """One change per key with the wrapped sum of all its changes, in the key's largest partition."""
    return changes.groupBy(*KEY).agg(
        wrap_int32(F.sum(F.col("qty").cast("bigint"))).alias("qty"), F.max("partition").alias("partition"),
        F.max("offset").alias("offset"))


def job_repair_totals(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Correct a copy of the totals topic so that it agrees with the change log, and check that it does."""
    topic_dir = topic_dir or work_dir(spark, "repaired-totals")
    raw_records(spark, data_dir, TOTAL_RECORDS).write.parquet(f"{topic_dir}/records")
    # One balance per key stands for its changes, so the log is decoded once for all that follows.
    changes = reliable_checkpoint(change_balances(unique_changes(spark, data_dir)))
    corrections = repair_totals(changes, table_records(spark, data_dir, TOTAL_RECORDS), topic_dir)
    left = compare_totals(changes, topic_table(spark, topic_dir)).where(~F.col("matches"))
    if not left.isEmpty():
        raise RuntimeError(f"{topic_dir} still disagrees with the change log")
    return corrections


def topic_table(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Keyed records of a totals topic folder."""
    return keyed_records(decode_records(read_topic(spark, topic_dir), CHANGE_MEMBER))
