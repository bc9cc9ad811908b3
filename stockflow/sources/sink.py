"""Publishing keyed records to a file-backed topic, one whole batch at a time.

A batch is written to a hidden staging folder (names starting with ``_`` are
skipped by Spark's file listing) and then renamed into place.  The rename is atomic
on HDFS and local file systems, so a reader (including a streaming reader of the
topic) sees a batch whole or not at all.

A folder is named ``batch-<number>-<writer>-<batch id>``.  The number counts the
topic's batches, whoever wrote them.  Writer and batch id say which batch it is: one
that its writer already published is skipped, which makes a replayed micro-batch (as
``foreachBatch`` may deliver after a failure) harmless.  A job that lost its progress
starts as a new writer, so its batches come after the old ones although their ids
start at 0 again.  A topic has one writer at a time.

Records get the topic layout: ``partition`` is a hash of the key bytes modulo
the partition count, and ``offset`` is the batch's number times ``2^38`` plus the record's
position in its batch.  Offsets are therefore unique in a topic and grow with
batches, so a later record of a key always has the larger offset; like a log
with compaction they are not dense.  Positions are gapless: rows are written
once with their place inside their task, tasks are laid end to end by their
row counts, and no row is shuffled or sorted for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockflow.sources.topics import TOPIC_PARTITIONS

# A BIGINT offset holds 2^25 batches (32 years of one every 30 seconds) of 2^38 records each.
_BATCH_SHIFT = 1 << 38
# ``monotonically_increasing_id`` holds the row's place in its task in the lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Names in a folder that match a glob pattern; none if the folder is missing.

    A pattern with slashes gives names with as many.
    """
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/{pattern}")
    parts = pattern.count("/") + 1
    paths = [status.getPath().toString() for status in fs.globStatus(hpath) or []]
    return sorted("/".join(path.split("/")[-parts:]) for path in paths)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically rename ``src`` to ``dst``; false when ``dst`` already exists."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if fs.exists(hdst):
        return False
    fs.mkdirs(hdst.getParent())
    return bool(fs.rename(hsrc, hdst))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder (and parents) if it is missing; return its path."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
    return path


def run_through(rows: DataFrame) -> None:
    """Compute all rows without writing them."""
    rows.write.format("noop").mode("overwrite").save()


def next_batch(spark: SparkSession, folder: str, writer: str, batch_id: int) -> int | None:
    """Number for a writer's batch, above all in the folder; None if the batch is there already."""
    names = child_names(spark, folder, "batch?*")
    if any(name.endswith(f"-{writer}-{batch_id}") for name in names):
        return None
    return max(batch_id, *(batch_number(name) + 1 for name in names), 0)


def batch_name(number: int, writer: str, batch_id: int, mark: str = "-") -> str:
    """``mark`` is "=" for a batch that is one partition of a partitioned table."""
    return f"batch{mark}{number:012d}-{writer}-{batch_id}"


def batch_number(name: str) -> int:
    """The number that :func:`batch_name` put into a batch's name."""
    return int(name[6:].split("-")[0])


def base_and_tail(spark: SparkSession, topic_dir: str) -> str:
    """A path that covers a topic's newest base and the batches published since.

    A base has the last record of every key (see ``plans.publish.renew_base``), so these
    folders give the same latest values as the whole log.  Without a base it is the whole topic.
    """
    topic_dir = topic_dir.rstrip("/")
    bases = child_names(spark, topic_dir, "_bases/through-*")
    if not bases:
        return topic_dir
    through = int(bases[-1].rpartition("-")[2])
    later = [name for name in child_names(spark, topic_dir, "batch-*") if batch_number(name) > through]
    return f"{topic_dir}/{{{','.join([bases[-1], *later])}}}"


def topic_partition(key: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """Partition number 0..partitions-1 that depends only on the key bytes."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def with_positions(records: DataFrame, rows_dir: str) -> DataFrame:
    """Number ``key, value`` rows from 0 without gaps; writes them once to ``rows_dir``."""
    records.select(
        "key", "value", F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK)).alias("_row"),
    ).write.parquet(rows_dir)
    rows = records.sparkSession.read.schema(
        "key binary, value binary, _task int, _row bigint"
    ).parquet(rows_dir)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_task").agg(F.count("*").alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    # One short row per writing task, so the broadcast is small at any data size.
    numbered = rows.join(F.broadcast(starts), "_task")
    return numbered.select("key", "value", (F.col("_start") + F.col("_row")).alias("position"))


def as_topic_records(
    numbered: DataFrame, topic: str, number: int, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Give ``key, value, position`` rows the topic layout (partition, offset, timestamp)."""
    return numbered.select(
        "key", "value", F.lit(topic).alias("topic"),
        topic_partition(F.col("key"), partitions).alias("partition"),
        (F.lit(number).cast("bigint") * F.lit(_BATCH_SHIFT) + F.col("position")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_batch(
    records: DataFrame, topic_dir: str, topic: str, batch_id: int, writer: str = "main"
) -> bool:
    """Publish ``key, value`` rows as the writer's batch ``batch_id`` of a topic folder.

    Returns false, writing nothing, when the writer already published the batch.  Its
    rows are still computed: a streaming batch that is repeated after a failure
    must run to its end for its state to be committed.
    """
    spark, topic_dir = records.sparkSession, topic_dir.rstrip("/")
    number = next_batch(spark, topic_dir, writer, batch_id)
    if number is None:
        run_through(records)
        return False
    name = batch_name(number, writer, batch_id)
    staging = f"{topic_dir}/_staging/{name}-{uuid.uuid4().hex}"
    as_topic_records(with_positions(records, f"{staging}-rows"), topic, number).write.parquet(staging)
    delete_own_path(spark, f"{staging}-rows")
    if not rename_path(spark, staging, f"{topic_dir}/{name}"):
        delete_own_path(spark, staging)
        return False
    return True


def publish_table(df: DataFrame, table_dir: str, version: int, name: str | None = None) -> str:
    """Write a snapshot as ``v-<version>`` of a table folder and register ``name``.

    Snapshots are written beside each other and switched by name, so readers
    of an earlier snapshot are never disturbed by a later one.
    """
    spark = df.sparkSession
    final = f"{table_dir.rstrip('/')}/v-{version:012d}"
    if not path_exists(spark, final):
        staging = f"{table_dir.rstrip('/')}/_staging/v-{version:012d}-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        if not rename_path(spark, staging, final):
            delete_own_path(spark, staging)
    if name:
        spark.read.parquet(final).createOrReplaceTempView(name)
    return final
