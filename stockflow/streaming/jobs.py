"""Restartable Structured Streaming jobs over file-backed topics.

The jobs mirror the inventory pipeline:

* :func:`aggregate_changes_job` reads the changes topic as a stream and keeps
  publishing each touched key's running total to a totals topic;
* :func:`join_stock_job` reads the stock topic and a running-totals topic as
  tables and publishes a level changelog (with tombstones);
* :func:`fused_levels_job` does both in one query;
* :func:`run_staged_levels` links the first two through the totals topic, one
  after the other; :func:`start_staged_levels` runs them side by side.

Wherever a job reads a topic it takes a topic folder or any stream of records
with the topic layout, such as a Kafka topic.  Wherever it publishes one it takes
a topic folder or a function ``(records, batch_id)`` that writes ``key, value`` rows.

A table-to-table outer join of two streaming aggregates is not supported by
Structured Streaming, so every job unions its inputs (tagged by side) and
runs a single ``groupBy(city, product)`` aggregation in ``update`` mode: a
``sum`` per delta side and a ``max_by(value, offset)`` per table side.  State
is one aggregation buffer per key.  Replayed deliveries of change records are
dropped before they are summed, by bitmaps of the offsets seen; table sides need
none, because a replayed copy ties on offset.

Progress lives in the checkpoint folder: restarting a job with the same
checkpoint resumes after the last committed micro-batch.  Output batches are
published whole and idempotently (see :mod:`stockflow.sources.sink`).  A job that starts with
a new checkpoint publishes after what the topic holds.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.int32 import combine_level, wrap_int32
from stockflow.functions.json_codec import encode_int_value, encode_key
from stockflow.operators.records import (
    AMOUNT_MEMBER,
    CHANGE_MEMBER,
    KEY,
    decode_records,
    keyed_records,
    valid_changes,
)
from stockflow.operators.tables import join_sides, latest_by_key
from stockflow.sources.sink import (
    base_and_tail,
    delete_own_path,
    path_exists,
    publish_batch,
    publish_table,
    rename_path,
)
from stockflow.sources.topics import (
    LEVELS_TOPIC,
    TOTALS_TOPIC,
    read_topic,
    read_topic_stream,
)
from stockflow.streaming.level_table import LevelTable
from stockflow.streaming.stateful import unseen_records

AVAILABLE_NOW = "available_now"

Source = str | DataFrame
Target = str | Callable[[DataFrame, int], object]
Handler = Callable[[DataFrame, int, str], None]


def _records(spark: SparkSession, source: Source, max_files: int | None) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_topic_stream(spark, source, max_files)


def _publish(records: DataFrame, target: Target, topic: str, batch_id: int, writer: str) -> None:
    if callable(target):
        target(records, batch_id)
    else:
        publish_batch(records, target, topic, batch_id, writer)


def change_stream(
    spark: SparkSession, changes: Source, max_files: int | None = None,
    columns: tuple[str, ...] = ("partition", "offset", *KEY, "qty"), seen: DataFrame | None = None,
) -> DataFrame:
    """Valid change records of a topic as a stream, each record once, whenever its copies come."""
    decoded = decode_records(_records(spark, changes, max_files), CHANGE_MEMBER)
    return unseen_records(valid_changes(decoded).select(*columns), seen)


def table_stream(
    spark: SparkSession, topic: Source, member: str, max_files: int | None = None
) -> DataFrame:
    """Keyed records of a topic read as a table, as a stream (null qty deletes)."""
    return keyed_records(decode_records(_records(spark, topic, max_files), member))


def start_query(spark: SparkSession, writer, state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming writer, optionally with its own number of state partitions.

    A stateful query fixes its state partitions at its first run, from the
    session's ``spark.sql.shuffle.partitions``; the query keeps them on every
    restart.  The setting is applied only while the query starts (the stream
    runs on a copy of the session), so the session's own value is untouched.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the query of a checkpoint folder; a new folder has a new one."""
    return json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]


def start_job(
    frame: DataFrame, handler: Handler, checkpoint_dir: str, trigger: str | int,
    state_partitions: int | None = None, mode: str = "update",
) -> StreamingQuery:
    """Start a query whose handler gets each micro-batch, its id and the query's own id."""
    own: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not own:
            own.append(query_id(batch.sparkSession, checkpoint_dir))
        handler(batch, batch_id, own[0])

    writer = frame.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger)} seconds")
    return start_query(frame.sparkSession, writer, state_partitions)


def _level_records(batch: DataFrame) -> DataFrame:
    return batch.select(
        encode_key("city", "product").alias("key"),
        encode_int_value(AMOUNT_MEMBER, "level").alias("value"),
    )


def _total_records(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("total").isNotNull()).select(
        encode_key("city", "product").alias("key"),
        encode_int_value(CHANGE_MEMBER, "total").alias("value"),
    )


def aggregate_changes_job(
    spark: SparkSession,
    changes_dir: Source,
    totals_dir: Target,
    checkpoint_dir: str,
    trigger: str | int = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream the changes topic into a totals topic of per-key running totals.

    Every micro-batch publishes one record per key it touched, carrying the
    key's wrapped 32-bit total after that batch.
    """
    changes = change_stream(spark, changes_dir, max_files_per_trigger)
    totals = changes.groupBy(*KEY).agg(F.sum(F.col("qty").cast("bigint")).alias("exact"))
    totals = totals.select(*KEY, wrap_int32(F.col("exact")).alias("total"))

    def handle(batch: DataFrame, batch_id: int, writer: str) -> None:
        _publish(_total_records(batch), totals_dir, TOTALS_TOPIC, batch_id, writer)

    return start_job(totals, handle, checkpoint_dir, trigger, state_partitions)


def _levels_handler(levels_dir: Target, totals_dir: Target | None, table: LevelTable | None):
    def handle(batch: DataFrame, batch_id: int, writer: str) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        if totals_dir:
            _publish(_total_records(batch), totals_dir, TOTALS_TOPIC, batch_id, writer)
        _publish(_level_records(batch), levels_dir, LEVELS_TOPIC, batch_id, writer)
        if table:
            table.update(batch, batch_id, writer)
        batch.unpersist()

    return handle


def join_stock_job(
    spark: SparkSession,
    stock_dir: Source,
    totals_dir: Source,
    levels_dir: Target,
    checkpoint_dir: str,
    trigger: str | int = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    table: LevelTable | None = None,
) -> StreamingQuery:
    """Join the stock topic and a running-totals topic, both read as tables.

    Whenever either side of a key changes, a level record is published; its
    value is null (a tombstone) when neither side remains.  Running totals are
    taken as they are, never summed.  A ``table`` is kept at the current levels.
    """
    stock = table_stream(spark, stock_dir, AMOUNT_MEMBER, max_files_per_trigger)
    totals = table_stream(spark, totals_dir, CHANGE_MEMBER, max_files_per_trigger)
    joined = join_sides({"total": totals, "stock": stock})
    levels = joined.select(
        *KEY, "total", F.col("stock").alias("amount"),
        combine_level(F.col("total"), F.col("stock")).alias("level"),
    )
    return start_job(levels, _levels_handler(levels_dir, None, table), checkpoint_dir, trigger, state_partitions)


def level_updates(changes: DataFrame, stock: DataFrame) -> DataFrame:
    """Total, amount and level of each key that streams of unique changes and of stock touch."""
    joined = join_sides({"change": changes, "stock": stock}, summed=("change",))
    total = F.when(F.col("change_count") > 0, wrap_int32(F.col("change_exact")))
    levels = joined.select(*KEY, total.alias("total"), F.col("stock").alias("amount"))
    return levels.withColumn("level", combine_level(F.col("total"), F.col("amount")))


def fused_levels_job(
    spark: SparkSession,
    stock_dir: Source,
    changes_dir: Source,
    totals_dir: Target,
    levels_dir: Target,
    checkpoint_dir: str,
    trigger: str | int = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    table: LevelTable | None = None,
) -> StreamingQuery:
    """One query from the stock and changes topics to totals and level topics.

    Changes are summed, stock is read as a table; each micro-batch publishes
    the touched keys' totals and levels (a null level is a tombstone).  A
    ``table`` is kept at the current levels.
    """
    carried = carried_state(spark, checkpoint_dir)
    changes = change_stream(spark, changes_dir, max_files_per_trigger, seen=carried.get("seen"))
    stock = table_stream(spark, stock_dir, AMOUNT_MEMBER, max_files_per_trigger).select(*KEY, "qty", "offset")
    changes = changes.select(*KEY, "qty", "offset")
    if carried:
        changes, stock = changes.unionByName(carried["change"]), stock.unionByName(carried["stock"])
    return start_job(
        level_updates(changes, stock), _levels_handler(levels_dir, totals_dir, table), checkpoint_dir, trigger, state_partitions)


# What a level job can take over from another: each key's total and latest stock, and the change records it has seen.
_CARRIED = {
    "change": "city string, product string, qty int, offset bigint",
    "stock": "city string, product string, qty int, offset bigint",
    "seen": "partition int, block bigint, seen binary",
}


def carry_state(spark: SparkSession, old_checkpoint: str, new_checkpoint: str) -> None:
    """Let :func:`fused_levels_job` continue with a new checkpoint from an old one's state.

    The new job may have another number of state partitions.  It reads its input from the
    beginning, but counts no record again and needs none that has been removed since.  Stop
    the old job first, and call this before the new job's first start.  The state is written
    beside the new progress and read by the new job's first micro-batch.
    """
    root = f"{new_checkpoint.rstrip('/')}/carried"
    operators = {
        op.operatorName: op.operatorId for op in spark.read.format("state-metadata").load(old_checkpoint)
        .select("operatorId", "operatorName").distinct().collect()
    }

    def state(operator: str) -> DataFrame:
        return spark.read.format("statestore").option("operatorId", operators[operator]).load(old_checkpoint)

    # The aggregates' buffers: the changes' sum and count, the latest stock value and its offset.
    buffers = state("stateStoreSave").select("key.*", "value.*")
    amount, = (name for name in buffers.columns if name.startswith("valueWith"))
    order, = (name for name in buffers.columns if name.endswith("Ordering") and name != amount)
    levels = buffers.select(
        *KEY, F.col("sum").alias("exact"), F.col("count").alias("n_changes"), F.col(amount).alias("amount"),
        F.col(order).alias("stock_offset"))
    parts = {
        "change": levels.where("n_changes > 0").select(
            *KEY, wrap_int32(F.col("exact")).alias("qty"), F.lit(None).cast("bigint").alias("offset")),
        "stock": levels.where("stock_offset IS NOT NULL").select(
            *KEY, F.col("amount").alias("qty"), F.col("stock_offset").alias("offset")),
        "seen": state("applyInPandasWithState").select("key.*", "value.groupState.seen"),
    }
    staging = f"{root}-{uuid.uuid4().hex}"
    for name, rows in parts.items():
        rows.write.parquet(f"{staging}/{name}")
    if not rename_path(spark, staging, root):
        delete_own_path(spark, staging)
        raise FileExistsError(f"{new_checkpoint} has taken over a state already")


def carried_state(spark: SparkSession, checkpoint_dir: str) -> dict[str, DataFrame]:
    """Streams of the state that :func:`carry_state` wrote for a checkpoint; empty if it didn't."""
    root = f"{checkpoint_dir.rstrip('/')}/carried"
    if not path_exists(spark, root):
        return {}
    return {
        name: spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{root}/{name}")
        for name, schema in _CARRIED.items()
    }


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_staged_levels(
    spark: SparkSession,
    changes_dir: str,
    stock_dir: str,
    totals_dir: str,
    levels_dir: str,
    checkpoints_dir: str,
    state_partitions: int | None = None,
) -> None:
    """Stage one (changes to totals), then stage two (stock plus totals to levels).

    Each stage has its own checkpoint under ``checkpoints_dir`` and can be
    restarted alone; stage two only ever sees whole published totals batches.
    """
    run_to_end(aggregate_changes_job(
        spark, changes_dir, totals_dir, f"{checkpoints_dir}/aggregate", state_partitions=state_partitions))
    run_to_end(join_stock_job(
        spark, stock_dir, totals_dir, levels_dir, f"{checkpoints_dir}/join",
        state_partitions=state_partitions))


def start_staged_levels(
    spark: SparkSession,
    changes_dir: Source,
    stock_dir: Source,
    totals_dir: Target,
    levels_dir: Target,
    checkpoints_dir: str,
    trigger: int = 10,
    totals_stream: DataFrame | None = None,
    table: LevelTable | None = None,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run both stages side by side, each with a micro-batch every ``trigger`` seconds.

    Returns the two running queries: changes to totals, then stock plus totals to
    levels.  If totals are published by a function, ``totals_stream`` reads them
    back.  Starting again with the same ``checkpoints_dir`` resumes both.
    """
    if callable(totals_dir) and totals_stream is None:
        raise ValueError("totals published by a function need totals_stream to read them back")
    totals = aggregate_changes_job(
        spark, changes_dir, totals_dir, f"{checkpoints_dir}/aggregate", trigger, state_partitions=state_partitions)
    source = totals_dir if totals_stream is None else totals_stream
    levels = join_stock_job(
        spark, stock_dir, source, levels_dir, f"{checkpoints_dir}/join", trigger,
        state_partitions=state_partitions, table=table)
    return totals, levels


def latest_values(spark: SparkSession, topic_dir: str, member: str) -> DataFrame:
    """A topic folder read as a table: per key, the latest value (null when deleted).

    Of a topic with a base, only the base and the batches since are read.
    """
    records = keyed_records(decode_records(read_topic(spark, base_and_tail(spark, topic_dir)), member))
    return latest_by_key(records).select(*KEY, F.col("qty").alias("value"), "offset")


def current_levels(spark: SparkSession, levels_dir: str) -> DataFrame:
    """Current level per key from a level topic: ``city, product, level``, no tombstones."""
    latest = latest_values(spark, levels_dir, AMOUNT_MEMBER)
    return latest.where(F.col("value").isNotNull()).select(*KEY, F.col("value").alias("level"))


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Current running total per key from a totals topic: ``city, product, total``."""
    latest = latest_values(spark, totals_dir, CHANGE_MEMBER)
    return latest.where(F.col("value").isNotNull()).select(*KEY, F.col("value").alias("total"))


def publish_current_levels(
    spark: SparkSession, levels_dir: str, table_dir: str, name: str, version: int
) -> DataFrame:
    """Snapshot the current levels as version ``version`` of a named table."""
    path = publish_table(current_levels(spark, levels_dir), table_dir, version, name)
    return spark.read.parquet(path)


def state_report(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Rows a job's state holds per operator and state partition, empty partitions included.

    For a job that sums changes, ``applyInPandasWithState`` keeps one bitmap for every 32,768
    offsets and ``stateStoreSave`` one row per key.  Partitions that outgrow their executors'
    disks call for more ``state_partitions``: see :func:`carry_state`.
    """
    operators = (
        spark.read.format("state-metadata").load(checkpoint_dir)
        .select("operatorId", "operatorName", "numPartitions").distinct().collect()
    )
    reports = []
    for op in operators:
        rows = spark.read.format("statestore").option("operatorId", op.operatorId).load(checkpoint_dir)
        counts = rows.groupBy("partition_id").agg(F.count("*").alias("n_rows"))
        reports.append(
            spark.range(op.numPartitions).select(F.col("id").cast("int").alias("partition_id"))
            .join(counts, "partition_id", "left")
            .select(F.lit(op.operatorName).alias("operator"), F.col("partition_id").alias("state_partition"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        )
    return reduce(DataFrame.unionByName, reports)
