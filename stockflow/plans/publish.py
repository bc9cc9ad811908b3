"""Batch jobs that write topics and tables: compaction, level topics, level state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from stockflow.operators.tables import join_sides
from stockflow.plans.inputs import raw_records
from stockflow.plans.levels import batch_stock_levels
from stockflow.session import reliable_checkpoint, work_dir
from stockflow.sources.sink import (
    base_and_tail,
    batch_number,
    child_names,
    delete_own_path,
    path_exists,
    publish_batch,
    rename_path,
)
from stockflow.sources.topics import CHANGE_RECORDS, LEVELS_TOPIC, STOCK_RECORDS, read_topic

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def compact_topic(records: DataFrame, member: str) -> DataFrame:
    """Latest record per decoded key, copied unchanged, tombstones kept.

    Keys are compared after decoding, so key bytes that differ but decode to
    the same city and product count as one key.  Records whose key does not
    decode are dropped.  ``max_by`` of the whole record keeps the map-side
    partial aggregation, so a hot key is reduced before the shuffle.
    """
    decoded = keyed_records(decode_records(records, member, keep=("key", "value")))
    latest = decoded.groupBy(*KEY).agg(
        F.max_by(F.struct(*RECORD_COLUMNS), "offset").alias("r")
    )
    return latest.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS])


def compact_stock_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the stock topic to its latest record per key into a new folder.

    Returns the compacted records read back from ``out_dir`` (a fresh folder
    under the checkpoint root when not given).
    """
    out_dir = out_dir or work_dir(spark, "compacted-stock")
    compacted = compact_topic(raw_records(spark, data_dir, STOCK_RECORDS), AMOUNT_MEMBER)
    compacted.write.parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        *KEY, "key", "value", "partition", "offset", "timestamp"
    )


def compact_level_topic(spark: SparkSession, topic_dir: str, out_dir: str) -> DataFrame:
    """Compact a level topic to the last record per key in a new folder, tombstones kept.

    The folder appears whole or not at all and is a topic itself, so current levels
    can be read from it (``streaming.jobs.current_levels``) instead of the whole log.
    Returns ``city, product, key, value``.
    """
    staging = f"{out_dir.rstrip('/')}-staging-{uuid.uuid4().hex}"
    compact_topic(read_topic(spark, topic_dir), AMOUNT_MEMBER).write.parquet(staging)
    if not rename_path(spark, staging, out_dir):
        delete_own_path(spark, staging)
        raise FileExistsError(f"{out_dir} already holds a topic")
    return spark.read.parquet(out_dir).select(*KEY, "key", "value")


def renew_base(spark: SparkSession, topic_dir: str, member: str = AMOUNT_MEMBER) -> bool:
    """Give a published topic a new base: the last record per key of all batches so far.

    It is made from the old base and the batches since, and ``streaming.jobs.current_levels`` and
    ``current_totals`` then read it in place of those batches.  The log itself stays as it is, for
    readers that want every record.  May run beside the job that publishes.  Returns false if
    no batch is newer than the base.  Old bases stay until the caller removes them.
    """
    topic_dir = topic_dir.rstrip("/")
    if any(not name.startswith(("batch-", "_", ".")) for name in child_names(spark, topic_dir, "*")):
        raise ValueError(f"{topic_dir} holds records outside of published batches")
    numbers = [batch_number(name) for name in child_names(spark, topic_dir, "batch-*")]
    if not numbers:
        return False
    base = f"{topic_dir}/_bases/through-{max(numbers):012d}"
    if path_exists(spark, base):
        return False
    staging = f"{topic_dir}/_staging/base-{uuid.uuid4().hex}"
    compact_topic(read_topic(spark, base_and_tail(spark, topic_dir)), member).write.parquet(staging)
    if rename_path(spark, staging, base):
        return True
    delete_own_path(spark, staging)
    return False


def level_records(levels: DataFrame) -> DataFrame:
    """Levels as compact JSON ``key, value`` records."""
    return levels.select(
        encode_key("city", "product").alias("key"),
        encode_int_value(AMOUNT_MEMBER, "level").alias("value"),
    )


def write_keyed_topic(
    spark: SparkSession, data_dir: str, topic_dir: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Publish current stock levels as one whole batch of a keyed JSON topic.

    The batch is published atomically and a batch id already present is
    skipped, so repeating the write adds nothing.  Returns the topic's
    records read back: ``key, value, partition``.
    """
    topic_dir = topic_dir or work_dir(spark, "levels-topic")
    records = level_records(batch_stock_levels(spark, data_dir))
    publish_batch(records, topic_dir, LEVELS_TOPIC, batch_id)
    return read_topic(spark, topic_dir).select("key", "value", "partition")


def roll_up_topic(records: DataFrame, cutoff: str, topic_dir: str) -> DataFrame:
    """Replace a changes topic's records before ``cutoff`` by one balance per key, in a new folder.

    Later records are copied unchanged, bad ones included.  A balance takes key
    bytes and position from the key's last replaced record, and its value is
    the wrapped sum of the replaced changes.  Replayed copies count once.  The
    new topic appears in ``topic_dir`` whole or not at all.
    """
    spark = records.sparkSession
    old = F.col("timestamp") < F.to_timestamp(F.lit(cutoff))
    changes = valid_changes(decode_records(records.where(old), CHANGE_MEMBER, keep=("key",)))
    last = F.max_by(F.struct("partition", "offset", "timestamp", "topic", "key"), "offset")
    balances = changes.dropDuplicates(["partition", "offset"]).groupBy(*KEY).agg(
        last.alias("last"), wrap_int32(F.sum(F.col("qty").cast("bigint"))).alias("balance")
    ).select("last.*", encode_int_value(CHANGE_MEMBER, "balance").alias("value"))
    kept = records.where(~old).dropDuplicates(["partition", "offset"])
    staging = f"{topic_dir.rstrip('/')}-staging-{uuid.uuid4().hex}"
    kept.select(*RECORD_COLUMNS).unionByName(balances.select(*RECORD_COLUMNS)).write.parquet(staging)
    if not rename_path(spark, staging, topic_dir):
        delete_own_path(spark, staging)
        raise FileExistsError(f"{topic_dir} already holds a topic")
    return read_topic(spark, topic_dir)


ROLL_UP_CUTOFF = "2026-03-16T00:00:00Z"


def job_roll_up_changes(
    spark: SparkSession, data_dir: str, cutoff: str = ROLL_UP_CUTOFF, topic_dir: str | None = None
) -> DataFrame:
    """A shorter changes topic that gives the same totals: one opening balance per key."""
    topic_dir = topic_dir or work_dir(spark, "rolled-up-changes")
    rolled = roll_up_topic(raw_records(spark, data_dir, CHANGE_RECORDS), cutoff, topic_dir)
    return rolled.select("partition", "offset", "timestamp", "key", "value")


# The level state is a folder of numbered versions.  Each adds one row per key its
# batch touched, and the ids of the change records it applied.
STATE_SCHEMA = "city string, product string, total int, n_changes bigint, stock_offset bigint, amount int"


def _versions(spark: SparkSession, state_dir: str, part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/v-*/{part}")


def _version_path(state_dir: str, version: int) -> str:
    return f"{state_dir.rstrip('/')}/v-{version:012d}"


def _save_version(spark: SparkSession, state_dir: str, version: int, levels: DataFrame, ids: DataFrame) -> None:
    """Write levels and applied ids, then show both with one rename."""
    staging = f"{state_dir.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    levels.write.parquet(f"{staging}/levels")
    # Files that cover narrow offset ranges let later batches skip most of the ids.
    ids.repartitionByRange("offset").sortWithinPartitions("offset").write.parquet(f"{staging}/applied")
    if not rename_path(spark, staging, _version_path(state_dir, version)):
        delete_own_path(spark, staging)
        raise FileExistsError(f"another job has written version {version} of {state_dir}")


def _merged_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per key over all versions: totals add up, the latest stock record counts."""
    return _versions(spark, state_dir, "levels", STATE_SCHEMA).groupBy(*KEY).agg(
        wrap_int32(F.sum(F.col("total").cast("bigint"))).alias("total"),
        F.sum("n_changes").alias("n_changes"),
        F.max("stock_offset").alias("stock_offset"),
        F.max_by("amount", "stock_offset").alias("amount"),
    )


def upsert_level_state(changes: DataFrame, stock: DataFrame, state_dir: str) -> None:
    """Merge a batch of records into the saved per-key state; the first batch creates it.

    ``changes``: unique valid change records; ``stock``: keyed stock records.
    Only rows of touched keys are written.  Changes applied before are skipped,
    and a stock record counts only if its offset is the key's largest.  Levels
    and applied ids appear together, so a batch repeated after a crash is
    counted once.
    """
    spark = changes.sparkSession
    version = 0
    while path_exists(spark, _version_path(state_dir, version)):
        version += 1
    fresh = reliable_checkpoint(changes.select(*KEY, "qty", "partition", "offset"))
    if version:
        low, high = fresh.agg(F.min("offset"), F.max("offset")).first()
        applied = _versions(spark, state_dir, "applied", "partition int, offset bigint")
        applied = applied.where(F.col("offset").between(low, high))
        fresh = fresh.join(applied, ["partition", "offset"], "left_anti")
    joined = join_sides({"change": fresh, "stock": stock}, summed=("change",))
    levels = joined.select(
        *KEY,
        F.when(F.col("change_count") > 0, wrap_int32(F.col("change_exact"))).alias("total"),
        F.col("change_count").alias("n_changes"), "stock_offset", F.col("stock").alias("amount"),
    )
    _save_version(spark, state_dir, version, levels, fresh.select("partition", "offset"))


def compact_level_state(spark: SparkSession, state_dir: str, new_dir: str) -> None:
    """Fold all versions of a level state into the first version of a new folder."""
    applied = _versions(spark, state_dir, "applied", "partition int, offset bigint")
    _save_version(spark, new_dir, 0, _merged_state(spark, state_dir), applied)


def read_level_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The saved state shown as levels: ``city, product, total, amount, level``."""
    state = _merged_state(spark, state_dir)
    return state.where(F.col("total").isNotNull() | F.col("amount").isNotNull()).select(
        *KEY, "total", "amount", combine_level(F.col("total"), F.col("amount")).alias("level")
    )
