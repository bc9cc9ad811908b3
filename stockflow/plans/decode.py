"""Batch plans that read, decode, classify and re-encode topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from stockflow.functions.declared_json import decode_declared
from stockflow.functions.json_codec import encode_int_value, encode_key
from stockflow.operators.records import (
    AMOUNT_MEMBER,
    decode_records,
    keyed_records,
    unique_records,
    with_status,
)
from stockflow.plans.inputs import MEMBER_OF, decoded, raw_records
from stockflow.session import work_dir
from stockflow.sources.topics import (
    CHANGE_RECORDS,
    STOCK_RECORDS,
    TOPIC_SCHEMA,
    TOTAL_RECORDS,
)

ALL_TABLES = (CHANGE_RECORDS, STOCK_RECORDS, TOTAL_RECORDS)
# Topics read as tables: a tombstone or an undecodable value deletes the key.
TABLE_TOPICS = (STOCK_RECORDS, TOTAL_RECORDS)


def read_topic_records(spark: SparkSession, data_dir: str, table: str = CHANGE_RECORDS) -> DataFrame:
    """Raw records of a topic table, one row per (partition, offset).

    Bytes pass through unchanged; replayed deliveries collapse into one row.
    """
    raw = raw_records(spark, data_dir, table)
    return raw.dropDuplicates(["partition", "offset"]).select(*TOPIC_SCHEMA.fieldNames())


def decode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records as typed rows; null where the key or change does not decode."""
    rows = unique_records(decoded(spark, data_dir, CHANGE_RECORDS))
    return rows.select(
        "partition", "offset", "timestamp", "city", "product", F.col("qty").alias("change")
    )


# Members that aren't nullable are required.
CHANGE_KEY = StructType([
    StructField("city", StringType(), nullable=False),
    StructField("product", StringType(), nullable=False),
    StructField("store", IntegerType()),
])
CHANGE_VALUE = StructType([
    StructField("change", IntegerType(), nullable=False), StructField("note", StringType()),
])


def decode_declared_types(
    spark: SparkSession, data_dir: str, key: StructType = CHANGE_KEY, value: StructType = CHANGE_VALUE
) -> DataFrame:
    """Change records with the key and value members that the caller declares.

    Key and value each decode as a whole or not at all (see
    :mod:`stockflow.functions.declared_json`).  By default these are the members
    of every change with the optional store number and note.
    """
    raw = raw_records(spark, data_dir, CHANGE_RECORDS).select("partition", "offset", "key", "value")
    rows = decode_declared(raw.dropDuplicates(["partition", "offset"]), {"key": key, "value": value})
    return rows.select("partition", "offset", "key.*", "value.*")


def decode_stock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock records as typed rows; ``deleted`` marks a delete of the key's stock."""
    rows = unique_records(decoded(spark, data_dir, STOCK_RECORDS))
    deleted = F.when(F.col("city").isNotNull(), F.col("qty").isNull())
    return rows.select(
        "partition", "offset", "timestamp", "city", "product",
        F.col("qty").alias("amount"), deleted.alias("deleted"),
    )


def encode_stock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode stock records with a good key as compact canonical JSON bytes.

    A bad stock value deletes, so it is written as a tombstone (null value).
    """
    rows = unique_records(
        keyed_records(decoded(spark, data_dir, STOCK_RECORDS)).select(
            "partition", "offset", "city", "product", "qty"
        )
    )
    return rows.select(
        "partition", "offset",
        encode_key("city", "product").alias("key"),
        encode_int_value(AMOUNT_MEMBER, "qty").alias("value"),
    )


def _classified(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Every record of the given tables once, with its status and acceptance."""
    parts = None
    for table in tables:
        rows = unique_records(
            decoded(spark, data_dir, table).select(
                "topic", "partition", "offset", "city", "qty", "has_value"
            )
        )
        rows = with_status(rows, read_as_table=table in TABLE_TOPICS)
        parts = rows if parts is None else parts.unionByName(rows)
    return parts


def split_records(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write every record once, split by acceptance, in a single pass.

    ``out_dir/accepted=true`` holds accepted records as typed rows (decoded
    city, product and number); ``out_dir/accepted=false`` is the quarantine:
    rejected records with their raw key and value bytes and their status.
    """
    parts = None
    for table in ALL_TABLES:
        raw = raw_records(spark, data_dir, table)
        rows = decode_records(raw, MEMBER_OF[table], keep=("key", "value"))
        rows = with_status(rows, read_as_table=table in TABLE_TOPICS)
        ok = F.col("accepted")
        rows = rows.select(
            "topic", "partition", "offset", "timestamp", "status",
            F.when(ok, F.col("city")).alias("city"),
            F.when(ok, F.col("product")).alias("product"),
            F.when(ok, F.col("qty")).alias("qty"),
            F.when(~ok, F.col("key")).alias("key"),
            F.when(~ok, F.col("value")).alias("value"),
            "accepted",
        )
        parts = rows if parts is None else parts.unionByName(rows)
    # Copies of one record are identical, so a distinct keeps one of each.
    parts.distinct().write.partitionBy("accepted").parquet(out_dir)
    return out_dir


def filter_invalid_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status and acceptance of every record of the three topics.

    The records are first written split into accepted rows and a quarantine
    (see :func:`split_records`, into ``out_dir`` or a fresh folder under the
    checkpoint root); the status table is read back from what was written.
    """
    out_dir = split_records(spark, data_dir, out_dir or work_dir(spark, "split-records"))
    written = spark.read.parquet(out_dir)
    # Partition discovery reads the folder values back as text.
    return written.select(
        "topic", "partition", "offset", "status", F.col("accepted").cast("boolean").alias("accepted")
    )


def record_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and decode status, with the status's share of the topic."""
    counts = _classified(spark, data_dir).groupBy("topic", "status").agg(
        F.count("*").alias("n_records")
    )
    # At most four statuses per topic, so the per-topic window is tiny.
    per_topic = F.sum("n_records").over(Window.partitionBy("topic"))
    return counts.withColumn("share", F.col("n_records") / per_topic)
