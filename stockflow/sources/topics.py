"""File-backed topics: folders of Parquet files holding topic records.

A topic record has the layout a topic reader delivers: ``key`` and ``value``
bytes, the ``topic`` name, the topic ``partition``, the record's ``offset``
within that partition and the producer ``timestamp``.  Reads always use the
declared schema; a file whose columns differ is an error rather than a silent
cast or a column of nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Table names of the three inventory topics inside a data folder.
CHANGE_RECORDS = "change_records"
STOCK_RECORDS = "stock_records"
TOTAL_RECORDS = "total_records"

# Topic names carried in the ``topic`` column.
CHANGES_TOPIC = "inventory.changes"
STOCK_TOPIC = "inventory.stock"
TOTALS_TOPIC = "inventory.totals"
LEVELS_TOPIC = "inventory.levels"

# Number of partitions of a topic this library writes.
TOPIC_PARTITIONS = 12


# Session setting: tasks that decode a topic, for topics stored as a few large row groups.
SCAN_PARTITIONS = "stockflow.scan.partitions"


class TopicSchemaError(ValueError):
    """Raised when topic files do not carry the declared record schema."""


def table_path(data_dir: str, table: str) -> str:
    """Path of one topic table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


# Files whose footers were already checked in this process.
_checked_files: set[str] = set()


def check_topic_files(spark: SparkSession, path: str) -> None:
    """Fail unless the files under ``path`` have the declared column types.

    Footers of all files are merged, so a file with a conflicting type fails
    the merge and a missing or retyped column is reported here.  A folder
    without new files since its last check is not read again.
    """
    listing = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    files = set(listing.inputFiles())
    if files and files <= _checked_files:
        return
    try:
        found = (
            spark.read.option("mergeSchema", "true")
            .option("recursiveFileLookup", "true")
            .parquet(path)
            .schema
        )
    except Exception as err:  # conflicting files fail the footer merge
        raise TopicSchemaError(f"topic files under {path} disagree: {err}") from err
    types = {f.name: f.dataType for f in found.fields}
    for field in TOPIC_SCHEMA.fields:
        if field.name not in types:
            raise TopicSchemaError(f"{path}: column {field.name} is missing")
        if types[field.name] != field.dataType:
            raise TopicSchemaError(
                f"{path}: column {field.name} is {types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    _checked_files.update(files)


def positioned(records: DataFrame) -> DataFrame:
    """Fail on a record without ``partition`` or ``offset``.

    Every record has both, so a null shows a file that lacks the column: merged
    footers hide that when other files of the folder have it.
    """
    return records.withColumns({
        name: F.coalesce(name, F.raise_error(F.lit(f"a topic file lacks the column {name}")).cast(kind))
        for name, kind in (("partition", "int"), ("offset", "bigint"))
    })


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic file or folder with the declared record schema.

    A topic stored as a few large row groups gives few scan tasks.  For such
    input, set ``stockflow.scan.partitions``: records are then spread over that
    many tasks by a hash of ``(partition, offset)`` before they are decoded.
    That hash also puts replayed copies together, so the replay-removing
    aggregation downstream needs no shuffle of its own.
    """
    check_topic_files(spark, path)
    df = positioned(
        spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    )
    spread = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(spread), "partition", "offset") if spread else df


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = TOPIC_SCHEMA
) -> DataFrame:
    """Streaming read of a topic folder; new files become new micro-batches.

    A file counts whatever its modification time, so restored or copied files aren't skipped.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option(
        "maxFileAge", "36500d"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return positioned(reader.parquet(path))


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream a Kafka topic with the same record layout as a topic folder.

    Needs Spark's Kafka connector on the classpath.  The streaming jobs take the
    result wherever they take a topic folder.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*TOPIC_SCHEMA.fieldNames())
    )


def kafka_publisher(bootstrap_servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A publish target for the streaming jobs that writes to a Kafka topic.

    A batch repeated after a failure is written again; its records carry the same
    totals or levels, so readers that take the latest record per key are unaffected.
    """
    return lambda records, batch_id: write_kafka(records, bootstrap_servers, topic)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key, value`` records to a Kafka topic (batch); needs the Kafka connector."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
