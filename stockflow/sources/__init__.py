"""Topic sources and sinks."""

from stockflow.sources.topics import (
    CHANGE_RECORDS,
    CHANGES_TOPIC,
    LEVELS_TOPIC,
    STOCK_RECORDS,
    STOCK_TOPIC,
    TOPIC_PARTITIONS,
    TOPIC_SCHEMA,
    TOTAL_RECORDS,
    TOTALS_TOPIC,
    TopicSchemaError,
    check_topic_files,
    read_topic,
    read_topic_stream,
    table_path,
)

__all__ = [
    "CHANGE_RECORDS",
    "CHANGES_TOPIC",
    "LEVELS_TOPIC",
    "STOCK_RECORDS",
    "STOCK_TOPIC",
    "TOPIC_PARTITIONS",
    "TOPIC_SCHEMA",
    "TOTAL_RECORDS",
    "TOTALS_TOPIC",
    "TopicSchemaError",
    "check_topic_files",
    "read_topic",
    "read_topic_stream",
    "table_path",
]
