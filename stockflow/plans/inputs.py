"""Loaders shared by the batch plans: read a topic table and decode it.

Each loader projects only the columns a plan needs, so the Parquet scan reads
just those columns and the replay-removing shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.records import (
    AMOUNT_MEMBER,
    CHANGE_MEMBER,
    decode_records,
    keyed_records,
    unique_records,
    valid_changes,
)
from stockflow.sources.topics import (
    CHANGE_RECORDS,
    STOCK_RECORDS,
    TOTAL_RECORDS,
    read_topic,
    table_path,
)

# Value member holding the number in each topic table.
MEMBER_OF = {
    CHANGE_RECORDS: CHANGE_MEMBER,
    STOCK_RECORDS: AMOUNT_MEMBER,
    TOTAL_RECORDS: CHANGE_MEMBER,
}


def raw_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Raw records of one topic table, read with the declared schema."""
    return read_topic(spark, table_path(data_dir, table))


def decoded(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Decoded records of one topic table (replayed copies still present)."""
    return decode_records(raw_records(spark, data_dir, table), MEMBER_OF[table])


def unique_changes(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("city", "product", "qty"),
    where=None,
) -> DataFrame:
    """Valid change records, each record once, with ``partition, offset`` and ``columns``.

    ``where`` is an optional filter on the raw columns (for example a
    timestamp cutoff), applied before decoding so it reaches the scan.
    """
    raw = raw_records(spark, data_dir, CHANGE_RECORDS)
    if where is not None:
        raw = raw.where(where)
    changes = valid_changes(decode_records(raw, CHANGE_MEMBER))
    cols = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
    return unique_records(changes.select(*cols))


def table_records(spark: SparkSession, data_dir: str, table: str, where=None) -> DataFrame:
    """Keyed records of a topic read as a table (stock or running totals).

    Replayed copies are kept: the latest-by-offset operators are unaffected
    by them, and skipping the removal saves a shuffle.
    """
    raw = raw_records(spark, data_dir, table)
    if where is not None:
        raw = raw.where(where)
    return keyed_records(decode_records(raw, MEMBER_OF[table]))


def before(cutoff: str):
    """Filter on records stamped strictly before an ISO-8601 UTC instant."""
    return F.col("timestamp") < F.to_timestamp(F.lit(cutoff))
