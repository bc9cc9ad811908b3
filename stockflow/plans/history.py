"""Batch plans for the running-total and stock-level histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import changelog
from stockflow.operators.records import unique_records
from stockflow.plans.inputs import table_records, unique_changes
from stockflow.sources.topics import STOCK_RECORDS


def running_total_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each key right after each valid change record."""
    changes = unique_changes(spark, data_dir, columns=("timestamp", "city", "product", "qty"))
    return changelog.running_total_changelog(changes)


def stock_level_changelog(spark: SparkSession, data_dir: str, with_place: bool = False) -> DataFrame:
    """Stock level of each key after each stock update or valid change."""
    cols = ("topic", "timestamp", "city", "product", "qty")
    changes = unique_changes(spark, data_dir, columns=cols)
    stock = unique_records(
        table_records(spark, data_dir, STOCK_RECORDS).select("partition", "offset", *cols)
    )
    return changelog.stock_level_changelog(changes, stock, with_place=with_place)
