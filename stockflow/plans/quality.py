"""Input-quality reports: replays, late records, offset gaps, key skew, key variants."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from stockflow.operators.records import KEY, keyed_records, unique_records
from stockflow.operators.scans import prior_max
from stockflow.plans.inputs import decoded, raw_records
from stockflow.session import reliable_checkpoint
from stockflow.sources.topics import CHANGE_RECORDS, STOCK_RECORDS, TOTAL_RECORDS, table_path

ALL_TABLES = (CHANGE_RECORDS, STOCK_RECORDS, TOTAL_RECORDS)

# Ship this module's functions to Python workers by value, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# DuckDB SQL over views named after the three tables; each states the same
# result as the Spark plan below it and serves as its independent check.
_ALL_RECORDS_SQL = """
    SELECT topic, "partition", "offset", "timestamp" FROM change_records
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM stock_records
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM total_records
"""

PARTITION_OFFSETS_SQL = f"""
WITH records AS (SELECT DISTINCT topic, "partition", "offset" FROM ({_ALL_RECORDS_SQL}))
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM records GROUP BY topic, "partition"
"""

LATE_RECORDS_SQL = f"""
WITH records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ({_ALL_RECORDS_SQL})),
scanned AS (
  SELECT *, max("timestamp") OVER (
      PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM records)
SELECT topic, "partition", count(*) AS n_records,
       count(*) FILTER (WHERE prev_max > "timestamp") AS n_late,
       coalesce(max(epoch_us(prev_max) - epoch_us("timestamp")) FILTER (WHERE prev_max > "timestamp"), 0)
         AS max_lateness_us
FROM scanned GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERIES_SQL = """
WITH rows AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM change_records
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM stock_records
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM total_records),
per_record AS (
  SELECT topic, "partition", "offset", count(*) AS n,
         count(DISTINCT (key, value, "timestamp", timestampType)) AS versions
  FROM rows GROUP BY topic, "partition", "offset")
SELECT topic, sum(n)::BIGINT AS n_rows, count(*) AS n_records, (sum(n) - count(*))::BIGINT AS n_replayed,
       count(*) FILTER (WHERE versions > 1) AS n_conflicts
FROM per_record GROUP BY topic
"""


class DuplicateConflictError(RuntimeError):
    """Raised when two deliveries of one (partition, offset) differ."""


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three topics once: table, partition, offset, timestamp."""
    parts = None
    for table in ALL_TABLES:
        rows = raw_records(spark, data_dir, table).select(
            F.lit(table).alias("table"), "topic", "partition", "offset", "timestamp"
        )
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.distinct()


def partition_offsets_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: record count, offset range and offsets missing inside it."""
    per_partition = _positions(spark, data_dir).groupBy("topic", "partition").agg(
        F.count("*").alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")
    return per_partition.withColumn("missing_offsets", missing)


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records stamped earlier than a record before them, and by how much."""
    rows = prior_max(
        _positions(spark, data_dir), ["topic", "partition"], ["offset"], "timestamp", "_prev_max"
    )
    lateness = F.unix_micros("_prev_max") - F.unix_micros("timestamp")
    late = F.col("_prev_max").isNotNull() & (lateness > 0)
    return rows.groupBy("topic", "partition").agg(
        F.count("*").alias("n_records"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).cast("bigint").alias("max_lateness_us"),
    )


def duplicate_delivery_report(
    spark: SparkSession, data_dir: str, fail_on_conflict: bool = True
) -> DataFrame:
    """Per topic: stored rows, distinct records, replays, and copies that disagree.

    Rows are counted by id first.  Only ids that occur more than once are read
    again with all columns, and compared exactly (nulls equal nulls).  With
    ``fail_on_conflict`` a conflict raises :class:`DuplicateConflictError`.
    """
    record = ["topic", "partition", "offset"]
    raw = None
    for table in ALL_TABLES:
        rows = spark.read.parquet(table_path(data_dir, table))
        raw = rows if raw is None else raw.unionByName(rows, allowMissingColumns=True)
    per_record = raw.groupBy(*record).agg(F.count("*").alias("_rows"))
    repeated = per_record.where(F.col("_rows") > 1).select(*record)
    versions = raw.join(repeated, record, "left_semi").distinct().groupBy(*record).count()
    conflicts = versions.where(F.col("count") > 1).groupBy("topic").agg(F.count("*").alias("_conflicts"))
    counts = per_record.groupBy("topic").agg(
        F.sum("_rows").alias("n_rows"), F.count("*").alias("n_records")
    )
    report = counts.join(conflicts, "topic", "left").select(
        "topic", "n_rows", "n_records", (F.col("n_rows") - F.col("n_records")).alias("n_replayed"),
        F.coalesce("_conflicts", F.lit(0).cast("bigint")).alias("n_conflicts"),
    )
    if fail_on_conflict:
        # Computed once, for the check and for the caller.
        report = reliable_checkpoint(report)
        check_no_conflicts(report)
    return report


def check_no_conflicts(report: DataFrame) -> None:
    """Raise when a duplicate-delivery report shows copies that differ."""
    bad = report.where(F.col("n_conflicts") > 0).select("topic", "n_conflicts").collect()
    if bad:
        raise DuplicateConflictError(f"copies of one record differ: {bad}")


def key_skew_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most change records and their share of all records."""
    records = unique_records(
        decoded(spark, data_dir, CHANGE_RECORDS).select("partition", "offset", "city", "product")
    )
    all_records = records.select(F.count("*")).scalar()
    per_key = records.where(F.col("city").isNotNull()).groupBy(*KEY).agg(
        F.count("*").alias("n_records")
    )
    ranked = per_key.orderBy(F.col("n_records").desc(), "city", "product").limit(top)
    # ``ranked`` holds at most ``top`` rows, so one unpartitioned window is fine.
    order = Window.orderBy(F.col("n_records").desc(), "city", "product")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        *KEY, "n_records",
        (F.col("n_records") / all_records).alias("share"),
    )


def normal_form(text: str | None) -> str | None:
    """Unicode NFC, then strip surrounding white space, then lower-case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(StringType())
def _normal_form(texts: pd.Series) -> pd.Series:
    return texts.map(normal_form)


def key_variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys that differ only in case, surrounding white space or Unicode form.

    Keys are counted first, so the Python normalization runs once per distinct
    key rather than once per record.
    """
    parts = None
    for table in (CHANGE_RECORDS, STOCK_RECORDS):
        rows = unique_records(
            keyed_records(decoded(spark, data_dir, table)).select(
                "topic", "partition", "offset", "city", "product"
            )
        )
        parts = rows if parts is None else parts.unionByName(rows)
    keys = parts.groupBy(*KEY).agg(F.count("*").alias("n_records"))
    keys = keys.select(
        *KEY, _normal_form("city").alias("norm_city"), _normal_form("product").alias("norm_product"),
        "n_records",
    )
    variants = F.count("*").over(Window.partitionBy("norm_city", "norm_product"))
    return keys.withColumn("_variants", variants).where(F.col("_variants") > 1).drop("_variants")
