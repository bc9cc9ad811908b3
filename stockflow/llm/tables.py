"""Helpers shared by the corpus operators: stored tables, joins with a checked size, running totals."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import work_dir

#: Characters that separate words, as a Java character class body.
SPACES = r"\x20\x09-\x0D"
#: Rows up to which a side of a join is sent to every executor.
BROADCAST_ROWS = 500_000
#: Whole texts sent to a Python worker at once.  Spark's own 10,000 take much memory on both sides.
TEXTS_PER_BATCH = 500
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor never sends later steps back to the texts.
    ``batch_rows`` is the number of rows that Python steps in ``df`` get at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` rows.

    A larger table is returned as it is, so the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table computed on Spark's driver, as a constant of the plan."""
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{_typed(schema)}>>")))


def _typed(schema: str) -> str:
    return ", ".join(":".join(part.split()) for part in schema.split(","))


def words_in(text: Column) -> Column:
    """Number of words, that is of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def running_total(
    df: DataFrame, group: list[str], order: list[str], amount: Column, into: str, groups: int = 1
) -> DataFrame:
    """Add the sum of ``amount`` over the rows before each row of its group.

    A group may hold most of the table: its rows are dealt to cells by a hash
    of ``order``, summed within each cell, and the cells' totals are added up in a
    second, small window.  The order within a group is therefore by cell, then by
    ``order``; it is the same on every run.  ``df`` is read twice, so pass a
    stored table; ``group`` columns must not be null.  ``groups`` is the rough
    number of even groups, which sets the number of cells.
    """
    cells = max(1, math.isqrt(df.count() // max(1, groups)))
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    keys = [*group, "_cell"]
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.sum(amount).alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn(into, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(offsets, keys)
        .withColumn(into, (F.col(into) + F.col("_before")).cast("long"))
        .drop("_cell", "_before")
    )
