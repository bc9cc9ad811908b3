"""Helpers to compare DataFrames with plain-Python expectations."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, timestamps as epoch microseconds."""
    cols = [
        F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare as multisets, with a readable difference on failure."""
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:10]
    extra = list((a - e).elements())[:10]
    assert not missing and not extra, f"missing={missing} extra={extra} (|a|={len(actual)}, |e|={len(expected)})"
