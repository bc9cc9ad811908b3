"""Spark plans against the same results stated as DuckDB SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from helpers import assert_same_rows, rows

from stockflow.plans import quality

CASES = [
    (quality.partition_offsets_summary, quality.PARTITION_OFFSETS_SQL),
    (quality.late_record_report, quality.LATE_RECORDS_SQL),
    (quality.duplicate_delivery_report, quality.DUPLICATE_DELIVERIES_SQL),
]


def _duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in ("change_records", "stock_records", "total_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("plan,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_duckdb_sql(spark, data_dir, plan, sql):
    assert_same_rows(rows(plan(spark, data_dir)), _duckdb_rows(data_dir, sql))
