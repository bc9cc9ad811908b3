"""Replay removal in streams and decoding: cheap for ordinary records, exact for the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockflow.functions.json_codec import canonical_int_text
from stockflow.operators.records import decode_records
from stockflow.streaming.jobs import run_to_end

SCHEMA = "partition int, offset bigint, timestamp timestamp, city string, qty int"


def test_unusual_numbers_are_left_to_the_parser(spark):
    texts = {"5": 5, "-7": -7, "-0": 0, "2147483647": 2147483647, "2147483648": None, "007": None, "+5": None, " 5": 5}
    values = spark.createDataFrame([(n, '{"change":%s}' % n) for n in texts], "n string, text string")
    fast = {r.n for r in values.where(canonical_int_text(F.col("text"), "change").isNotNull()).collect()}
    assert fast == {"5", "-7", "2147483647"}
    records = values.selectExpr(
        "cast(n as binary) key", "cast(text as binary) value", "'t' topic", "0 partition", "0L offset",
        "timestamp_seconds(0) timestamp")
    decoded = decode_records(records, "change", keep=("key",)).collect()
    assert {bytes(r.key).decode(): r.qty for r in decoded} == texts
