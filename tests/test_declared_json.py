"""Decoding and encoding by a declared schema.  All records are made up for the test."""

from __future__ import annotations

import model
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, rows
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from test_records import VALUE_CASES

from stockflow.functions.declared_json import decode_declared, encode_declared, plain_values
from stockflow.plans.decode import decode_declared_types

SCHEMA = StructType([
    StructField("id", IntegerType(), nullable=False), StructField("note", StringType()),
    StructField("price", DecimalType(9, 2)), StructField("ok", BooleanType()), StructField("ratio", DoubleType()),
    StructField("tags", ArrayType(StringType())),
    StructField("place", StructType([
        StructField("x", IntegerType(), nullable=False), StructField("names", ArrayType(StringType()))])),
])
FULL = (b'{"id":7,"note":"\\u00e9 \\" ","price":"1.50","ok":true,"ratio":2e-1,"tags":["a",null],'
        b'"place":{"x":1,"names":[]},"more":[1]}')


def _decode(spark, texts, schema=SCHEMA):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, value binary")
    return decode_declared(df, {"value": schema})


@pytest.mark.parametrize(("text", "want"), [
    (b'{"id":1}', {"id": 1}), (b'{"id":"2","note":null}', {"id": 2}), (b'{"id":1,"id":3.0}', {"id": 3}),
    (b'{"note":"x"}', None), (b'{"id":null}', None), (b'{"id":1,"note":5}', None), (b'{"id":1,"ok":"true"}', None),
    (b'{"id":1,"tags":"a"}', None), (b'{"id":1,"tags":[1]}', None), (b'{"id":1,"place":{}}', None),
    (b'{"id":1,"place":{"x":2}}', {"id": 1, "place": {"x": 2, "names": None}}), (b'{"id":1,"place":[]}', None),
    (b'{"id":1,"place":{"x":2,"x":3}}', {"id": 1, "place": {"x": 3, "names": None}}),
    (b'{"id":1} x', None), (b'[{"id":1}]', None), (b"null", None), (b"", None), (None, None),
])
def test_decodes_whole_or_not_at_all(spark, text, want):
    got = _decode(spark, [text]).first()["value"]
    assert (got and {k: v for k, v in got.asDict(True).items() if v is not None}) == want


def test_round_trip_keeps_every_declared_member(spark):
    once = _decode(spark, [FULL])
    row = once.first()["value"].asDict(True)
    assert (row["note"], str(row["price"]), row["tags"], row["place"]) == ('é " ', "1.50", ["a", None], {"x": 1, "names": []})
    again = decode_declared(once.select("i", encode_declared("value", SCHEMA).alias("value")), {"value": SCHEMA})
    assert again.first()["value"] == once.first()["value"]


def test_whole_numbers_are_read_as_in_change_records(spark):
    schema = StructType([StructField("change", IntegerType(), nullable=False)])
    got = _decode(spark, [value for value, _ in VALUE_CASES], schema).orderBy("i").select(F.col("value.change")).collect()
    assert [r.change for r in got] == [want for _, want in VALUE_CASES]


@pytest.mark.parametrize(("text", "plain", "want"), [
    ('{"id":7,"note":"a b"}', True, (7, "a b")), ('{ "id" : -7 , "note" : "" }\n', True, (-7, "")), ('{"id":7}', True, (7, None)),
    ('{"id":07}', False, None), ('{"id":7,}', False, None), ('{"id":7 "note":"a"}', False, None), ('{"id":7} x', False, None),
    ('{"id":7,"note":"a\\n"}', False, (7, "a\n")), ('{"note":"a","id":7}', False, (7, "a")), ('{"id":7,"note":null}', False, (7, None)),
    ('{"id":2147483648}', False, None), ('\x01"7\x01"a', False, None), ('{"id":7,"note":"a\x01"}', False, None),
])
def test_plain_texts_are_read_without_a_parse(spark, text, plain, want):
    schema = StructType([StructField("id", IntegerType(), nullable=False), StructField("note", StringType())])
    values = spark.createDataFrame([(text,)], "t string").select(plain_values(F.col("t"), schema))
    assert (values.first()[0] is not None) == plain
    got = _decode(spark, [text.encode()], schema).first()["value"]
    assert (got and tuple(got)) == want


def test_change_records_equal_the_model(spark, data_dir):
    def optional(text, member, read):
        """Whether the member is absent, null or readable, and its value."""
        raw = (model.parse_object(text) or {}).get(member)
        value = None if raw is None else read(text, raw)
        return raw is None or value is not None, value

    want = {}
    for r in pq.read_table(f"{data_dir}/change_records.parquet").to_pylist():
        city, product = model.decode_key(r["key"])
        fits, store = optional(r["key"], "store", lambda text, _: model.decode_number(text, "store"))
        key = (city, product, store) if city is not None and fits else (None,) * 3
        change = model.decode_number(r["value"], "change")
        fits, note = optional(r["value"], "note", lambda _, raw: raw if isinstance(raw, str) else None)
        value = (change, note) if change is not None and fits else (None,) * 2
        want[r["partition"], r["offset"]] = key + value
    assert_same_rows(rows(decode_declared_types(spark, data_dir)), [k + v for k, v in want.items()])
