"""Decoding, status and re-encoding plans against the brute-force model."""

from __future__ import annotations

import json
from collections import Counter

import model
import pytest
from helpers import assert_same_rows, rows

from stockflow.operators.records import decode_records
from stockflow.plans import decode


def test_decode_change_records(spark, data_dir):
    changes = model.load(data_dir, "change_records")
    expected = [(r["partition"], r["offset"], r["ts"], r["city"], r["product"], r["qty"]) for r in changes]
    assert_same_rows(rows(decode.decode_change_records(spark, data_dir)), expected)


def test_decode_stock_records(spark, data_dir):
    stock = model.load(data_dir, "stock_records")
    expected = [
        (r["partition"], r["offset"], r["ts"], r["city"], r["product"], r["qty"],
         None if r["city"] is None else r["qty"] is None)
        for r in stock
    ]
    assert_same_rows(rows(decode.decode_stock_records(spark, data_dir)), expected)


def test_read_topic_records(spark, data_dir):
    raw = model.raw_rows(data_dir, "change_records")
    unique = {(r["partition"], r["offset"]): r for r in raw}
    expected = [
        (r["key"], r["value"], r["topic"], r["partition"], r["offset"], model.micros(r["timestamp"]))
        for r in unique.values()
    ]
    actual = [tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in row)
              for row in rows(decode.read_topic_records(spark, data_dir))]
    assert_same_rows(actual, expected)


def test_status_and_summary(spark, data_dir):
    expected, counts = [], Counter()
    for table in ("change_records", "stock_records", "total_records"):
        for r in model.load(data_dir, table):
            s, ok = model.status(r, table != "change_records")
            expected.append((r["topic"], r["partition"], r["offset"], s, ok))
            counts[(r["topic"], s)] += 1
    assert_same_rows(rows(decode.filter_invalid_records(spark, data_dir)), expected)
    totals = Counter()
    for (topic, _), n in counts.items():
        totals[topic] += n
    summary = rows(decode.record_status_summary(spark, data_dir))
    assert_same_rows([r[:3] for r in summary], [(t, s, n) for (t, s), n in counts.items()])
    for topic, status, n, share in summary:
        assert share == pytest.approx(n / totals[topic])


def test_encode_stock_records_round_trip(spark, data_dir):
    stock = [r for r in model.load(data_dir, "stock_records") if r["city"] is not None]
    out = rows(decode.encode_stock_records(spark, data_dir))
    by_id = {(p, o): (bytes(k), None if v is None else bytes(v)) for p, o, k, v in out}
    assert len(by_id) == len(out) == len(stock)
    for r in stock:
        key, value = by_id[(r["partition"], r["offset"])]
        assert model.decode_key(key) == (r["city"], r["product"])
        assert key == ('{"city":%s,"product":%s}' % (
            json.dumps(r["city"], ensure_ascii=False), json.dumps(r["product"], ensure_ascii=False)
        )).encode() or any(ord(c) < 32 for c in r["city"] + r["product"])
        if r["qty"] is None:
            assert value is None
        else:
            assert value == b'{"amount":%d}' % r["qty"]


# Made-up values covering the JSON decoding rules, with the number each must give.
VALUE_CASES = [
    (b'{"change":5}]x}', None), (b'{"change":5.0000000000000000001}', None), (b'{"change":1e-30}', None),
    (b'{"change":5}', 5), (b'{"change":"5"}', 5), (b'{"change":5.0}', 5), (b'{"change":1e2}', 100),
    (b'{"change":0.5e1}', 5), (b'{"change":1,"change":2}', 2), (b'{"change":5.5}', None),
    (b'{"change":2147483648}', None), (b'{"change":-2147483648}', -2147483648), (b'{"change":true}', None),
    (b'{"change":null}', None), (b"{}", None), (b'{"Change":5}', None), (b'[{"change":5}]', None),
    (b"null", None), (b"oops", None), (b"", None), (b"{'change':5}", None), (b'{"change":5} x', None),
    (b'{"change":5}] x', None), (b' {"change": 5 }\n', 5), (b'{"change":\xff\xfe}', None),
    (b'{"change":{"a":1}}', None), (b'{"change":[1]}', None), (b'{"change":NaN}', None), (None, None),
    (b'{"change":5}}', None), (b'{"change":5,"note":"x y"}', 5), (b'{"change":05}', None),
    (b'{"change":"abc"}', None), (b'{"change":1e400}', None), (b'{"change":"-1"}', -1),
    (b'{"change":-0}', 0), (b'{"change":00}', None), (b'{"change":-}', None), (b'{"change":}', None),
    (b'{"change":2147483647}', 2147483647), (b'{"change":99999999999999999999}', None),
    (b'{"change":1}x}', None), (b'{"change":+1}', None), (b'{"change": 1}', 1),
    # Long numbers: only the digits of the object's own last member count.
    (b'{"change":5,"extra":{"change":0.12345678901234567}}', 5), (b'{"change":5.0000000000000000001,"change":5}', 5),
    (b'{"change":5,"change":5.0000000000000000001}', None), (b'{"change":5.0000000000000000000000}', 5),
    (b'{"extra":[1.00000000000000000001],"change":7.00000000000000000000}', 7), (b'{"change":00000000000000000005}', None),
    (b'{"note":"a \\" 1234567890.1234567890","change":8}', 8), (b'{"change":5.00000000000000000000e0}', 5),
    (b'{"change":5.00000000000000000000x}', None), (b'{"change":-0.000000000000000000001}', None),
    (b'{"note":"' + b'\\n' * 20000 + b'","change":9.000000000000000000}', 9),
]

# Made-up keys covering the key rules, with the (city, product) each must give.
KEY_CASES = [
    (b'{"city":"A","product":"p"}', ("A", "p")),
    (b'{"product":"p","city":"A"}', ("A", "p")),
    (b'{ "city" : "A" , "product" : "p" , "store": 17 }', ("A", "p")),
    (b'{"city":"Ostz\\u00e9by","product":"p"}', ("Ostzéby", "p")),
    (b'{"city":"X","product":"p","city":"B"}', ("B", "p")),
    (b'{"city":" a ","product":"P"}', (" a ", "P")),
    (b'{"city":"Venz\xe9mere","product":"p"}', ("Venz�mere", "p")),
    (b'{"city":848,"product":"p"}', (None, None)),
    (b'{"city":null,"product":"p"}', (None, None)),
    (b'{"city":"A"}', (None, None)),
    (b'{"city":"A","product":"p"', (None, None)),
    (b"A|p", (None, None)),
    (b"{'city':'A','product':'p'}", (None, None)),
    (None, (None, None)),
    (b'{"city":"","product":""}', ("", "")),
    (b'{"city":"A\\"x","product":"p"}', ('A"x', "p")),
    (b'{"city":"A\\\\","product":"p"}', ("A\\", "p")),
    (b'{"city":"A","product":"p","product":"q"}', ("A", "q")),
    (b'{"city":"A","product":"p"}  ', ("A", "p")),
    (b'{"city":"A\tB","product":"p"}', (None, None)),
    (b'{"city":"A","product":"p"}}', (None, None)),
    (b'{"city":"A","product":"p"} {"city":"B","product":"q"}', (None, None)),
]


def _decode_rows(spark, pairs, member):
    data = [(k, v, "t", 0, i, None) for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    return {r["offset"]: r for r in decode_records(df, member).collect()}


def test_value_decoding_cases(spark):
    out = _decode_rows(spark, [(b'{"city":"A","product":"p"}', v) for v, _ in VALUE_CASES], "change")
    for i, (value, want) in enumerate(VALUE_CASES):
        assert out[i]["qty"] == want, value
        assert model.decode_number(value, "change") == want, value


def test_key_decoding_cases(spark):
    out = _decode_rows(spark, [(k, b'{"change":1}') for k, _ in KEY_CASES], "change")
    for i, (key, want) in enumerate(KEY_CASES):
        assert (out[i]["city"], out[i]["product"]) == want, key
        assert model.decode_key(key) == want, key


def test_split_records_quarantine(spark, data_dir):
    from stockflow.session import work_dir

    out = work_dir(spark, "split")
    decode.split_records(spark, data_dir, out)
    written = spark.read.parquet(out)
    rejected = written.where("accepted = 'false'")
    accepted = written.where("accepted = 'true'")
    assert rejected.where("city is not null or qty is not null").count() == 0
    assert accepted.where("key is not null or value is not null").count() == 0
    bad_keys = [r for r in model.load(data_dir, "change_records") if r["city"] is None]
    raw = {(r["partition"], r["offset"]): r["key"] for r in bad_keys}
    got = {(r.partition, r.offset): r.key for r in rejected.where("topic = 'inventory.changes' and status = 'bad_key'").collect()}
    assert got.keys() == raw.keys()
    assert all((None if got[k] is None else bytes(got[k])) == (None if raw[k] is None else bytes(raw[k])) for k in raw)


def test_read_fails_on_other_schema(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from stockflow.sources.topics import TopicSchemaError, read_topic

    # A made-up topic file whose offset column has the wrong type.
    table = pa.table({
        "key": pa.array([b"k"]), "value": pa.array([b"v"]), "topic": ["t"],
        "partition": pa.array([0], pa.int32()), "offset": pa.array([1], pa.int32()),
        "timestamp": pa.array([0], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, tmp_path / "bad.parquet")
    with pytest.raises(TopicSchemaError):
        read_topic(spark, str(tmp_path))
    pq.write_table(table.drop(["offset"]), tmp_path / "bad.parquet")
    with pytest.raises(TopicSchemaError):
        read_topic(spark, str(tmp_path))


def test_a_file_without_offsets_fails_in_a_mixed_folder(spark, tmp_path):
    """Merged footers hide the missing column; both kinds of read must still fail."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from stockflow.sources.topics import read_topic, read_topic_stream

    # Made-up topic files.
    table = pa.table({
        "key": pa.array([b"k"]), "value": pa.array([b"v"]), "topic": ["t"],
        "partition": pa.array([0], pa.int32()), "offset": pa.array([1], pa.int64()),
        "timestamp": pa.array([0], pa.timestamp("us", tz="UTC")),
    })
    topic = tmp_path / "topic"
    topic.mkdir()
    pq.write_table(table, topic / "good.parquet")
    assert read_topic(spark, str(topic)).count() == 1
    pq.write_table(table.drop(["offset"]), topic / "short.parquet")
    with pytest.raises(Exception, match="lacks the column offset"):
        read_topic(spark, str(topic)).collect()
    stream = read_topic_stream(spark, str(topic)).writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start()
    with pytest.raises(Exception, match="lacks the column offset"):
        stream.awaitTermination()
