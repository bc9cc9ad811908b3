"""Inventory rules on small hand-made topics, with the expected values written out.

All records here are made up for the tests.  Each scenario uses its own keys,
so one set of topic tables covers them all; ``seq`` is log order and also
sets the timestamp, so the histories follow it.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import rows

from stockflow.plans import history, levels
from stockflow.session import local_path, work_dir
from stockflow.sources.sink import ensure_dir
from stockflow.streaming import jobs

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TOPICS = {"change_records": "inventory.changes", "stock_records": "inventory.stock",
          "total_records": "inventory.totals"}


def key(city, product, reverse=False):
    pairs = [("product", product), ("city", city)] if reverse else [("city", city), ("product", product)]
    return json.dumps(dict(pairs), ensure_ascii=False).encode()


def change(n):
    return json.dumps({"change": n}).encode()


def amount(n):
    return json.dumps({"amount": n}).encode()


# (table, key bytes, value bytes) in log order.
LOG = [
    # A sum per key; then keys with stock and changes, stock only, and changes only.
    ("change_records", key("Aldby", "lamp"), change(14)),
    ("change_records", key("Aldby", "lamp"), change(-6)),
    ("change_records", key("Corlee", "rope"), change(-3)),
    ("stock_records", key("Denford", "tea"), amount(30)),
    ("change_records", key("Denford", "tea"), change(-12)),
    ("stock_records", key("Denford", "salt"), amount(25)),
    ("change_records", key("Denford", "salt"), change(9)),
    ("stock_records", key("Fenwick", "flour"), amount(70)),
    ("change_records", key("Glanton", "jam"), change(16)),
    # Identical changes both count.
    ("change_records", key("R1", "p"), change(5)),
    ("change_records", key("R1", "p"), change(5)),
    # A new stock count does not reset the changes.
    ("stock_records", key("R3", "p"), amount(20)),
    ("change_records", key("R3", "p"), change(-19)),
    ("stock_records", key("R3", "p"), amount(50)),
    # Zero and negative levels are ordinary.
    ("change_records", key("R4", "p"), change(5)),
    ("change_records", key("R4", "p"), change(-5)),
    ("change_records", key("R4", "p"), change(-1)),
    # A malformed change is skipped; a key without product gives nothing.
    ("change_records", key("R7", "p"), change(5)),
    ("change_records", key("R7", "p"), b'{"change":"oops"'),
    ("change_records", key("R7", "p"), change(1)),
    ("change_records", b'{"city":"R8"}', change(5)),
    # A malformed stock value deletes the stock.
    ("stock_records", key("R9", "p"), amount(20)),
    ("change_records", key("R9", "p"), change(3)),
    ("stock_records", key("R9", "p"), b"not json"),
    # A tombstone deletes; a later count brings the key back.
    ("stock_records", key("R10", "p"), amount(20)),
    ("stock_records", key("R10", "p"), None),
    ("stock_records", key("R10b", "p"), amount(20)),
    ("stock_records", key("R10b", "p"), None),
    ("stock_records", key("R10b", "p"), amount(4)),
    # 32-bit wrapping.
    ("change_records", key("R12", "p"), change(2147483647)),
    ("change_records", key("R12", "p"), change(1)),
    # Keys are kept exactly; member order does not matter.
    ("stock_records", key("Самара", "p"), amount(1)),
    ("change_records", key("Samara", "x"), change(1)),
    ("change_records", key("samara", "x"), change(1)),
    ("change_records", key("R14", "p"), change(1)),
    ("change_records", key("R14", "p", reverse=True), change(1)),
    # Running totals read as a table: the latest counts, never the sum.
    ("stock_records", key("R6", "p"), amount(10)),
    ("total_records", key("R6", "p"), change(5)),
    ("total_records", key("R6", "p"), change(8)),
]

EXPECTED_LEVELS = {
    ("Aldby", "lamp"): 8, ("Corlee", "rope"): -3, ("Denford", "tea"): 18,
    ("Denford", "salt"): 34, ("Fenwick", "flour"): 70, ("Glanton", "jam"): 16,
    ("R1", "p"): 10, ("R3", "p"): 31, ("R4", "p"): -1, ("R7", "p"): 6, ("R9", "p"): 3,
    ("R10b", "p"): 4, ("R12", "p"): -2147483648, ("Самара", "p"): 1,
    ("Samara", "x"): 1, ("samara", "x"): 1, ("R14", "p"): 2, ("R6", "p"): 10,
}


@pytest.fixture(scope="module")
def rules_dir(spark):
    root = local_path(work_dir(spark, "rules"))
    import os

    os.makedirs(root)
    for table, topic in TOPICS.items():
        records = [(seq, k, v) for seq, (t, k, v) in enumerate(LOG) if t == table]
        pq.write_table(pa.table({
            "key": pa.array([k for _, k, _ in records], pa.binary()),
            "value": pa.array([v for _, _, v in records], pa.binary()),
            "topic": [topic] * len(records),
            "partition": pa.array([0] * len(records), pa.int32()),
            "offset": pa.array([seq for seq, _, _ in records], pa.int64()),
            "timestamp": pa.array([BASE + dt.timedelta(minutes=seq) for seq, _, _ in records],
                                  pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(records), pa.int32()),
        }), f"{root}/{table}.parquet")
    return root


def test_levels(spark, rules_dir):
    got = {(c, p): lv for c, p, _, _, lv in rows(levels.batch_stock_levels(spark, rules_dir))}
    assert got == EXPECTED_LEVELS


def test_join_reads_totals_as_a_table(spark, rules_dir):
    got = {(c, p): (t, a, lv) for c, p, t, a, lv in rows(levels.table_full_outer_join(spark, rules_dir))}
    assert got[("R6", "p")] == (8, 10, 18)
    # Keys with stock only keep their amount; deleted stock leaves no row.
    assert got[("R3", "p")] == (None, 50, 50)
    assert got[("R10b", "p")] == (None, 4, 4)
    assert ("R9", "p") not in got and ("R10", "p") not in got


def test_level_history(spark, rules_dir):
    out = rows(history.stock_level_changelog(spark, rules_dir))
    by_key = {}
    for _, _, offset, _, city, product, level in sorted(out, key=lambda r: r[2]):
        by_key.setdefault((city, product), []).append(level)
    assert by_key[("R1", "p")] == [5, 10]
    assert by_key[("R3", "p")] == [20, 1, 31]
    assert by_key[("R4", "p")] == [5, 0, -1]
    assert by_key[("R7", "p")] == [5, 6]
    assert ("R8", "p") not in by_key
    assert by_key[("R9", "p")] == [20, 23, 3]
    assert by_key[("R10", "p")] == [20, None]
    assert by_key[("R10b", "p")] == [20, None, 4]
    assert by_key[("R12", "p")] == [2147483647, -2147483648]


def test_streaming_join_of_stock_and_changes_read_as_a_table(spark, rules_dir):
    """Stock joined with the changes topic read as a table, as a streaming job."""
    root = work_dir(spark, "rules-stream")
    stock, totals = f"{root}/stock", f"{root}/totals"
    for src, dest in (("stock_records", stock), ("change_records", totals)):
        spark.read.parquet(f"{rules_dir}/{src}.parquet").write.parquet(dest)
    lv = ensure_dir(spark, f"{root}/levels")
    jobs.run_to_end(jobs.join_stock_job(spark, stock, totals, lv, f"{root}/ck"))
    got = {(c, p): level for c, p, level in rows(jobs.current_levels(spark, lv))}
    assert got[("Denford", "tea")] == 18
    assert got[("Denford", "salt")] == 34
    assert got[("Fenwick", "flour")] == 70
    assert got[("Glanton", "jam")] == 16
    # Read as a table, only the latest change counts: 14 then -6 gives -6.
    assert got[("Aldby", "lamp")] == -6
