"""Audits against the brute-force model."""

from __future__ import annotations

import collections

import model
from helpers import assert_same_rows, rows

from stockflow.operators.records import unique_records
from stockflow.plans import audit
from stockflow.plans.inputs import table_records, unique_changes
from stockflow.plans.levels import compare_totals
from stockflow.session import work_dir


def test_stock_count_variance(spark, data_dir):
    booked, counts = collections.defaultdict(list), collections.defaultdict(list)
    for r in model.valid_changes(model.load(data_dir, "change_records")):
        booked[r["city"], r["product"]].append((r["ts"], r["qty"]))
    for r in model.load(data_dir, "stock_records"):
        if r["city"] is not None:
            counts[r["city"], r["product"]].append(r)
    expected = []
    for key, own in counts.items():
        own.sort(key=lambda r: (r["ts"], r["offset"]))
        for before, r in zip(own, own[1:]):
            if before["qty"] is not None and r["qty"] is not None:
                want = before["qty"] + sum(n for ts, n in booked[key] if before["ts"] <= ts < r["ts"])
                expected.append((r["partition"], r["offset"], *key, r["ts"], r["qty"], want, r["qty"] - want))
    assert_same_rows(rows(audit.stock_count_variance(spark, data_dir)), expected)
    cols = ("timestamp", "city", "product", "qty")
    stock = unique_records(table_records(spark, data_dir, "stock_records").select("partition", "offset", *cols))
    changes = unique_changes(spark, data_dir, columns=cols)
    # Many small ranges for all keys with more than 16 records, and for all keys, so that keys span several.
    for task_rows in (16, 0):
        assert_same_rows(rows(audit.count_variance(changes, stock, task_rows, blocks=60)), expected)


def test_counts_of_small_keys_take_one_shuffle(spark):
    changes = spark.range(2000).selectExpr(
        "0 partition", "id offset", "timestamp_seconds(id) timestamp", "cast(id % 50 as string) city", "'p' product", "1 qty")
    variance = audit.count_variance(changes, changes.where("offset % 7 = 0"))
    plan = variance._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1), plan


def test_a_balance_stands_for_all_changes_of_its_key(spark):
    changes = spark.createDataFrame(
        [("a", "x", 2**31 - 1, 3, 10), ("a", "x", 2, 3, 11), ("a", "y", 5, 4, 7)],
        "city string, product string, qty int, partition int, offset bigint")
    balances = audit.change_balances(changes)
    assert_same_rows(rows(balances), [("a", "x", -(2**31) + 1, 3, 11), ("a", "y", 5, 4, 7)])
    totals = changes.where("product = 'y'")
    assert_same_rows(rows(compare_totals(balances, totals)), rows(compare_totals(changes, totals)))


def test_repaired_totals_agree_with_the_changes(spark, data_dir):
    topic = work_dir(spark, "repair-test")
    got = audit.job_repair_totals(spark, data_dir, topic).collect()
    summed = {k: model.wrap(v) for k, v in model.sums(model.load(data_dir, "change_records")).items()}
    totals = model.load(data_dir, "total_records")
    published = {k: r["qty"] for k, r in model.latest(totals).items() if r["qty"] is not None}
    wrong = {k for k in {*summed, *published} if summed.get(k) != published.get(k)}
    assert {(r.city, r.product): r.published_total for r in got} == {k: published.get(k) for k in wrong} and len(got) == len(wrong)
    ends = collections.defaultdict(lambda: -1)
    for r in totals:
        ends[r["partition"]] = max(ends[r["partition"]], r["offset"])
    for r in got:
        key = r.city, r.product
        assert model.decode_key(r.key) == key and r.offset > ends[r.partition]
        assert r.value == (b'{"change":%d}' % summed[key] if key in summed else None)
    assert len({(r.partition, r.offset) for r in got}) == len(got)
    again = audit.repair_totals(unique_changes(spark, data_dir), audit.topic_table(spark, topic), topic)
    assert again.count() == 0
