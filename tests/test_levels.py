"""Level plans against the brute-force model, on the small and the odd tables."""

from __future__ import annotations

import model
from helpers import assert_same_rows, rows

from stockflow.plans import levels


def _inputs(data_dir):
    return (
        model.load(data_dir, "change_records"),
        model.load(data_dir, "stock_records"),
        model.load(data_dir, "total_records"),
    )


def test_batch_stock_levels(spark, data_dir):
    changes, stock, _ = _inputs(data_dir)
    expected = [(k[0], k[1], *v) for k, v in model.levels(changes, stock).items()]
    assert_same_rows(rows(levels.batch_stock_levels(spark, data_dir)), expected)


def test_sum_changes_by_key(spark, data_dir):
    changes, _, _ = _inputs(data_dir)
    expected = [(k[0], k[1], model.wrap(v)) for k, v in model.sums(changes).items()]
    assert_same_rows(rows(levels.sum_changes_by_key(spark, data_dir)), expected)


def test_latest_stock_by_key(spark, data_dir):
    _, stock, _ = _inputs(data_dir)
    expected = [
        (k[0], k[1], r["qty"], r["offset"]) for k, r in model.latest(stock).items() if r["qty"] is not None
    ]
    assert_same_rows(rows(levels.latest_stock_by_key(spark, data_dir)), expected)


def test_table_full_outer_join(spark, data_dir):
    _, stock, totals = _inputs(data_dir)
    expected = [(k[0], k[1], *v) for k, v in model.table_levels(totals, stock).items()]
    assert_same_rows(rows(levels.table_full_outer_join(spark, data_dir)), expected)


def test_levels_as_of_time(spark, data_dir):
    changes, stock, _ = _inputs(data_dir)
    cutoff = model.micros(model.dt.datetime(2026, 3, 16, tzinfo=model.dt.timezone.utc))
    expected = [(k[0], k[1], v[2]) for k, v in model.levels(changes, stock, before=cutoff).items()]
    assert_same_rows(rows(levels.levels_as_of_time(spark, data_dir)), expected)


def test_stock_movement_between_times(spark, data_dir):
    changes, stock, _ = _inputs(data_dir)
    utc = model.dt.timezone.utc
    t1 = model.micros(model.dt.datetime(2026, 3, 8, tzinfo=utc))
    t2 = model.micros(model.dt.datetime(2026, 3, 22, tzinfo=utc))
    l1, l2 = model.levels(changes, stock, before=t1), model.levels(changes, stock, before=t2)
    expected = []
    for k in set(l1) | set(l2):
        a = l1[k][2] if k in l1 else None
        b = l2[k][2] if k in l2 else None
        expected.append((k[0], k[1], a, b, (b or 0) - (a or 0)))
    assert_same_rows(rows(levels.stock_movement_between_times(spark, data_dir)), expected)


def test_reconcile_totals(spark, data_dir):
    changes, _, totals = _inputs(data_dir)
    summed = {k: model.wrap(v) for k, v in model.sums(changes).items()}
    published = {k: r["qty"] for k, r in model.latest(totals).items() if r["qty"] is not None}
    expected = []
    for k in set(summed) | set(published):
        s, p = summed.get(k), published.get(k)
        expected.append((k[0], k[1], s, p, s is not None and p is not None and s == p))
    assert_same_rows(rows(levels.reconcile_totals(spark, data_dir)), expected)
