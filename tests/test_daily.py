"""Closing levels, stock-outs and stock cover against the brute-force model."""

from __future__ import annotations

import datetime as dt

import model
import pytest
from helpers import assert_same_rows, rows

from stockflow.plans import daily

DAY = dt.timedelta(days=1)


@pytest.fixture()
def closing(data_dir):
    """(city, product, day) -> level, recomputed from scratch for every day."""
    changes, stock = model.load(data_dir, "change_records"), model.load(data_dir, "stock_records")
    stamps = [r["ts"] for r in changes + stock]
    day, last = ((model.EPOCH + dt.timedelta(microseconds=t)).date() for t in (min(stamps), max(stamps)))
    out = {}
    while day <= last:
        midnight = model.micros(dt.datetime.combine(day + DAY, dt.time()))
        for key, (_, _, level) in model.levels(changes, stock, midnight).items():
            out[*key, day] = level
        day += DAY
    return out, last


def test_daily_closing_levels(spark, data_dir, closing):
    expected = [(*key, level) for key, level in closing[0].items()]
    assert_same_rows(rows(daily.daily_closing_levels(spark, data_dir)), expected)


def test_stockout_periods(spark, data_dir, closing):
    levels, last = closing
    low = {key for key, level in levels.items() if level <= 0}
    expected = []
    for city, product, first in low:
        if (city, product, first - DAY) in low:
            continue
        end = first
        while (city, product, end + DAY) in low:
            end += DAY
        n = (end - first).days + 1
        lowest = min(levels[city, product, first + i * DAY] for i in range(n))
        expected.append((city, product, first, end, n, lowest, end == last))
    assert expected
    assert_same_rows(rows(daily.stockout_periods(spark, data_dir)), expected)


def test_stock_cover_days(spark, data_dir):
    changes, stock = model.load(data_dir, "change_records"), model.load(data_dir, "stock_records")
    start, end = (model.micros(dt.datetime(2026, 3, d)) for d in (24, 31))
    sold = {}
    for r in model.valid_changes(changes):
        if start <= r["ts"] < end and r["qty"] < 0:
            key = r["city"], r["product"]
            sold[key] = sold.get(key, 0) - r["qty"]
    got = {(r.city, r.product): (r.level, r.units_out, r.cover_days)
           for r in daily.stock_cover_days(spark, data_dir).collect()}
    expected = model.levels(changes, stock)
    assert set(got) == set(expected)
    for key, (_, _, level) in expected.items():
        units = sold.get(key, 0)
        cover = 0.0 if level <= 0 else level / (units / 7) if units else None
        assert got[key] == (level, units, pytest.approx(cover) if cover else cover)
