"""Change-log reports, quality reports and histories against the brute-force model."""

from __future__ import annotations

import collections

import model
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, rows

from stockflow.plans import history, quality


def test_partition_reports(spark, data_dir):
    offsets, late = {}, {}
    for table in ("change_records", "stock_records", "total_records"):
        recs = model.load(data_dir, table)
        by_part = collections.defaultdict(list)
        for r in recs:
            by_part[(r["topic"], r["partition"])].append(r)
        for part, rs in by_part.items():
            rs.sort(key=lambda r: r["offset"])
            offs = [r["offset"] for r in rs]
            offsets[part] = (len(rs), offs[0], offs[-1], offs[-1] - offs[0] + 1 - len(rs))
            running, n_late, worst = None, 0, 0
            for r in rs:
                if running is not None and r["ts"] < running:
                    n_late += 1
                    worst = max(worst, running - r["ts"])
                running = r["ts"] if running is None else max(running, r["ts"])
            late[part] = (len(rs), n_late, worst)
    assert_same_rows(rows(quality.partition_offsets_summary(spark, data_dir)), [(*k, *v) for k, v in offsets.items()])
    assert_same_rows(rows(quality.late_record_report(spark, data_dir)), [(*k, *v) for k, v in late.items()])


def test_duplicate_delivery_report(spark, data_dir):
    expected = []
    for table in ("change_records", "stock_records", "total_records"):
        raw = model.raw_rows(data_dir, table)
        ids = collections.Counter((r["partition"], r["offset"]) for r in raw)
        expected.append((raw[0]["topic"], len(raw), len(ids), len(raw) - len(ids), 0))
    assert_same_rows(rows(quality.duplicate_delivery_report(spark, data_dir)), expected)


def test_key_skew_report(spark, data_dir):
    recs = model.load(data_dir, "change_records")
    counts = collections.Counter((r["city"], r["product"]) for r in recs if r["city"] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    actual = rows(quality.key_skew_report(spark, data_dir))
    assert [r[:4] for r in actual] == [(i + 1, k[0], k[1], n) for i, (k, n) in enumerate(ranked)]
    for r in actual:
        assert abs(r[4] - r[3] / len(recs)) < 1e-12


def test_key_variant_conflicts(spark, data_dir):
    counts = collections.Counter()
    for table in ("change_records", "stock_records"):
        for r in model.load(data_dir, table):
            if r["city"] is not None:
                counts[(r["city"], r["product"])] += 1
    groups = collections.defaultdict(list)
    for k in counts:
        groups[(model.normal_form(k[0]), model.normal_form(k[1]))].append(k)
    expected = [(*k, *norm, counts[k]) for norm, ks in groups.items() if len(ks) > 1 for k in ks]
    assert_same_rows(rows(quality.key_variant_conflicts(spark, data_dir)), expected)


def test_running_total_changelog(spark, data_dir):
    changes = model.load(data_dir, "change_records")
    expected = [(p, o, model.micros(t), c, pr, tot) for p, o, t, c, pr, tot in model.running_totals(changes)]
    assert_same_rows(rows(history.running_total_changelog(spark, data_dir)), expected)


def test_stock_level_changelog(spark, data_dir):
    changes = model.load(data_dir, "change_records")
    stock = model.load(data_dir, "stock_records")
    expected = [(tp, p, o, model.micros(t), c, pr, lv) for tp, p, o, t, c, pr, lv in model.level_history(changes, stock)]
    assert_same_rows(rows(history.stock_level_changelog(spark, data_dir)), expected)


def test_differing_copies_are_an_error(spark, data_root, tmp_path):
    """Two deliveries of one record that differ only in their value bytes are reported."""
    for table in ("change_records", "stock_records", "total_records"):
        src = pq.read_table(f"{data_root}/sf0.001/{table}.parquet")
        if table == "stock_records":
            row = src.slice(0, 1)
            made_up = row.set_column(row.schema.get_field_index("value"), "value", pa.array([b"other"], pa.binary()))
            src = pa.concat_tables([src, made_up.cast(src.schema)])
        pq.write_table(src, tmp_path / f"{table}.parquet")
    with pytest.raises(quality.DuplicateConflictError):
        quality.duplicate_delivery_report(spark, str(tmp_path))
    report = quality.duplicate_delivery_report(spark, str(tmp_path), fail_on_conflict=False)
    assert {r.topic: r.n_conflicts for r in report.collect()} == {
        "inventory.changes": 0, "inventory.stock": 1, "inventory.totals": 0}


def test_row_windows_are_blocked(spark, data_root):
    """Windows over individual records partition by (key, block), never by the key alone."""
    import re

    data_dir = f"{data_root}/sf0.001"
    for df in (history.running_total_changelog(spark, data_dir), history.stock_level_changelog(spark, data_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
        assert specs
        for partition_by, order_by in specs:
            cols = [c.split("#")[0].strip() for c in partition_by.split(",")]
            order = [c.split("#")[0].strip() for c in order_by.split(",")]
            # A row window runs inside a block; a window over block summaries
            # is keyed by the key alone but orders one row per block.
            inside_block = any("blk" in c for c in cols)
            over_blocks = len(order) == 1 and "blk" in order[0]
            assert inside_block or over_blocks, (cols, order)
