"""Streaming jobs over topic folders that receive files in several rounds."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, rows

from stockflow.plans import levels
from stockflow.session import local_path, work_dir
from stockflow.sources.sink import ensure_dir, publish_batch
from stockflow.sources.topics import TOTALS_TOPIC
from stockflow.streaming import jobs


def _stage(src: str, dest: str, parts: int = 3) -> str:
    """Copy a table into a topic folder as ``parts`` files in offset order; the last repeats some old records."""
    import os

    import pyarrow as pa

    table = pq.read_table(src).sort_by("offset")
    table = pa.concat_tables([table, table.slice(0, 100)])
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")
    return dest


@pytest.fixture()
def topics(spark, data_dir):
    root = local_path(work_dir(spark, "stream-test"))
    return {
        "root": root,
        "changes": _stage(f"{data_dir}/change_records.parquet", f"{root}/changes"),
        "stock": _stage(f"{data_dir}/stock_records.parquet", f"{root}/stock"),
        "totals_in": _stage(f"{data_dir}/total_records.parquet", f"{root}/totals_in"),
        "totals": ensure_dir(spark, f"{root}/totals"),
        "levels": ensure_dir(spark, f"{root}/levels"),
    }


def test_fused_and_staged_equal_batch(spark, data_dir, topics):
    t = topics
    q = jobs.fused_levels_job(spark, t["stock"], t["changes"], t["totals"], t["levels"],
                              f"{t['root']}/ck-fused", max_files_per_trigger=1)
    jobs.run_to_end(q)
    assert len(q.recentProgress) >= 3
    expected = rows(levels.batch_stock_levels(spark, data_dir).select("city", "product", "level"))
    assert_same_rows(rows(jobs.current_levels(spark, t["levels"])), expected)
    assert_same_rows(rows(jobs.current_totals(spark, t["totals"])), rows(levels.sum_changes_by_key(spark, data_dir)))

    staged_totals = ensure_dir(spark, f"{t['root']}/staged_totals")
    staged_levels = ensure_dir(spark, f"{t['root']}/staged_levels")
    jobs.run_staged_levels(spark, t["changes"], t["stock"], staged_totals, staged_levels, f"{t['root']}/ck-staged")
    assert_same_rows(rows(jobs.current_levels(spark, staged_levels)), expected)
    # A replayed stage-one batch is skipped and changes nothing.
    replay = spark.createDataFrame([(b'{"city":"x","product":"y"}', b'{"change":1}')], "key binary, value binary")
    writer = jobs.query_id(spark, f"{t['root']}/ck-staged/aggregate")
    assert not publish_batch(replay, staged_totals, TOTALS_TOPIC, 0, writer)


def test_restart_resumes_without_loss_or_repeat(spark, data_dir):
    import os

    root = local_path(work_dir(spark, "restart"))
    changes_src = pq.read_table(f"{data_dir}/change_records.parquet")
    stock_src = pq.read_table(f"{data_dir}/stock_records.parquet")
    os.makedirs(f"{root}/changes")
    os.makedirs(f"{root}/stock")
    half_c, half_s = changes_src.num_rows // 2, stock_src.num_rows // 2
    pq.write_table(changes_src.slice(0, half_c), f"{root}/changes/a.parquet")
    pq.write_table(stock_src.slice(0, half_s), f"{root}/stock/a.parquet")
    totals, lv = ensure_dir(spark, f"{root}/totals"), ensure_dir(spark, f"{root}/levels")
    q = jobs.fused_levels_job(spark, f"{root}/stock", f"{root}/changes", totals, lv, f"{root}/ck")
    jobs.run_to_end(q)
    q.stop()
    pq.write_table(changes_src.slice(half_c), f"{root}/changes/b.parquet")
    pq.write_table(stock_src.slice(half_s), f"{root}/stock/b.parquet")
    jobs.run_to_end(jobs.fused_levels_job(spark, f"{root}/stock", f"{root}/changes", totals, lv, f"{root}/ck"))
    expected = rows(levels.batch_stock_levels(spark, data_dir).select("city", "product", "level"))
    assert_same_rows(rows(jobs.current_levels(spark, lv)), expected)


def test_join_stock_job(spark, data_dir, topics):
    t = topics
    jobs.run_to_end(jobs.join_stock_job(spark, t["stock"], t["totals_in"], t["levels"],
                                        f"{t['root']}/ck-join", max_files_per_trigger=1))
    expected = rows(levels.table_full_outer_join(spark, data_dir).select("city", "product", "level"))
    assert_same_rows(rows(jobs.current_levels(spark, t["levels"])), expected)
    snapshot = jobs.publish_current_levels(spark, t["levels"], f"{t['root']}/named", "levels_now", 1)
    assert_same_rows(rows(snapshot), expected)
    assert_same_rows(rows(spark.table("levels_now")), expected)


def test_restart_after_a_crash_between_publishing_and_committing(spark, data_root, tmp_path):
    """A batch that was published but not committed runs again on restart and counts once."""
    data_dir = f"{data_root}/sf0.001"
    changes = _stage(f"{data_dir}/change_records.parquet", str(tmp_path / "changes"))
    totals = ensure_dir(spark, str(tmp_path / "totals"))
    for _ in range(2):
        jobs.run_to_end(jobs.aggregate_changes_job(spark, changes, totals, str(tmp_path / "progress")))
        last = max((tmp_path / "progress" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        last.unlink()
        (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    jobs.run_to_end(jobs.aggregate_changes_job(spark, changes, totals, str(tmp_path / "progress")))
    assert_same_rows(rows(jobs.current_totals(spark, totals)), rows(levels.sum_changes_by_key(spark, data_dir)))


LAYOUT = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _add(spark, folder, *records):
    """Made-up records (product, offset, value) of one city."""
    made = [(b'{"city":"c","product":"%s"}' % product, value, "t", 0, offset, dt.datetime(2026, 3, 1, 0, 0, offset % 60))
            for product, offset, value in records]
    spark.createDataFrame(made, LAYOUT).coalesce(1).write.mode("append").parquet(str(folder))


def test_more_state_partitions_without_the_old_input(spark, data_dir, tmp_path):
    """Records counted by the old job are removed before the new one starts, but for some that come again."""
    changes, stock = (pq.read_table(f"{data_dir}/{name}_records.parquet") for name in ("change", "stock"))
    folders = {name: tmp_path / name for name in ("changes", "stock")}
    for (name, folder), table in zip(folders.items(), (changes, stock)):
        folder.mkdir()
        pq.write_table(table.slice(0, table.num_rows // 2), folder / "a.parquet")

    def run(progress, partitions):
        jobs.run_to_end(jobs.fused_levels_job(
            spark, str(folders["stock"]), str(folders["changes"]), str(tmp_path / "totals"), str(tmp_path / "levels"),
            str(tmp_path / progress), state_partitions=partitions))

    run("old", 4)
    for (name, folder), table in zip(folders.items(), (changes, stock)):
        (folder / "a.parquet").unlink()
        pq.write_table(table.slice(table.num_rows // 3), folder / "b.parquet")
    jobs.carry_state(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    run("new", 8)
    run("new", 8)
    report = jobs.state_report(spark, str(tmp_path / "new"))
    assert report.where("state_partition = 7").count() == 2
    expected = rows(levels.batch_stock_levels(spark, data_dir).select("city", "product", "level"))
    assert_same_rows(rows(jobs.current_levels(spark, str(tmp_path / "levels"))), expected)
    assert_same_rows(rows(jobs.current_totals(spark, str(tmp_path / "totals"))), rows(levels.sum_changes_by_key(spark, data_dir)))


def test_state_of_seen_offsets_is_small(spark, tmp_path):
    """20,000 made-up changes, each delivered three times in different batches."""
    _add(spark, tmp_path / "changes", *[(b"a", k, b'{"change":1}') for k in range(20_000)])
    for _ in range(3):
        jobs.run_to_end(jobs.aggregate_changes_job(
            spark, str(tmp_path / "changes"), str(tmp_path / "totals"), str(tmp_path / "progress")))
        _add(spark, tmp_path / "changes", *[(b"a", k, b'{"change":1}') for k in range(0, 20_000, 2)] * 2)
    assert rows(jobs.current_totals(spark, str(tmp_path / "totals"))) == [("c", "a", 20_000)]
    state = spark.read.format("statestore").option("operatorId", 1).load(str(tmp_path / "progress"))
    sizes = [len(r[0]) for r in state.select("value.groupState.seen").collect()]
    assert len(sizes) == 1 and sizes[0] < 20_000 / 8
