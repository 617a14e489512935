"""Streaming jobs, stopped and restarted midway, end equal to their batch definitions."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import marts, quality
from ledgerline.sources.tables import read_table
from ledgerline.streaming import line_items


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def write_drops(spark, items, folder, bounds):
    """Write line items received before each bound (and after the last) as one file each."""
    m = F.col("received_at")
    previous = None
    for i, bound in enumerate(bounds + [None]):
        cond = F.lit(True)
        if previous is not None:
            cond = cond & (m >= F.lit(previous))
        if bound is not None:
            cond = cond & (m < F.lit(bound))
        items.where(cond).coalesce(1).write.parquet(f"{folder}/drop-{i:03d}")
        previous = bound


@pytest.fixture()
def feed(spark, odd, scratch):
    items = read_table(spark, odd, "transaction_line_item")
    early, late = ["2024-03-01 00:00:00", "2024-06-01 00:00:00"], ["2024-09-01 00:00:00"]

    def run(job):
        folder = f"{scratch}/feed"
        write_drops(spark, items.where(F.col("received_at") < F.lit(late[0])), folder, early)
        job(line_items.line_item_stream(spark, f"{folder}/*"), f"{scratch}/sink", f"{scratch}/ckpt")
        write_drops(spark, items.where(F.col("received_at") >= F.lit(late[0])), f"{scratch}/feed2", [])
        job(line_items.line_item_stream(spark, f"{folder}*/*"), f"{scratch}/sink", f"{scratch}/ckpt")
        return f"{scratch}/sink"
    return items, run


def test_running_totals_equal_batch_totals(spark, feed):
    items, run = feed

    def run_then_compact(stream, sink, checkpoint):
        line_items.run_revenue_by_product(stream, sink, checkpoint)
        line_items.compact_revenue_by_product(spark, sink)

    sink = run(run_then_compact)
    assert rows(line_items.read_revenue_by_product(spark, sink)) == rows(marts.sum_by_product(items))


def test_first_versions_equal_earliest_received(spark, feed):
    items, run = feed
    sink = run(line_items.run_first_versions)
    assert rows(line_items.read_first_versions(spark, sink)) == rows(quality.pick_one_per_id(items, "earliest"))


def test_hourly_windows_close_and_drop_late_rows(spark, feed):
    items, run = feed
    dropped = []

    def hourly(stream, s, c):
        dropped.append(line_items.run_hourly_revenue(stream, s, c, "1 hour"))

    sink = run(hourly)
    windows = line_items.read_hourly_revenue(spark, sink).collect()
    assert windows and all(w["line_count"] > 0 for w in windows)
    assert sum(dropped) > 0
    assert sum(w["line_count"] for w in windows) + sum(dropped) <= items.count()
    starts = [w["window_start"] for w in windows]
    assert len(starts) == len(set(starts))
