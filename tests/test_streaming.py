"""Streams survive restarts and replays: results equal the batch jobs. All log lines are made up."""

from datetime import datetime

import pytest
from conftest import log_line

from salesrank.plans import archives, revenue
from salesrank.streaming import jobs

SCHEMA = "log_file string, byte_offset bigint, value string"


def _land(spark, folder, rows, table="weblog", schema=SCHEMA):
    """Add a part file to a table that is a folder of files."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _orders(first, count, hour="00"):
    return [
        ("f", i, log_line(f";act=order;plist=P{i % 3},1,{10 + i};", f"03/Mar/2031:{hour}:{i % 60:02d}:00 +0800"))
        for i in range(first, first + count)
    ]


@pytest.mark.parametrize("fold", [1, 20])
def test_totals_equal_the_batch_job_after_restarts(spark, scratch, monkeypatch, fold):
    monkeypatch.setattr(jobs, "FOLD_BATCHES", fold)
    src, work = f"{scratch}/src", f"{scratch}/work"
    for rows in (_orders(0, 10), _orders(5, 10), _orders(0, 3) + _orders(40, 2, "01")):
        _land(spark, src, rows)
        streamed = {r.pid: r.revenue for r in jobs.streaming_top_products(spark, src, work).collect()}
        assert streamed == {r.pid: r.revenue for r in revenue.product_revenue_totals(spark, src).collect()}
    assert streamed == {r.pid: r.revenue for r in jobs.streaming_top_products(spark, src, work).collect()}
    windows = jobs.streaming_order_windows(spark, src, f"{scratch}/windows").collect()
    assert sum(r.orders for r in windows) == 17
    daily = jobs.upsert_daily_product_revenue(spark, src, f"{scratch}/daily").collect()
    assert {(str(r.day), r.pid): r.revenue for r in daily} == {("2031-03-03", p): v for p, v in streamed.items()}


def test_a_replayed_batch_changes_nothing(spark, scratch):
    keys, values = {"pid": "string"}, {"n": "bigint"}
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1)], "pid string, n bigint")
    for batch_id in (0, 1, 1, 0):
        fresh = jobs.fresh_rows(batch, batch_id, ["pid"], scratch)
        jobs.add_sums(fresh, batch_id, scratch, keys, values)
    assert {tuple(r) for r in jobs.current_sums(spark, scratch, keys, values).collect()} == {("a", 1), ("b", 2)}


def test_log_lines_land_once(spark, scratch):
    rows = [("f", i, log_line(";act=view;pid=1;", f"0{3 + i % 2}/Mar/2031:00:00:00 +0800")) for i in range(6)]
    src, work = f"{scratch}/src", f"{scratch}/work"
    _land(spark, src, [], "weblog")
    assert jobs.incremental_log_ingest(spark, src, work).count() == 0
    _land(spark, src, rows[:4])
    jobs.incremental_log_ingest(spark, src, work)
    _land(spark, src, rows[2:])
    got = sorted((r.byte_offset, str(r.event_date)) for r in jobs.incremental_log_ingest(spark, src, work).collect())
    assert got == [(i, f"2031-03-0{3 + i % 2}") for i in range(6)]


def test_archives_and_retail_lines_arrive_in_parts(spark, scratch):
    from test_operators import tar_gz

    schema = "archive_id bigint, archive_name string, landed_at timestamp, content binary"
    landed = [(i, f"{i}.tar.gz", datetime(2031, 3, 3), tar_gz([("log", f"line {i}\nend")])) for i in range(3)]
    landed[1] = (*landed[1][:3], landed[1][3][:-8])
    for part in (landed[:2], landed[1:]):
        _land(spark, scratch, part, "log_archives", schema)
        lines = jobs.streaming_archive_ingest(spark, scratch, f"{scratch}/archives").collect()
    assert sorted((r.archive_id, r.line_no, r.value) for r in lines) == [
        (i, n, v) for i in (0, 2) for n, v in [(1, f"line {i}"), (2, "end")]
    ]
    scanned = archives.scan_tar_archive(spark, scratch).distinct().collect()
    assert {(r.archive_name, r.value) for r in scanned} == {(f"{r.archive_id}.tar.gz", r.value) for r in lines}

    good = "2031-03-03 00:00:00,00000001,A,B,100001,20000001,2,10,14"
    for part in ([("a.csv", 1, good), ("a.csv", 2, "short,row")], [("a.csv", 1, good), ("b.csv", 1, good)]):
        _land(spark, scratch, part, "retail_lines", "src_file string, line_no bigint, value string")
        loaded = jobs.incremental_retail_load(spark, scratch, f"{scratch}/retail").collect()
    assert sorted((r.src_file, r.line_no, r.item, r.num, r.price) for r in loaded) == [
        ("a.csv", 1, "20000001", 2, 14), ("b.csv", 1, "20000001", 2, 14)
    ]


def test_late_lines_correct_and_withdraw_abandoned_carts(spark, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"

    def line(offset, clock, fragment, visitor):
        return ("f", offset, log_line(fragment, f"03/Mar/2031:{clock}:00 +0000", visitor))

    def standing():
        rows = jobs.streaming_abandoned_carts(spark, src, work).collect()
        return {(r.visitor, f"{r.visit_end:%H:%M}", f"{r.last_cart:%H:%M}", *r.pids) for r in rows}

    def said():
        reports = spark.read.parquet(f"{work}/reports")
        return [(r.visitor, f"{r.visit_end:%H:%M}", r.pids) for r in reports.orderBy("batch_id", "visitor", "visit_end").collect()]

    cart = ";act=cart;plist=P2,1,5,P1,2,5,P9,x,5;"
    _land(spark, src, [
        line(0, "10:00", cart, "a"), line(1, "10:10", ";act=view;", "a"), line(2, "10:00", cart, "b"),
        line(3, "10:05", cart, "c"), line(4, "10:05", ";act=order;plist=;", "c"), line(5, "10:40", ";act=view;", "d"),
    ])
    # The last line is 30 minutes after the end of a's visit, so only b has gone.
    assert standing() == {("b", "10:00", "10:00", "P1", "P2")}
    _land(spark, src, [line(5, "10:40", ";act=view;", "d"), line(6, "10:41", ";act=view;", "d")])
    first = {("a", "10:10", "10:00", "P1", "P2"), ("b", "10:00", "10:00", "P1", "P2")}
    assert standing() == first
    assert standing() == first
    reported = said()
    assert reported == [("b", "10:00", ["P1", "P2"]), ("a", "10:10", ["P1", "P2"])]
    # Late: an order of b, a further cart of a within its visit, and a view that continues it.
    _land(spark, src, [line(7, "10:20", ";act=order;", "b"), line(8, "10:08", ";act=cart;plist=P3,1,1;", "a"), line(9, "12:00", ";act=view;", "d")])
    assert standing() == {("a", "10:10", "10:08", "P1", "P2", "P3")}
    _land(spark, src, [line(10, "10:30", ";act=view;", "a")])
    assert standing() == {("a", "10:30", "10:08", "P1", "P2", "P3")}
    assert said()[len(reported):] == [
        ("a", "10:10", ["P1", "P2", "P3"]), ("b", "10:00", None), ("a", "10:10", None), ("a", "10:30", ["P1", "P2", "P3"])
    ]


def test_abandoned_carts_in_parts_equal_all_at_once(spark, data_root, scratch):
    log = spark.read.parquet(str(data_root / "sf0.001" / "weblog.parquet"))
    for part in log.randomSplit([0.4, 0.3, 0.3], seed=3):
        part.write.mode("append").parquet(f"{scratch}/weblog.parquet")
        parts = jobs.streaming_abandoned_carts(spark, scratch, f"{scratch}/work").collect()
    whole = jobs.streaming_abandoned_carts(spark, str(data_root / "sf0.001")).collect()
    assert len(whole) > 0
    assert sorted(parts) == sorted(whole)
