"""Rules for odd fields and files, each on a few made-up rows."""

from datetime import date, datetime

import pytest
from conftest import log_line

from salesrank.plans import baskets, catalog, retail, revenue, totals, traffic
from salesrank.operators import ranking
from salesrank.sinks import files

LOG = "log_file string, byte_offset bigint, value string"
LINES = "src_file string, line_no bigint, value string"


def table(spark, folder, name, values, schema=LOG):
    rows = values if isinstance(values[0], tuple) else [("f", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_only_get_requests_have_the_log_shape(spark, scratch):
    good = log_line(";act=view;")
    quoted = good.replace('"agent (a; b)"', '"agent "x" y"')
    folder = table(spark, scratch, "weblog", [good, good.replace("GET", "POST"), quoted])
    assert {r.byte_offset: r.agent for r in traffic.parse_log_events(spark, folder).collect()} == {0: "agent (a; b)", 2: " y"}


def test_sound_lines_of_any_method_are_not_quarantined(spark, scratch):
    good = log_line(";act=view;")
    folder = table(spark, scratch, "weblog", [good, good.replace("GET", "POST"), good.replace("GET", "get"), ""])
    assert {r.byte_offset: r.reason for r in traffic.quarantine_bad_log_lines(spark, folder).collect()} == {2: "bad_shape", 3: "empty"}


def test_written_log_lines_end_at_line_feeds_only(spark, scratch):
    folder = table(spark, scratch, "weblog", ["a\rb", "c"])
    assert {r.value for r in traffic.write_compressed_log(spark, folder).collect()} == {"a\rb", "c"}
    with pytest.raises(FileExistsError):
        traffic.write_compressed_log(spark, folder, dest=f"{folder}/weblog.parquet")


def test_typed_text_keeps_spaces_and_types(spark, scratch):
    df = spark.createDataFrame([("  1 ", 5, date(2031, 3, 3)), (None, 7, None)], "item string, n bigint, day date")
    files.write_tsv_with_schema(df, f"{scratch}/tsv")
    loaded = files.read_tsv_with_schema(spark, f"{scratch}/tsv")
    assert loaded.dtypes == df.dtypes and set(loaded.collect()) == set(df.collect())


def test_hours_are_those_written_in_any_time_zone(spark, scratch):
    lines = [log_line(";act=order;plist=P,1,2;", f"09/Mar/2031:0{h}:10:00 +0800") for h in (2, 3)]
    folder = table(spark, scratch, "weblog", lines)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = {r.hour for r in revenue.hourly_revenue(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == {datetime(2031, 3, 9, 2), datetime(2031, 3, 9, 3)}


def test_terms_are_lowered_character_by_character(spark, scratch):
    folder = table(spark, scratch, "weblog", [log_line(";act=search;keywords=İΑΣ;")])
    assert [r.term for r in traffic.search_term_counts(spark, folder).collect()] == ["iασ"]


def test_an_empty_visitor_id_is_a_visitor(spark, scratch):
    folder = table(spark, scratch, "weblog", [log_line(";act=cart;plist=P,1,2;", visitor=v) for v in ("", "v")])
    assert traffic.cart_abandonment(spark, folder).first().carting_visitors == 2
    assert traffic.approx_daily_visitors(spark, folder).first().visitors_estimate == 2


def test_mining_needs_two_baskets(spark, scratch):
    folder = table(spark, scratch, "weblog", [log_line(";act=order;plist=P,1,2,Q,1,2;")])
    assert baskets.frequent_itemsets(spark, folder).count() == 0
    assert baskets.association_rules(spark, folder).count() == 0


def test_a_malformed_line_fails_its_whole_run(spark, scratch):
    rows = [("t/day=1/a", 1, "k\t5"), ("t/day=1/a", 2, "k\t-6"), ("t/day=2/a", 1, "k\t7"), ("t/day=2/b", 1, "k\t1.5")]
    folder = table(spark, scratch, "saved_totals", rows, LINES)
    loaded = totals.scan_key_totals(spark, folder, out=f"{scratch}/runs")
    assert loaded.count() == 2 and {r.total for r in loaded.select("total").collect()} == {5, -6}
    failed = spark.read.parquet(f"{scratch}/runs").where("malformed IS NOT NULL").collect()
    assert [(r.run, r.malformed.src_file) for r in failed] == [("t/day=2", "t/day=2/b")]
    with pytest.raises(ValueError, match="t/day=2/b at line 1"):
        totals.scan_key_totals(spark, folder, run="t/day=2")


def test_a_day_merged_again_replaces_its_part(spark, scratch):
    def merge(*values):
        rows = [(f"t/day=2031-03-0{d}/a", i, v) for i, (d, v) in enumerate(values)]
        folder = table(spark, f"{scratch}/in", "saved_totals", rows, LINES)
        return {tuple(r) for r in totals.merge_daily_totals(spark, folder, f"{scratch}/table").collect()}

    one, two = date(2031, 3, 1), date(2031, 3, 2)
    assert merge((1, "a\t5"), (2, "a\t1"), (2, "b\t2")) == {("a", 6, 2, two), ("b", 2, 1, two)}
    assert merge((1, "a\t5")) == {("a", 6, 2, two), ("b", 2, 1, two)}
    assert merge((2, "bad line")) == {("a", 5, 1, one)}


def test_numbers_do_not_depend_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = ranking.number_all(spark.range(300_000).selectExpr("id % 1000 AS total", "id"), "total", ["id"])
        low, high, different = numbered.selectExpr("min(position)", "max(position)", "count(DISTINCT position)").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (low, high, different) == (1, 300_000, 300_000)


def test_files_of_another_writer_are_counted(spark, scratch):
    folder = table(spark, scratch, "retail_lines", [("a", 1, "d,1,A,B,c,X,1,2,3"), ("a", 2, "﻿d,1,A,B,c, X,1,2,3\r")], LINES)
    loaded = catalog.load_retail_table(spark, folder, "retail", "shared_items", f"{scratch}/table")
    assert {r.price for r in loaded.collect()} == {"3", "3\r"}
    spark.read.table("retail.shared_items").where("item = 'X'").write.mode("append").format("csv").options(
        **catalog.TEXT_OPTIONS
    ).save(f"{scratch}/table")
    before = spark.catalog.currentDatabase()
    counts = catalog.query_catalog(spark, "retail", "shared_items").collect()
    assert {(r.item, r["count"]) for r in counts} == {("X", 2), (" X", 1)}
    assert spark.catalog.currentDatabase() == before


def test_a_caller_can_bring_an_extractor(spark, scratch):
    from pyspark.sql import functions as F

    folder = table(spark, scratch, "weblog", ["a 5", "b 7", "a 4"])
    extract = lambda log: log.select(F.split("value", " ")[0].alias("key"), F.split("value", " ")[1].cast("bigint").alias("amount"))
    assert revenue.rank_with_extractor(spark, folder, extract).count() == 2
