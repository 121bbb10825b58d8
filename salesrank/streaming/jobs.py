"""Structured Streaming versions of the ingest and revenue jobs.

Sources are landed Parquet tables, one file or a folder of files, read with
``readStream``; a file is picked up once, and progress lives in a checkpoint folder
under the session's shared folder, so a stopped job resumes where it left off.

Streams keep no state of their own. Each micro-batch is written by ``foreachBatch`` to
partitions named after its batch id, so a batch replayed after a restart overwrites its
own output instead of adding to it. These tables take the place of state:

* ``keys`` records which lines have been taken in. A batch drops lines that earlier
  batches hold, reading only the parts of the table that the batch's own files fall into
  (:func:`fresh_rows`).
* Visits are kept as stretches of time, which can be merged again and again
  (:func:`merged_visits`). A batch reads those that its lines may touch.
* Running totals are sums, so a batch adds its own partial sums. Every
  ``FOLD_BATCHES`` batches the sums so far are folded into one snapshot
  (:func:`add_sums`, :func:`current_sums`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.functions import retail as R
from salesrank.functions import weblog as W
from salesrank.functions.text import strict_int
from salesrank.operators import orders
from salesrank.operators.sessions import bucket_of
from salesrank.plans.sql_fragments import DISTINCT_LINES, ORDER_ITEMS, RETAIL_CHECKED, instant, local_time, param, whole_int
from salesrank.session import cut_lineage, fresh_dir, read_or_empty
from salesrank.sources import archives
from salesrank.sources.tables import (
    ARCHIVE_SCHEMA,
    FILE_LINE_KEY,
    keep,
    LINE_KEY,
    RETAIL_SCHEMA,
    WEBLOG_SCHEMA,
    table_path,
)


FOLD_BATCHES = 20
KEY_PARTS = 64


def table_stream(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """Stream the Parquet files of one table: ``<table>.parquet`` in ``folder``, a file or a folder of files."""
    # As a pattern the name may stand for either; a plain path would have to be a folder.
    return spark.readStream.schema(schema).parquet(table_path(folder, f"{{{table}}}"))


def _run(stream: DataFrame, work: str, write: Callable[[DataFrame, int], None]) -> None:
    """Process what has arrived since the last run, then stop."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def _write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a batch's rows, replacing those of an earlier attempt at the same batch."""
    writer = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions).parquet(path)


def fresh_rows(batch: DataFrame, batch_id: int, keys: list[str], work: str) -> DataFrame:
    """Rows of a batch whose keys occur in no earlier batch, each once; records their keys.

    The first key column names the file or object a row came from. Keys are stored in
    ``KEY_PARTS`` parts by its hash, so a batch reads only the parts of its own files.
    """
    spark = batch.sparkSession
    schema = ", ".join(f"{k} {batch.schema[k].dataType.simpleString()}" for k in keys)
    part = F.pmod(F.xxhash64(keys[0]), F.lit(KEY_PARTS)).cast("int")
    parts = [row[0] for row in batch.select(part).distinct().collect()]
    earlier = read_or_empty(spark, f"{work}/keys", f"{schema}, batch_id bigint, part int")
    earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("part").isin(parts))
    fresh = cut_lineage(batch.dropDuplicates(keys).join(earlier, keys, "left_anti").select(*batch.columns))
    _write_batch(fresh.select(*keys, part.alias("part")), f"{work}/keys", batch_id, "part")
    return fresh


def current_sums(spark: SparkSession, work: str, keys: dict[str, str], values: dict[str, str], below: int | None = None) -> DataFrame:
    """Sums per key over all batches, or those below a batch id: the last snapshot plus later batches.

    ``keys`` and ``values`` give each column's type.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in {**keys, **values}.items())
    before = F.lit(True) if below is None else F.col("batch_id") < below
    snapshots = read_or_empty(spark, f"{work}/snapshots", f"{schema}, batch_id bigint").where(before)
    last = snapshots.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    sums = read_or_empty(spark, f"{work}/sums", f"{schema}, batch_id bigint").where(before & (F.col("batch_id") > last))
    parts = snapshots.where(F.col("batch_id") == last).unionByName(sums)
    return parts.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def add_sums(sums: DataFrame, batch_id: int, work: str, keys: dict[str, str], values: dict[str, str]) -> None:
    """Add a batch's sums; now and then fold all of them into a snapshot."""
    _write_batch(sums, f"{work}/sums", batch_id)
    if batch_id % FOLD_BATCHES == FOLD_BATCHES - 1:
        _write_batch(current_sums(sums.sparkSession, work, keys, values, batch_id + 1), f"{work}/snapshots", batch_id)


def _sum_order_lines(spark: SparkSession, data_dir: str, work: str, sums: Callable[[DataFrame], DataFrame], keys: dict, values: dict) -> DataFrame:
    """Keep ``sums`` of all order lines up to date as log files arrive; returns the current ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = fresh_rows(batch.where(W.is_order("value")), batch_id, LINE_KEY, work)
        add_sums(sums(lines), batch_id, work, keys, values)

    _run(table_stream(spark, data_dir, "weblog", WEBLOG_SCHEMA), work, write)
    return current_sums(spark, work, keys, values)


def line_revenue_expr(plist: str = "plist"):
    """64-bit revenue of a purchase list's valid triples, as one expression per row."""
    tokens = W.plist_tokens(plist)
    indexes = F.coalesce(W.item_indexes(tokens), F.array().cast("array<int>"))

    def add(acc, i):
        qty = F.get(tokens, i * 3 + 1)
        price = F.get(tokens, i * 3 + 2)
        value = strict_int(qty).cast("bigint") * strict_int(price).cast("bigint")
        return acc + F.coalesce(value, F.lit(0).cast("bigint"))

    return F.aggregate(indexes, F.lit(0).cast("bigint"), add)


def streaming_top_products(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running revenue per product as log files arrive; final state equals the batch totals."""

    def sums(lines: DataFrame) -> DataFrame:
        items = orders.explode_items(lines.select(W.param("value", "plist").alias("plist")))
        return items.transform(keep("valid")).groupBy("pid").agg(F.sum("revenue").alias("revenue"))

    work = work or fresh_dir(spark, "stream_top_products")
    return _sum_order_lines(spark, data_dir, work, sums, {"pid": "string"}, {"revenue": "bigint"})


def upsert_daily_product_revenue(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Revenue and units per (local day, product), late lines updating their own day."""

    def sums(lines: DataFrame) -> DataFrame:
        day = W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")
        dated = W.with_time_text(lines).select(W.param("value", "plist").alias("plist"), day)
        items = orders.explode_items(dated.transform(keep(F.col("day").isNotNull()))).transform(keep("valid"))
        units = F.sum(F.col("qty").cast("bigint")).alias("units")
        return items.groupBy("day", "pid").agg(F.sum("revenue").alias("revenue"), units)

    work = work or fresh_dir(spark, "stream_daily_revenue")
    keys, values = {"day": "date", "pid": "string"}, {"revenue": "bigint", "units": "bigint"}
    return _sum_order_lines(spark, data_dir, work, sums, keys, values)


def streaming_order_windows(spark: SparkSession, data_dir: str, work: str | None = None, minutes: int = 10) -> DataFrame:
    """Order lines and revenue per ten-minute event-time window, updated as lines arrive.

    A late line still updates its own window, however late.
    """

    def sums(lines: DataFrame) -> DataFrame:
        time = W.instant_from_text(F.col(W.TIME_TEXT)).alias("event_time")
        timed = W.with_time_text(lines).select(time, line_revenue_expr(W.param("value", "plist")).alias("revenue"))
        window = F.window("event_time", f"{minutes} minutes")
        per_window = timed.transform(keep(F.col("event_time").isNotNull())).groupBy(window.alias("w")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
        )
        return per_window.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "revenue")

    work = work or fresh_dir(spark, "stream_order_windows")
    keys, values = {"window_start": "timestamp", "window_end": "timestamp"}, {"orders": "bigint", "revenue": "bigint"}
    return _sum_order_lines(spark, data_dir, work, sums, keys, values)


def incremental_log_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Land log lines into a table partitioned by event date, once per line across restarts."""
    work = work or fresh_dir(spark, "stream_log_ingest")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = W.with_time_text(fresh_rows(batch, batch_id, LINE_KEY, work))
        dated = lines.withColumn("event_date", W.local_day_from_text(F.col(W.TIME_TEXT))).drop(W.TIME_TEXT)
        _write_batch(dated, f"{work}/table", batch_id, "event_date")

    _run(table_stream(spark, data_dir, "weblog", WEBLOG_SCHEMA), work, write)
    table = read_or_empty(spark, f"{work}/table", f"{WEBLOG_SCHEMA}, batch_id bigint, event_date date")
    return table.select(*LINE_KEY, "value", "event_date")


def streaming_archive_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Append the lines of newly landed archives, each archive once across restarts.

    Each micro-batch writes the lines of its readable archives and the list of its
    unreadable ones under its batch id.
    """
    work = work or fresh_dir(spark, "stream_archive_ingest")
    columns = ["archive_id", "member", "line_no", "value"]

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = fresh_rows(batch, batch_id, ["archive_id"], work)
        _write_batch(archives.read_archives(landed).select(*columns), f"{work}/lines", batch_id)
        states = archives.archive_states(landed)
        _write_batch(states.where(~F.col("readable")).select("archive_id", "archive_name"), f"{work}/unreadable", batch_id)

    _run(table_stream(spark, data_dir, "log_archives", ARCHIVE_SCHEMA), work, write)
    schema = "archive_id bigint, member string, line_no bigint, value string, batch_id bigint"
    return read_or_empty(spark, f"{work}/lines", schema).select(*columns)


def incremental_retail_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Validate newly arrived retail lines, append good ones typed, quarantine the rest."""
    work = work or fresh_dir(spark, "stream_retail_load")
    typed_schema = "src_file string, line_no bigint, day date, item string, num int, cost bigint, price bigint, batch_id bigint"
    columns = [*FILE_LINE_KEY, "day", "item", "num", "cost", "price"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = fresh_rows(batch, batch_id, FILE_LINE_KEY, work).withColumn("_f", R.fields("value"))
        checked = rows.withColumn("reason", R.first_failed_check(F.col("_f")))
        typed = checked.transform(keep(F.col("reason").isNull())).select(*FILE_LINE_KEY, *R.typed_columns(F.col("_f")))
        _write_batch(typed.select(*columns), f"{work}/typed", batch_id)
        bad = checked.transform(keep(F.col("reason").isNotNull())).select(*FILE_LINE_KEY, "value", "reason")
        _write_batch(bad, f"{work}/quarantine", batch_id)

    _run(table_stream(spark, data_dir, "retail_lines", RETAIL_SCHEMA), work, write)
    return read_or_empty(spark, f"{work}/typed", typed_schema).select(*columns)


VISIT_SCHEMA = (
    "visitor string, first timestamp, last timestamp, last_order timestamp, carts array<struct<at: timestamp, pid: string>>"
)
REPORT_SCHEMA = "visitor string, visit_end timestamp, last_cart timestamp, pids array<string>"


def visit_parts(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Stretches of visits from log lines: first and last line, last order, and the carts after it.

    ``lines`` has ``visitor``, ``at``, ``ordered`` and the valid ``pids`` put in a cart, if any.
    Lines in one time bucket no longer than the gap belong together, so a busy visitor is summed
    up bucket by bucket.
    """
    bucket = bucket_of("at", gap_seconds).alias("_bucket")
    times = lines.groupBy("visitor", bucket).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.when(F.col("ordered"), F.col("at"))).alias("last_order")
    )
    carted = lines.where(F.size("pids") > 0).select("visitor", bucket, "at", F.explode("pids").alias("pid"))
    latest = carted.groupBy("visitor", "_bucket", "pid").agg(F.max("at").alias("at"))
    carts = latest.groupBy("visitor", "_bucket").agg(F.collect_list(F.struct("at", "pid")).alias("carts"))
    none = F.array().cast("array<struct<at: timestamp, pid: string>>")
    return times.join(carts, ["visitor", "_bucket"], "left").select(
        "visitor", "first", "last", "last_order", F.coalesce("carts", none).alias("carts")
    )


def merged_visits(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Whole visits from stretches that may overlap, repeat or contain one another.

    A visit is ``fresh`` if any of its stretches is. Merging a visit with stretches it was made from gives the same visit, so outdated
    records of a visit do no harm.
    """
    by_time = Window.partitionBy("visitor").orderBy("first")
    until = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("first") - F.unix_micros(until) > gap_seconds * 1_000_000, F.lit(True))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn(
        "_visit", F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    visits = numbered.groupBy("visitor", "_visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("last_order").alias("last_order"),
        F.array_distinct(F.flatten(F.collect_list("carts"))).alias("carts"), F.max("fresh").alias("fresh"),
    )
    left = F.filter("carts", lambda cart: F.col("last_order").isNull() | (cart["at"] > F.col("last_order")))
    return visits.select("visitor", "first", "last", "last_order", left.alias("carts"), "fresh")


def _day(time: str):
    """Number of the UTC day, to store visits and reports by."""
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def _standing(reports: DataFrame) -> DataFrame:
    """The last report on each visit, without those that were withdrawn."""
    last = reports.groupBy("visitor", "visit_end").agg(F.max_by(F.struct("last_cart", "pids"), "batch_id").alias("_r"))
    return last.select("visitor", "visit_end", "_r.last_cart", "_r.pids").where(F.col("pids").isNotNull())


def streaming_abandoned_carts(spark: SparkSession, data_dir: str, work: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Carts left without an order by visitors who went idle, reported once their visit has ended.

    A visit has ended when the log has gone on for more than ``gap_minutes`` after its last
    line. Each batch appends to ``work/reports`` what is new: a report, a corrected one, or one
    with null ``pids`` that withdraws an earlier one because a late line continued the visit or
    ordered. However late a line is, it counts at its own time; a batch reads stored visits back
    to its earliest line. Returns the reports that stand.
    """
    work = work or fresh_dir(spark, "stream_abandoned_carts")
    gap = gap_minutes * 60
    stored = "batch_id bigint, day int"

    def since(table: str, schema: str, column: str, batch_id: int, micros: int) -> DataFrame:
        """Rows that earlier batches stored, from a time on."""
        rows = read_or_empty(spark, f"{work}/{table}", f"{schema}, {stored}").where(F.col("batch_id") < batch_id)
        return rows.where((F.col("day") >= micros // 86_400_000_000) & (F.unix_micros(column) >= micros))

    def write(batch: DataFrame, batch_id: int) -> None:
        carted = F.when(F.col("value").contains(W.CART_TOKEN), W.param("value", "plist"))
        parsed = W.with_time_text(batch).select(
            *LINE_KEY, W.param("value", "erUid").alias("visitor"), W.instant_from_text(F.col(W.TIME_TEXT)).alias("at"),
            W.is_order("value").alias("ordered"), orders.valid_pids(carted).alias("pids"),
        )
        lines = fresh_rows(parsed.transform(keep((F.col("visitor") != "") & F.col("at").isNotNull())), batch_id, LINE_KEY, work)
        earliest, latest = lines.agg(F.min(F.unix_micros("at")), F.max(F.unix_micros("at"))).first()
        if earliest is None:
            return
        clock = read_or_empty(spark, f"{work}/clock", "latest bigint, batch_id bigint").where(F.col("batch_id") < batch_id)
        before = clock.agg(F.max("latest")).first()[0]
        now = latest if before is None else max(latest, before)
        # From here on, visits were still open before this batch or may be continued by its lines.
        bound = min(earliest, now if before is None else before) - gap * 1_000_000
        known = since("visits", VISIT_SCHEMA, "last", batch_id, bound).drop("batch_id", "day").withColumn("fresh", F.lit(False))
        parts = visit_parts(lines, gap).withColumn("fresh", F.lit(True))
        visits = cut_lineage(merged_visits(parts.unionByName(known), gap))
        _write_batch(visits.where("fresh").drop("fresh").withColumn("day", _day("last")), f"{work}/visits", batch_id, "day")

        ended = visits.where((F.unix_micros("last") < now - gap * 1_000_000) & (F.size("carts") > 0))
        due = ended.select(
            "visitor", F.col("last").alias("visit_end"), F.array_max("carts")["at"].alias("last_cart"),
            F.array_sort(F.array_distinct(F.col("carts")["pid"])).alias("pids"),
        )
        standing = _standing(since("reports", REPORT_SCHEMA, "visit_end", batch_id, bound))
        said = standing.select("visitor", "visit_end", F.struct("last_cart", "pids").alias("said"))
        news = due.join(said, ["visitor", "visit_end"], "full").where(~F.struct("last_cart", "pids").eqNullSafe(F.col("said")))
        _write_batch(news.drop("said").withColumn("day", _day("visit_end")), f"{work}/reports", batch_id, "day")
        _write_batch(spark.createDataFrame([(now,)], "latest bigint"), f"{work}/clock", batch_id)

    _run(table_stream(spark, data_dir, "weblog", WEBLOG_SCHEMA), work, write)
    return _standing(read_or_empty(spark, f"{work}/reports", f"{REPORT_SCHEMA}, {stored}"))


# Reference SQL (DuckDB dialect): the final state each stream must reach, computed in
# one batch query over the whole table.
STREAMING_TOP_PRODUCTS_SQL = f"""
WITH {ORDER_ITEMS}
SELECT pid, CAST(SUM(revenue) AS BIGINT) AS revenue FROM valid GROUP BY pid
"""

UPSERT_DAILY_PRODUCT_REVENUE_SQL = f"""
WITH {ORDER_ITEMS}
SELECT CAST({local_time()} AS DATE) AS day, pid, CAST(SUM(revenue) AS BIGINT) AS revenue, CAST(SUM(qty) AS BIGINT) AS units
FROM valid WHERE {local_time()} IS NOT NULL GROUP BY 1, 2
"""

STREAMING_ORDER_WINDOWS_SQL = f"""
WITH {ORDER_ITEMS},
line_rev AS (SELECT log_file, byte_offset, SUM(revenue) AS revenue FROM valid GROUP BY log_file, byte_offset),
timed AS (SELECT {instant('o.value')} AS ts, COALESCE(line_rev.revenue, 0) AS revenue
          FROM o LEFT JOIN line_rev USING (log_file, byte_offset))
SELECT to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start, to_timestamp(floor(epoch(ts) / 600) * 600 + 600) AS window_end,
       count(*) AS orders, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2
"""

INCREMENTAL_LOG_INGEST_SQL = f"""
WITH lines AS ({DISTINCT_LINES})
SELECT log_file, byte_offset, value, CAST({local_time()} AS DATE) AS event_date FROM lines
"""

INCREMENTAL_RETAIL_LOAD_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT src_file, line_no, day, item, num, cost, price FROM rows
"""

STREAMING_ABANDONED_CARTS_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
e AS (SELECT value, {param('erUid')} AS visitor, {instant()} AS ts FROM lines),
gaps AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY visitor ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
         FROM e WHERE visitor <> '' AND ts IS NOT NULL),
v AS (SELECT *, sum(starts) OVER (PARTITION BY visitor ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM gaps),
ends AS (SELECT visitor, visit, max(ts) AS visit_end, max(ts) FILTER (WHERE contains(value, ';act=order;')) AS last_order
         FROM v GROUP BY visitor, visit),
toks AS (SELECT visitor, visit, ts, string_split(rtrim({param('plist')}, ','), ',') AS t FROM v
         WHERE contains(value, ';act=cart;') AND rtrim({param('plist')}, ',') <> ''),
idx AS (SELECT visitor, visit, ts, t, unnest(range(0, (len(t) + 1) // 3)) AS i FROM toks),
carts AS (SELECT visitor, visit, ts, t[3 * i + 1] AS pid FROM idx
          WHERE {whole_int('t[3 * i + 2]')} IS NOT NULL AND {whole_int('t[3 * i + 3]')} IS NOT NULL)
SELECT visitor, visit_end, max(ts) AS last_cart, list_sort(list(DISTINCT pid)) AS pids
FROM carts JOIN ends USING (visitor, visit)
WHERE (last_order IS NULL OR ts > last_order) AND visit_end < (SELECT max(ts) FROM v) - INTERVAL 30 MINUTE
GROUP BY visitor, visit_end
"""
