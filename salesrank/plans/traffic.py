"""Traffic jobs over the web log: views, visitors, searches, sessions and line checks.

Each job filters to the lines it needs and projects a few parameters before the
de-duplicating shuffle on ``(log_file, byte_offset)``, so the full line text moves
only where the job returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.functions.text import percent_decode, simple_lower
from salesrank.operators import orders, ordered, ranking, sessions, sketches
from salesrank.plans.sql_fragments import DISTINCT_LINES, ORDER_ITEMS, instant, local_time, param
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize, write_compressed_text
from salesrank.sources.tables import LINE_KEY, keep, unique_lines, weblog, where_computed

# The expected access-log shape: IPv4, ident and user dashes, bracketed time, quoted
# request line (method, path, protocol), status, size, quoted referrer, quoted agent.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LOG_LINE_REGEX = (
    rf"^({_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}) - - \[([^\]]*)\] "
    r'"(GET) (/[^ "]*) HTTP/([^" ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" (?:"|".*")([^"]*)"\z'
)


def well_shaped(value: str = "value", method: str = "GET"):
    """Whether a line has the access-log shape with a real bracketed time; ``method`` is a pattern."""
    v = F.col(value)
    shape = LOG_LINE_REGEX.replace("(GET)", f"({method})")
    time_text = F.regexp_extract(v, shape, 2)
    real_time = W.instant_from_text(time_text).isNotNull()
    time_shape = time_text.rlike(r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")
    return F.coalesce(v.rlike(shape) & time_shape & real_time, F.lit(False))


def filter_action_prefix(spark: SparkSession, data_dir: str, prefix: str = "o") -> DataFrame:
    """Lines whose first ``act`` value starts with ``prefix`` (looser than the order test)."""
    log = weblog(spark, data_dir).withColumn("_act", W.param("value", "act"))
    kept = log.transform(keep(F.coalesce(F.col("_act").startswith(prefix), F.lit(False))))
    return unique_lines(kept, "value")


def filter_max_line_length(spark: SparkSession, data_dir: str, max_bytes: int | None = 1024) -> DataFrame:
    """Lines whose UTF-8 length plus the LF is below ``max_bytes``; all lines when None."""
    log = weblog(spark, data_dir)
    if max_bytes is not None:
        log = log.where(F.octet_length("value") + 1 < F.lit(max_bytes))
    return unique_lines(log, "value")


def write_compressed_log(spark: SparkSession, data_dir: str, dest: str | None = None, codec: str = "gzip") -> DataFrame:
    """Write the distinct log lines as compressed text; refuse an existing destination."""
    dest = dest or fresh_dir(spark, "compressed_log")
    write_compressed_text(unique_lines(weblog(spark, data_dir), "value"), dest, codec)
    return spark.read.option("lineSep", "\n").text(dest)


def _views(log: DataFrame, *extra) -> DataFrame:
    return unique_lines(log.where(F.col("value").contains(W.VIEW_TOKEN)), *extra)


def recommended_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: view lines, those from a recommendation, and their share."""
    views = _views(
        weblog(spark, data_dir),
        W.param("value", "pid").alias("pid"),
        F.col("value").contains(W.RECOMMENDED_TOKEN).cast("int").alias("rec"),
    ).transform(keep(F.col("pid") != ""))
    agg = views.groupBy("pid").agg(F.count(F.lit(1)).alias("views"), F.sum("rec").cast("bigint").alias("recommended"))
    return agg.withColumn("share", F.col("recommended") / F.col("views"))


def view_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: view lines, order lines with a valid triple of it, and their ratio."""
    log = weblog(spark, data_dir)
    views = _views(log, W.param("value", "pid").alias("pid")).transform(keep(F.col("pid").isNotNull()))
    view_counts = views.groupBy("pid").agg(F.count(F.lit(1)).alias("views"))
    items = orders.valid_order_items(log).select("pid", *LINE_KEY).distinct()
    order_counts = items.groupBy("pid").agg(F.count(F.lit(1)).alias("order_lines"))
    joined = view_counts.join(order_counts, "pid", "full_outer").select(
        "pid",
        F.coalesce("views", F.lit(0).cast("bigint")).alias("views"),
        F.coalesce("order_lines", F.lit(0).cast("bigint")).alias("order_lines"),
    )
    return joined.withColumn("conversion", F.when(F.col("views") > 0, F.col("order_lines") / F.col("views")))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carted product: visitors who carted it and those who never ordered it."""
    log = weblog(spark, data_dir)
    visitor = W.param("value", "erUid").alias("visitor")

    def products(token: str) -> DataFrame:
        lists = orders.item_lists(log, token, visitor).transform(keep(F.col("visitor").isNotNull()))
        return orders.explode_items(lists).transform(keep("valid")).select("pid", "visitor").distinct()

    carted = products(W.CART_TOKEN).withColumn("ordered", F.lit(0))
    ordered_pairs = products(W.ORDER_TOKEN).withColumn("ordered", F.lit(1))
    pairs = carted.unionByName(ordered_pairs).groupBy("pid", "visitor").agg(
        F.min("ordered").alias("only_ordered"), F.max("ordered").alias("ordered")
    )
    return pairs.where("only_ordered = 0").groupBy("pid").agg(
        F.count(F.lit(1)).alias("carting_visitors"), F.count_if(F.col("ordered") == 0).alias("abandoning_visitors")
    )


def top_level(cat):
    """Top level of a category path, or of a leaf's own name; null if empty."""
    top = F.regexp_extract(cat, r"^([^,_]*)", 1)
    return F.when(cat.isNotNull() & (top != ""), top)


def product_categories(log: DataFrame) -> DataFrame:
    """``(pid, category)``: the top level most frequent on a product's view lines, ties by smaller text."""
    views = _views(log, W.param("value", "pid").alias("pid"), top_level(W.param("value", "cat")).alias("category"))
    per_cat = views.transform(keep(F.col("pid").isNotNull() & F.col("category").isNotNull())).groupBy("pid", "category").count()
    best = per_cat.groupBy("pid").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("category"))).alias("b"))
    return best.select("pid", F.col("b.category").alias("category"))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per top-level category, each product's category taken from its views."""
    log = weblog(spark, data_dir)
    totals = orders.revenue_by_product(orders.order_items(log))
    return totals.join(product_categories(log), "pid", "left").groupBy("category").agg(F.sum("revenue").alias("revenue"))


def category_view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """View lines at each of the four category levels, as a rollup of the leaf's parts."""
    views = _views(weblog(spark, data_dir), W.param("value", "cat").alias("cat")).transform(keep(F.col("cat") != ""))
    parts = F.split(F.substring_index("cat", ",", -1), "_")
    levels = [F.array_join(F.slice(parts, 1, n), "_") for n in range(1, 5)]
    leveled = views.select(
        *[F.when(F.size(parts) >= n, lv).alias(f"l{n}") for n, lv in zip(range(1, 5), levels)]
    )
    rolled = leveled.rollup("l1", "l2", "l3", "l4").agg(
        F.count(F.lit(1)).alias("views"), F.grouping_id().alias("_g")
    )
    # grouping_id bits: l1=8, l2=4, l3=2, l4=1; level n groups by the first n columns.
    level = F.when(F.col("_g") == 7, 1).when(F.col("_g") == 3, 2).when(F.col("_g") == 1, 3).when(F.col("_g") == 0, 4)
    category = F.element_at(F.array("l1", "l2", "l3", "l4"), level)
    return (
        rolled.select(level.alias("level"), category.alias("category"), "views")
        .where(F.col("level").isNotNull() & F.col("category").isNotNull())
    )


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and distinct lines per local day."""
    lines = unique_lines(
        W.with_time_text(weblog(spark, data_dir)), W.param("value", "erUid").alias("visitor"),
        W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day"),
    ).transform(keep((F.col("visitor") != "") & F.col("day").isNotNull()))
    return lines.groupBy("day").agg(
        F.count_distinct("visitor").alias("visitors"), F.count(F.lit(1)).alias("lines")
    )


def search_events(log: DataFrame, *extra) -> DataFrame:
    """One row per decoded, lower-cased term of each search line: ``term, visitor`` and ``extra`` columns."""
    searches = unique_lines(
        log.where(F.col("value").contains(W.SEARCH_TOKEN)),
        W.param("value", "keywords").alias("keywords"),
        W.param("value", "erUid").alias("visitor"),
        *extra,
    ).transform(keep(F.col("keywords").isNotNull()))
    others = [c for c in searches.columns if c not in (*LINE_KEY, "keywords")]
    decoded = percent_decode(percent_decode(F.col("keywords")))
    terms = searches.select(*others, F.explode(F.split(decoded, ",")).alias("term"))
    return terms.transform(keep(F.col("term") != "")).withColumn("term", simple_lower("term"))


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded, lower-cased search term: occurrences and distinct searching visitors."""
    terms = search_events(weblog(spark, data_dir))
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("visitor").alias("visitors")
    )


def top_search_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most searched terms with two-digit ranks."""
    counts = search_events(weblog(spark, data_dir)).groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    return ranking.top_k_labelled(counts, "searches", "term", k)


def top_visitors_by_lines(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` visitors with most lines and their share of all lines with a visitor."""
    lines = unique_lines(weblog(spark, data_dir), W.param("value", "erUid").alias("visitor")).transform(keep(F.col("visitor") != ""))
    per_visitor = lines.groupBy("visitor").agg(F.count(F.lit(1)).alias("lines"))
    total = per_visitor.agg(F.sum("lines")).scalar()
    top = ranking.number_rows(ranking.top_k(per_visitor, "lines", ["visitor"], k), "lines", ["visitor"])
    return top.select(F.col("rank").cast("int"), "visitor", "lines", (F.col("lines") / total).alias("share"))


def _session_events(log: DataFrame) -> DataFrame:
    events = unique_lines(
        W.with_time_text(log),
        W.param("value", "erUid").alias("visitor"),
        W.instant_from_text(F.col(W.TIME_TEXT)).alias("ts"),
        F.col("value").contains(W.VIEW_TOKEN).cast("int").alias("views"),
        F.col("value").contains(W.ORDER_TOKEN).cast("int").alias("orders"),
    )
    return where_computed(events, F.col("visitor").isNotNull() & F.col("ts").isNotNull())


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per visitor split by ``gap_minutes`` of inactivity."""
    s = sessions.sessions(_session_events(weblog(spark, data_dir)), "visitor", "ts", gap_minutes * 60, ("views", "orders"))
    return s.select("visitor", "session_start", "session_end", "lines", "views", "orders")


def session_conversion(spark: SparkSession, data_dir: str, gap_minutes: int = 30, utc_offset: str = "+08:00") -> DataFrame:
    """Per local day of session start: sessions, sessions with an order, and their rate."""
    s = sessions.sessions(_session_events(weblog(spark, data_dir)), "visitor", "ts", gap_minutes * 60, ("orders",))
    day = _local_date(F.col("session_start"), utc_offset)
    per_day = s.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("orders") > 0).alias("converted")
    )
    return per_day.withColumn("rate", F.col("converted") / F.col("sessions"))


def _local_date(instant, utc_offset: str):
    """Calendar date of an instant at a fixed ``+hh:mm`` offset, whatever the session time zone."""
    sign = -1 if utc_offset.startswith("-") else 1
    hours, minutes = utc_offset.lstrip("+-").split(":")
    shift = sign * (int(hours) * 3600 + int(minutes) * 60)
    return F.date_from_unix_date(F.floor((F.unix_seconds(instant) + shift) / 86400).cast("int"))


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines without the access-log shape, with reason ``empty`` or ``bad_shape``; any request method is good.

    All lines are written in one pass, the well-shaped ones (``quarantined=false``) for
    later jobs.
    """
    reason = F.when(F.col("value") == "", "empty").otherwise("bad_shape")
    lines = unique_lines(weblog(spark, data_dir), "value").withColumn("quarantined", ~well_shaped(method="[A-Z]+"))
    lines = lines.withColumn("reason", F.when(F.col("quarantined"), reason))
    out = out or fresh_dir(spark, "quarantine")
    lines.write.partitionBy("quarantined").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).where("quarantined").select(*LINE_KEY, "reason")


def parse_log_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed event table of well-shaped lines, written as Parquet."""
    out = out or fresh_dir(spark, "log_events")
    shaped = unique_lines(weblog(spark, data_dir), "value").withColumn("_ok", well_shaped())
    lines = W.with_time_text(shaped.transform(keep(F.col("_ok"))).drop("_ok"))
    v = F.col("value")
    path = F.regexp_extract(v, LOG_LINE_REGEX, 4)
    size = F.regexp_extract(v, LOG_LINE_REGEX, 7)
    events = lines.select(
        *LINE_KEY,
        F.regexp_extract(v, LOG_LINE_REGEX, 1).alias("ip"),
        W.instant_from_text(F.col(W.TIME_TEXT)).alias("event_time"),
        *[W.param(path, name).alias(alias) for name, alias in
          [("act", "act"), ("uid", "uid"), ("pid", "pid"), ("cat", "cat"), ("plist", "plist"), ("erUid", "eruid")]],
        F.regexp_extract(v, LOG_LINE_REGEX, 6).cast("int").alias("status"),
        F.when(size != "-", size.try_cast("bigint")).alias("bytes"),
        F.regexp_extract(v, LOG_LINE_REGEX, 9).alias("agent"),
    )
    return materialize(events, out)


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose event time is earlier than the latest time of earlier lines in the file."""
    log = W.with_time_text(weblog(spark, data_dir)).select(*LINE_KEY, W.instant_from_text(F.col(W.TIME_TEXT)).alias("ts"))
    log = log.transform(keep(F.col("ts").isNotNull()))
    chunked = ordered.drop_copies_in_order(ordered.with_chunk(log))
    with_max = ordered.max_before(chunked, "ts", "latest_before")
    lag = F.unix_seconds("latest_before") - F.unix_seconds("ts")
    return with_max.where(F.col("ts") < F.col("latest_before")).select(*LINE_KEY, lag.alias("lateness_seconds"))


def dedupe_log_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Drop copies and immediate client retries (a line equal to the line before it).

    ``dropped`` on a kept line is the number of retries of it that were dropped.
    The kept lines are written as a Parquet table.
    """
    out = out or fresh_dir(spark, "deduped_log")
    # A digest stands for each line while lines are put in order; texts move only once, at the end.
    digest = F.struct(F.xxhash64("value").alias("hash"), F.octet_length("value").alias("size")).alias("digest")
    lines = weblog(spark, data_dir).select(*LINE_KEY, digest)
    with_prev = ordered.previous_value(ordered.drop_copies_in_order(ordered.with_chunk(lines)), "digest", "_prev")
    retry = F.coalesce(F.col("digest") == F.col("_prev"), F.lit(False))
    flagged = materialize(with_prev.select(*LINE_KEY, "_chunk", retry.alias("_retry")), f"{out}-order")
    head = flagged.withColumn("_head_off", F.when(~F.col("_retry"), F.col("byte_offset")))
    retries = (
        ordered.max_before(head, "_head_off", "_head_before")
        .where("_retry")
        .groupBy("log_file", F.col("_head_before").alias("byte_offset"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    kept = flagged.where(~F.col("_retry")).select(*LINE_KEY).join(retries, LINE_KEY, "left")
    result = unique_lines(weblog(spark, data_dir), "value").join(kept, LINE_KEY).select(
        *LINE_KEY, "value", F.coalesce("dropped", F.lit(0).cast("bigint")).alias("dropped")
    )
    return materialize(result, out)


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per local day (HyperLogLog++, exact below 100)."""
    rows = W.with_time_text(weblog(spark, data_dir)).select(
        W.param("value", "erUid").alias("visitor"), W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")
    ).transform(keep(F.col("visitor").isNotNull() & F.col("day").isNotNull()))
    return sketches.distinct_estimate(rows, "day", "visitor", "visitors_estimate")


def approx_distinct_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewed products per top-level category (exact below 100)."""
    views = weblog(spark, data_dir).where(F.col("value").contains(W.VIEW_TOKEN)).select(
        W.param("value", "pid").alias("pid"), top_level(W.param("value", "cat")).alias("category")
    ).transform(keep((F.col("pid") != "") & F.col("category").isNotNull()))
    return sketches.distinct_estimate(views, "category", "pid", "products_estimate")


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of all views, found with bounded per-task summaries."""
    views = _views(weblog(spark, data_dir), W.param("value", "pid").alias("pid")).transform(keep(F.col("pid") != ""))
    return sketches.heavy_hitters(views.select("pid"), "pid", "views_estimate")




# Reference SQL (DuckDB dialect, tables as views named after them).
DAILY_ACTIVE_VISITORS_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
p AS (SELECT {param('erUid')} AS visitor, CAST({local_time()} AS DATE) AS day FROM lines)
SELECT day, count(DISTINCT visitor) AS visitors, count(*) AS lines FROM p
WHERE visitor <> '' AND day IS NOT NULL GROUP BY day
"""

RECOMMENDED_VIEW_SHARE_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
v AS (SELECT {param('pid')} AS pid, contains(value, ';eturec=1;') AS rec FROM lines WHERE contains(value, ';act=view;'))
SELECT pid, count(*) AS views, CAST(sum(CAST(rec AS INTEGER)) AS BIGINT) AS recommended,
       sum(CAST(rec AS INTEGER)) / count(*) AS share
FROM v WHERE pid <> '' GROUP BY pid
"""

TOP_VISITORS_BY_LINES_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
v AS (SELECT {param('erUid')} AS visitor FROM lines),
c AS (SELECT visitor, count(*) AS lines FROM v WHERE visitor <> '' GROUP BY visitor)
SELECT CAST(rn AS INTEGER) AS rank, visitor, lines, share FROM (
  SELECT visitor, lines, lines / sum(lines) OVER () AS share, row_number() OVER (ORDER BY lines DESC, visitor) AS rn FROM c
) WHERE rn <= 20
"""

FILTER_MAX_LINE_LENGTH_SQL = """
SELECT log_file, byte_offset, any_value(value) AS value FROM weblog
WHERE octet_length(encode(value)) + 1 < 1024 GROUP BY log_file, byte_offset
"""

FILTER_ACTION_PREFIX_SQL = f"""
WITH lines AS ({DISTINCT_LINES})
SELECT log_file, byte_offset, value FROM lines WHERE starts_with({param('act')}, 'o')
"""

WRITE_COMPRESSED_LOG_SQL = f"SELECT value FROM ({DISTINCT_LINES})"

VIEW_TO_ORDER_CONVERSION_SQL = f"""
WITH {ORDER_ITEMS},
views AS (SELECT {param('pid')} AS pid, count(*) AS views FROM lines WHERE contains(value, ';act=view;')
          AND {param('pid')} IS NOT NULL GROUP BY 1),
ords AS (SELECT pid, count(DISTINCT (log_file, byte_offset)) AS order_lines FROM valid GROUP BY pid)
SELECT COALESCE(views.pid, ords.pid) AS pid, COALESCE(views, 0) AS views, COALESCE(order_lines, 0) AS order_lines,
       CASE WHEN COALESCE(views, 0) > 0 THEN COALESCE(order_lines, 0) / views END AS conversion
FROM views FULL OUTER JOIN ords ON views.pid = ords.pid
"""

CART_ABANDONMENT_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
l AS (SELECT value, {param('erUid')} AS visitor, {param('plist')} AS plist,
             contains(value, ';act=cart;') AS is_cart, contains(value, ';act=order;') AS is_order FROM lines),
toks AS (SELECT visitor, is_cart, is_order, string_split(rtrim(plist, ','), ',') AS t FROM l
         WHERE visitor <> '' AND (is_cart OR is_order) AND rtrim(plist, ',') <> ''),
idx AS (SELECT *, unnest(range(0, (len(t) + 1) // 3)) AS i FROM toks),
good AS (SELECT visitor, is_cart, is_order, t[3 * i + 1] AS pid FROM idx
         WHERE regexp_full_match(t[3 * i + 2], '[+-]?[0-9]+') AND TRY_CAST(t[3 * i + 2] AS INTEGER) IS NOT NULL
           AND regexp_full_match(t[3 * i + 3], '[+-]?[0-9]+') AND TRY_CAST(t[3 * i + 3] AS INTEGER) IS NOT NULL),
carted AS (SELECT DISTINCT pid, visitor FROM good WHERE is_cart),
ordered AS (SELECT DISTINCT pid, visitor FROM good WHERE is_order)
SELECT c.pid, count(*) AS carting_visitors, count(*) FILTER (WHERE o.pid IS NULL) AS abandoning_visitors
FROM carted c LEFT JOIN ordered o ON c.pid = o.pid AND c.visitor = o.visitor GROUP BY c.pid
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {ORDER_ITEMS},
v AS (SELECT {param('pid')} AS pid, regexp_extract({param('cat')}, '^([^,_]*)', 1) AS top FROM lines
      WHERE contains(value, ';act=view;')),
counts AS (SELECT pid, top, count(*) AS n FROM v WHERE pid IS NOT NULL AND top <> '' GROUP BY pid, top),
best AS (SELECT pid, top FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY n DESC, top) AS rn FROM counts) WHERE rn = 1),
totals AS (SELECT pid, SUM(revenue) AS revenue FROM valid GROUP BY pid)
SELECT best.top AS category, CAST(SUM(totals.revenue) AS BIGINT) AS revenue
FROM totals LEFT JOIN best USING (pid) GROUP BY 1
"""

CATEGORY_VIEW_ROLLUP_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
v AS (SELECT string_split(string_split({param('cat')}, ',')[-1], '_') AS parts FROM lines
      WHERE contains(value, ';act=view;') AND {param('cat')} <> ''),
levels AS (SELECT unnest(range(1, 5)) AS level, parts FROM v)
SELECT CAST(level AS INTEGER) AS level, array_to_string(parts[1:level], '_') AS category, count(*) AS views
FROM levels WHERE len(parts) >= level GROUP BY 1, 2
"""

_SESSION_EVENTS = f"""
lines AS ({DISTINCT_LINES}),
ev AS (SELECT {param('erUid')} AS visitor, {instant()} AS ts,
              CAST(contains(value, ';act=view;') AS INTEGER) AS is_view,
              CAST(contains(value, ';act=order;') AS INTEGER) AS is_order FROM lines),
marked AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new
           FROM ev WHERE visitor IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY ts)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY visitor ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM marked),
sessions AS (SELECT visitor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines,
                    CAST(sum(is_view) AS BIGINT) AS views, CAST(sum(is_order) AS BIGINT) AS orders
             FROM numbered GROUP BY visitor, sid)
"""

VISITOR_SESSIONS_SQL = f"""
WITH {_SESSION_EVENTS}
SELECT visitor, session_start, session_end, lines, views, orders FROM sessions
"""

SESSION_CONVERSION_SQL = f"""
WITH {_SESSION_EVENTS}
SELECT CAST(DATE '1970-01-01' + CAST(floor((epoch(session_start) + 28800) / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS sessions, count(*) FILTER (WHERE orders > 0) AS converted,
       count(*) FILTER (WHERE orders > 0) / count(*) AS rate
FROM sessions GROUP BY 1
"""

QUARANTINE_BAD_LOG_LINES_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
shaped AS (SELECT log_file, byte_offset, value,
  regexp_full_match(value, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.]){{3}}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]) - - '
    || '\\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\\] "[A-Z]+ /[^ "]* HTTP/[^" ]+" '
    || '[0-9]{{3}} ([0-9]+|-) "[^"]*" ".*"')
  AND {instant()} IS NOT NULL AS ok FROM lines)
SELECT log_file, byte_offset, CASE WHEN value = '' THEN 'empty' ELSE 'bad_shape' END AS reason
FROM shaped WHERE NOT COALESCE(ok, false)
"""

LATE_LOG_LINES_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
t AS (SELECT log_file, byte_offset, {instant()} AS ts FROM lines),
m AS (SELECT *, max(ts) OVER (PARTITION BY log_file ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM t WHERE ts IS NOT NULL)
SELECT log_file, byte_offset, CAST(epoch(mx) - epoch(ts) AS BIGINT) AS lateness_seconds FROM m WHERE ts < mx
"""

DEDUPE_LOG_LINES_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
r AS (SELECT *, COALESCE(value = lag(value) OVER (PARTITION BY log_file ORDER BY byte_offset), false) AS retry FROM lines),
runs AS (SELECT *, sum(CASE WHEN retry THEN 0 ELSE 1 END) OVER (PARTITION BY log_file ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS run FROM r),
sized AS (SELECT *, count(*) OVER (PARTITION BY log_file, run) - 1 AS dropped FROM runs)
SELECT log_file, byte_offset, value, dropped FROM sized WHERE NOT retry
"""

_SHAPE_SQL_RE = (
    r"((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:[.](?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}) - - "
    r'\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "[A-Z]+ (/[^ "]*) HTTP/[^" ]+" '
    r'([0-9]{3}) ([0-9]+|-) "[^"]*" "(.*)"'
)

PARSE_LOG_EVENTS_SQL = f"""
WITH lines AS ({DISTINCT_LINES}),
m AS (SELECT log_file, byte_offset, value, regexp_extract(value, '{_SHAPE_SQL_RE}', ['ip', 't', 'path', 'status', 'size', 'agent']) AS g
      FROM lines WHERE regexp_full_match(value, '{_SHAPE_SQL_RE}') AND {instant()} IS NOT NULL)
SELECT log_file, byte_offset, g.ip AS ip, {instant()} AS event_time,
       {param('act', 'g.path')} AS act, {param('uid', 'g.path')} AS uid, {param('pid', 'g.path')} AS pid,
       {param('cat', 'g.path')} AS cat, {param('plist', 'g.path')} AS plist, {param('erUid', 'g.path')} AS eruid,
       CAST(g.status AS INTEGER) AS status, TRY_CAST(g.size AS BIGINT) AS bytes, g.agent AS agent
FROM m
"""
