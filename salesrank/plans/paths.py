"""Paths through the shop: which steps directly follow one another in many visits.

A crawler may stay for days in one visit, so no step here puts a whole visit on one task:
steps are numbered minute by minute, and paths are grown by joining neighbouring positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators.sessions import bucket_of, bucket_sessions
from salesrank.plans.traffic import top_level
from salesrank.session import cut_lineage, fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import LINE_KEY, keep, unique_lines, weblog


def _step() -> Column:
    """What a line does: search, cart, order, or view with the top-level category; null for others."""
    value = F.col("value")
    view = F.concat_ws(" ", F.lit("view"), top_level(W.param(value, "cat")))
    return (
        F.when(value.contains(W.SEARCH_TOKEN), "search").when(value.contains(W.CART_TOKEN), "cart")
        .when(value.contains(W.ORDER_TOKEN), "order").when(value.contains(W.VIEW_TOKEN), view)
    )


def visit_steps(events: DataFrame, gap_seconds: int) -> DataFrame:
    """``visit, position, before, step``: each visit's steps numbered from 1, equal ones in a row as one.

    ``before`` is the visit's step before this one, null for its first. ``events`` has the
    line key, ``visitor``, ``at`` and ``step``; lines without a step only keep a visit going.

    Lines are shuffled once, by visitor and minute. The minutes' summaries tell both where
    visits begin and how many steps came before, and are joined back in the same partitioning.
    """
    in_minute = Window.partitionBy("visitor", "_minute").orderBy("at", *LINE_KEY)
    lines = events.withColumn("_minute", bucket_of("at", min(60, gap_seconds)))
    # The join below asks this of its side of the lines; asked of all, both sides share one shuffle.
    lines = lines.where(F.col("visitor").isNotNull() & F.col("_minute").isNotNull())
    before = F.last("step", ignorenulls=True).over(in_minute.rowsBetween(Window.unboundedPreceding, -1))
    # A turn is a step that differs from the one before; other lines have no turn number.
    lines = lines.withColumn("_before", before).withColumn("_new", F.col("step").isNotNull() & ~F.col("step").eqNullSafe(F.col("_before")))
    turn = F.count_if("_new").over(in_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lines = lines.withColumn("_turn", F.when(F.col("_new"), turn))
    minutes = bucket_sessions(lines, "visitor", "at", gap_seconds, "_minute", [
        F.max("_turn").alias("_turns"), F.min_by("step", "_turn").alias("_first_step"), F.max_by("step", "_turn").alias("_last_step")
    ])
    by_minute = Window.partitionBy("visitor", "session_start").orderBy("_minute")
    minutes = minutes.where(F.col("_turns").isNotNull()).withColumn("_earlier", F.lag("_last_step").over(by_minute))
    # A minute that goes on with the step before it adds one turn less.
    minutes = minutes.withColumn("_same", F.col("_first_step").eqNullSafe(F.col("_earlier")).cast("int"))
    until = F.sum(F.col("_turns") - F.col("_same")).over(by_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    minutes = minutes.select("visitor", "_minute", "session_start", "_earlier", "_same", (until - F.col("_turns")).alias("_offset"))
    numbered = lines.where("_new").join(minutes, ["visitor", "_minute"]).where(F.col("_turn") > F.col("_same"))
    return numbered.select(
        F.struct("visitor", "session_start").alias("visit"), (F.col("_offset") + F.col("_turn")).alias("position"),
        F.coalesce("_before", "_earlier").alias("before"), "step",
    )


def frequent_paths(steps: DataFrame, least_visits: int) -> DataFrame:
    """``path, visits``: runs of two or more steps that occur in at least ``least_visits`` visits.

    Paths of two steps are read off the steps. A path can only be frequent if it is without
    its first and without its last step, so each round grows frequent paths by one step.
    There is one round per length found, and one more. ``position`` is that of a path's last step.
    """
    spark = steps.sparkSession
    longer = steps.where(F.col("before").isNotNull()).select("visit", "position", F.array("before", "step").alias("path"))
    found = []
    while True:
        visits = longer.select("path", "visit").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("visits"))
        found.append(materialize(visits.where(F.col("visits") >= least_visits), fresh_dir(spark, "paths")))
        if found[-1].isEmpty():
            return reduce(DataFrame.unionByName, found)
        places = longer.join(found[-1], "path", "left_semi")
        following = places.select("visit", (F.col("position") - 1).alias("position"), F.element_at("path", -1).alias("next"))
        longer = places.join(following, ["visit", "position"]).select(
            "visit", (F.col("position") + 1).alias("position"), F.array_append("path", F.col("next")).alias("path")
        )
        longer = materialize(longer, fresh_dir(spark, "path-places"))


def visit_paths(spark: SparkSession, data_dir: str, gap_minutes: int = 30, one_in: int = 1000) -> DataFrame:
    """Paths that occur in at least one in ``one_in`` visits with a step, and in two at least."""
    events = unique_lines(
        W.with_time_text(weblog(spark, data_dir)), W.param("value", "erUid").alias("visitor"),
        W.instant_from_text(F.col(W.TIME_TEXT)).alias("at"), _step().alias("step"),
    ).transform(keep((F.col("visitor") != "") & F.col("at").isNotNull()))
    steps = materialize(visit_steps(cut_lineage(events), gap_minutes * 60), fresh_dir(spark, "visit-steps"))
    visits = steps.where("position = 1").count()
    return frequent_paths(steps, max(2, -(-visits // one_in)))
