"""Common paths against counting every path of every visit."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

from conftest import duck, log_line, write_table

from salesrank.plans import paths
from salesrank.plans.sql_fragments import DISTINCT_LINES, instant, param

SCHEMA = "log_file string, byte_offset bigint, value string"


def counted(folder) -> dict:
    """Paths and their visits, from the lines in order of visitor and time."""
    sql = f"""SELECT {param('erUid')} AS visitor, epoch({instant()}) AS ts, value, {param('cat')} FROM ({DISTINCT_LINES})
              WHERE visitor <> '' AND ts IS NOT NULL ORDER BY visitor, ts, log_file, byte_offset"""
    visits, last = [], (None, 0)
    for visitor, ts, value, cat in duck(folder, sql):
        if visitor != last[0] or ts - last[1] > 1800:
            visits.append([])
        last = visitor, ts
        step = next((a for a in ("search", "cart", "order", "view") if f";act={a};" in value), None)
        top = (cat or "").split(",")[0].split("_")[0]
        step = f"view {top}" if step == "view" and top else step
        if step and visits[-1][-1:] != [step]:
            visits[-1].append(step)
    visits = [v for v in visits if v]
    least = max(2, -(-len(visits) // 1000))
    found, length = {}, 2
    while True:
        support = Counter(p for v in visits for p in {tuple(v[i : i + length]) for i in range(len(v) - length + 1)})
        frequent = {p: n for p, n in support.items() if n >= least}
        if not frequent:
            return found
        found |= frequent
        length += 1


def test_paths_equal_counting_all(spark, data_root, scratch):
    # Made-up visits: many lines a minute, pauses of exactly 30 minutes, equal times and other actions.
    rng, rows = Random(5), []
    fragments = [";act=view;cat=A,A_1;", ";act=view;cat=B_2;", ";act=view;", ";act=view;cat=;", ";act=search;", ";act=cart;", ";act=order;", ";act=logout;"]
    for visitor in ("a", "b", "c", ""):
        at = datetime(2031, 3, 3)
        for _ in range(150):
            at += timedelta(seconds=rng.choice([0, 1, 5, 40, 1800, 1801]))
            line = log_line(rng.choice(fragments), at.strftime("%d/%b/%Y:%H:%M:%S +0800"), visitor)
            rows.append((rng.choice("fg"), len(rows), line))
    # Lines that come twice, one without text and one without a time.
    rows += [*rows[:20], ("f", len(rows), None), ("g", len(rows), "GET /action?;act=cart;erUid=a;")]
    made = write_table(spark, rows, SCHEMA, scratch, "weblog")
    for folder in (made, str(data_root / "sf0.001"), str(data_root / "sf0.01")):
        got = paths.visit_paths(spark, folder).collect()
        expected = counted(folder)
        assert len(got) == len(expected) > 0
        assert {tuple(r.path): r.visits for r in got} == expected


def test_no_visits_give_no_paths(spark, scratch):
    folder = write_table(spark, [("f", 0, "")], SCHEMA, scratch, "weblog")
    assert paths.visit_paths(spark, folder).collect() == []


def test_steps_number_visits_with_one_shuffle_of_the_lines(spark):
    # Made-up lines: 59 seconds apart, so that equal steps go on from one minute to the next.
    steps = ["cart", "cart", None, "cart", "order", "order", None, "search"]
    start = datetime(2031, 3, 3)
    lines = [("f", i, "a", start + timedelta(seconds=59 * i), step) for i, step in enumerate(steps)]
    lines.append(("f", 99, "a", start + timedelta(days=1), "search"))
    events = spark.createDataFrame(lines, "log_file string, byte_offset bigint, visitor string, at timestamp, step string")
    found = paths.visit_steps(events, 1800)
    got = sorted((r.visit.session_start.day, r.position, r.before, r.step) for r in found.collect())
    assert got == [(3, 1, None, "cart"), (3, 2, "cart", "order"), (3, 3, "order", "search"), (4, 1, None, "search")]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One of the lines and one of the minutes' summaries, which are few enough here to be joined by broadcast.
    assert plan.count("+- Exchange hashpartitioning") == 2
