"""Jobs against plain-Python versions over the same tables (decoding, archives, itemsets)."""

import io
import itertools
import math
import re
import tarfile
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from conftest import duck

from salesrank.plans import archives, baskets, revenue, traffic
from salesrank.plans.sql_fragments import ORDER_ITEMS

SCALES = ["sf0.001", "sf0.01", "odd"]


def _lines(d):
    df = pd.read_parquet(Path(d) / "weblog.parquet")
    return df.drop_duplicates(["log_file", "byte_offset"])


def _param(value, name):
    m = re.search(f";{name}=([^;]*);", value)
    return m.group(1) if m else None


def _unquote(text):
    out = bytearray()
    i = 0
    raw = text.encode("utf-8")
    while i < len(raw):
        if raw[i] == 0x25 and re.fullmatch(rb"[0-9A-Fa-f]{2}", raw[i + 1 : i + 3] or b""):
            out.append(int(raw[i + 1 : i + 3], 16))
            i += 3
        else:
            out.append(raw[i])
            i += 1
    return out.decode("utf-8", errors="replace")


@pytest.mark.parametrize("scale", SCALES)
def test_search_terms(spark, data_root, scale):
    d = str(data_root / scale)
    searches, visitors = Counter(), {}
    for value in _lines(d)["value"]:
        if ";act=search;" not in value:
            continue
        kw = _param(value, "keywords")
        if kw is None:
            continue
        for term in _unquote(_unquote(kw)).split(","):
            if term:
                term = term.lower()
                searches[term] += 1
                visitor = _param(value, "erUid")
                visitors.setdefault(term, set())
                if visitor is not None:
                    visitors[term].add(visitor)
    got = {r.term: (r.searches, r.visitors) for r in traffic.search_term_counts(spark, d).collect()}
    assert got == {t: (n, len(visitors[t])) for t, n in searches.items()}
    top = [(r.rank, r.term, r.searches) for r in traffic.top_search_terms(spark, d).collect()]
    expected = sorted(searches.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == [(f"{i + 1:02d}", t, n) for i, (t, n) in enumerate(expected)]


def _read_archive(content):
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as archive:
            out = []
            for member in archive.getmembers():
                if member.isfile():
                    data = archive.extractfile(member).read()
                    out.append((member.name, [b.decode("utf-8", "replace") for b in data.splitlines()]))
            return out
    except (tarfile.TarError, EOFError, OSError):
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_archives(spark, data_root, scale, scratch):
    d = str(data_root / scale)
    table = pd.read_parquet(Path(d) / "log_archives.parquet")
    expected_lines, status, order_lines = set(), {}, []
    for row in table.itertuples():
        members = _read_archive(bytes(row.content))
        status[row.archive_name] = ("unreadable", 0) if members is None else ("landed", sum(len(ls) for _, ls in members))
        for member, ls in members or []:
            for no, line in enumerate(ls, start=1):
                expected_lines.add((row.archive_name, member, no, line))
                order_lines.append(line)
    got = {tuple(r) for r in archives.scan_tar_archive(spark, d).collect()}
    assert got == expected_lines
    landed = {r.archive_name: (r.status, r.lines) for r in archives.ingest_archive(spark, d, f"{scratch}/landed").collect()}
    assert landed == status
    assert sorted(r.value for r in spark.read.text(f"{scratch}/landed").collect()) == sorted(order_lines)

    digest = {}
    report = {r.archive_name: r for r in archives.archive_integrity_report(spark, d).collect()}
    for row in table.sort_values(["landed_at", "archive_id"]).itertuples():
        earlier = digest.get(bytes(row.content))
        rep = report[row.archive_name]
        assert rep.same_as == (earlier[1] if earlier and earlier[0] < row.landed_at else None)
        assert rep.readable == (status[row.archive_name][0] == "landed")
        digest.setdefault(bytes(row.content), (row.landed_at, row.archive_name))

    totals = Counter()
    for line in order_lines:
        if ";act=order;" not in line:
            continue
        plist = _param(line, "plist")
        tokens = (plist or "").rstrip(",").split(",") if plist and plist.rstrip(",") else []
        for i in range(0, len(tokens) - 2, 3):
            q, p = tokens[i + 1], tokens[i + 2]
            if re.fullmatch(r"[+-]?[0-9]+", q) and re.fullmatch(r"[+-]?[0-9]+", p):
                if -(2**31) <= int(q) < 2**31 and -(2**31) <= int(p) < 2**31:
                    totals[tokens[i]] += int(q) * int(p)
    expected = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    ranked = [(r.rank, r.pid, r.revenue) for r in archives.ingest_and_rank(spark, d).collect()]
    assert ranked == [(f"{i + 1:02d}", pid, rev) for i, (pid, rev) in enumerate(expected)]


def _apriori(baskets_, min_support):
    counts = Counter(item for b in baskets_ for item in b)
    level = {frozenset([i]): n for i, n in counts.items() if n >= min_support}
    found = dict(level)
    size = 1
    while level:
        size += 1
        items = sorted({i for s in level for i in s})
        candidates = set()
        for s in level:
            for i in items:
                if i not in s:
                    c = s | {i}
                    if all(frozenset(sub) in level for sub in itertools.combinations(c, size - 1)):
                        candidates.add(frozenset(c))
        level = {}
        for c in candidates:
            n = sum(1 for b in baskets_ if c <= b)
            if n >= min_support:
                level[c] = n
        found.update(level)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_itemsets_and_rules(spark, data_root, scale):
    d = str(data_root / scale)
    rows = duck(d, f"WITH {ORDER_ITEMS} SELECT log_file, byte_offset, pid FROM valid")
    by_line = {}
    for f, o, pid in rows:
        by_line.setdefault((f, o), set()).add(pid)
    baskets_ = [frozenset(b) for b in by_line.values()]
    n = len(baskets_)
    min_support = max(2, math.ceil(0.005 * n))
    found = _apriori(baskets_, min_support)
    got = {tuple(r["items"]): (r.size, r.support) for r in baskets.frequent_itemsets(spark, d).collect()}
    assert got == {tuple(sorted(s)): (len(s), c) for s, c in found.items()}
    rules = {}
    for s, c in found.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = s - {y}
            conf = c / found[ante]
            if conf >= 0.1:
                rules[(tuple(sorted(ante)), y)] = (c, round(conf, 9), round(conf / (found[frozenset([y])] / n), 9))
    got_rules = {
        (tuple(r.antecedent), r.consequent): (r.support, round(r.confidence, 9), round(r.lift, 9))
        for r in baskets.association_rules(spark, d).collect()
    }
    assert got_rules == rules


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_jobs_within_stated_bounds(spark, data_root, scale):
    d = str(data_root / scale)
    exact_visitors = {day: visitors for day, visitors, _ in duck(d, traffic.DAILY_ACTIVE_VISITORS_SQL)}
    for r in traffic.approx_daily_visitors(spark, d).collect():
        true = exact_visitors[r.day]
        assert (r.visitors_estimate == true) if true < 100 else abs(r.visitors_estimate - true) <= 0.05 * true

    views = Counter()
    for value in _lines(d)["value"]:
        if ";act=view;" in value:
            pid = _param(value, "pid")
            if pid:
                views[pid] += 1
    total = sum(views.values())
    reported = {r.pid: r.views_estimate for r in traffic.approx_top_viewed_products(spark, d).collect()}
    for pid, n in views.items():
        if n >= 0.01 * total:
            assert pid in reported
        if n < 0.005 * total:
            assert pid not in reported
    for pid, est in reported.items():
        assert views[pid] <= est <= views[pid] + 0.001 * total

    values = sorted(r[0] for r in duck(d, f"WITH {ORDER_ITEMS} SELECT SUM(revenue) FROM valid GROUP BY log_file, byte_offset"))
    n = len(values)
    for r in revenue.approx_order_value_quantiles(spark, d).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - r.quantile * n) <= 0.01 * n + 1 for k in ranks)
