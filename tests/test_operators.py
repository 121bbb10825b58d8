"""Scans, sessions, numbering and text helpers against brute-force versions."""

import gzip
import io
import os
import random
import tarfile
import zlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from salesrank.functions.text import percent_decode, split_words
from salesrank.operators import ordered, ranking, sessions
from salesrank.plans.words import count_words
from salesrank.sources.archives import archive_state, archive_states, read_archives, read_broken_archives, recovered_rows


def test_max_before_and_previous_value_cross_chunks(spark):
    rng = random.Random(7)
    rows = []
    for f in ("a", "b"):
        t = 1000
        for off in range(0, 4000, 37):
            t += rng.choice([5, 5, 5, -30, 0])
            rows.append((f, off, t, rng.choice(["x", "y"])))
    rows += rows[:5]  # copies of some rows
    df = spark.createDataFrame(rows, "log_file string, byte_offset bigint, t bigint, v string")
    chunked = ordered.drop_copies_in_order(ordered.with_chunk(df, chunk_bytes=300))
    got = {(r.log_file, r.byte_offset): (r.m, r.p) for r in
           ordered.previous_value(ordered.max_before(chunked, "t", "m"), "v", "p").collect()}
    expected = {}
    for f in ("a", "b"):
        seq = sorted({(o, t, v) for ff, o, t, v in rows if ff == f})
        best, prev = None, None
        for o, t, v in seq:
            expected[(f, o)] = (best, prev)
            best = t if best is None else max(best, t)
            prev = v
    assert got == expected


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2031, 3, 3, tzinfo=timezone.utc)
    events = []
    for v in ["hot"] * 400 + [f"v{i}" for i in range(60)]:
        events.append((v, base + timedelta(seconds=rng.randrange(0, 6 * 3600)), rng.randint(0, 1)))
    df = spark.createDataFrame(events, "visitor string, ts timestamp, orders int")
    got = sorted((r.visitor, r.session_start, r.session_end, r.lines, r.orders)
                 for r in sessions.sessions(df, "visitor", "ts", 1800, ("orders",)).collect())
    expected = []
    by_visitor = {}
    for v, ts, o in events:
        by_visitor.setdefault(v, []).append((ts, o))
    for v, evs in by_visitor.items():
        evs.sort()
        cur = None
        for ts, o in evs:
            if cur is None or (ts - cur[1]).total_seconds() > 1800:
                if cur:
                    expected.append((v, *cur))
                cur = [ts, ts, 1, o]
            else:
                cur[1] = ts
                cur[2] += 1
                cur[3] += o
        expected.append((v, *cur))
    strip = lambda rows: sorted((v, a.replace(tzinfo=None), b.replace(tzinfo=None), n, o) for v, a, b, n, o in rows)
    assert strip(got) == strip(expected)


def test_number_all_matches_sorted_order(spark):
    rng = random.Random(1)
    rows = [(f"k{i:04d}", rng.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "pid string, revenue bigint").repartition(7)
    got = [(r.position, r.pid) for r in ranking.number_all(df, "revenue", ["pid"]).orderBy("position").collect()]
    expected = [(i + 1, pid) for i, (pid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == expected


def test_word_tokens_follow_java_split(spark):
    text = spark.createDataFrame([("a  b\n a\r\na  \n\n   \ra\tb\nA\n",)], "text string")
    counts = {r.word: r["count"] for r in count_words(text).collect()}
    assert counts == {"": 3, "a": 3, "b": 1, "a\tb": 1, "A": 1}
    assert spark.range(1).select(split_words(F.lit("")).alias("w")).first().w == [""]


def test_percent_decode_twice(spark):
    # made-up search keywords: CJK text encoded twice, a plus sign and a stray percent
    row = spark.createDataFrame([("%25E9%25AB%259E%252Cru+x%zz",)], "k string").select(
        percent_decode(percent_decode("k")).alias("d")).first()
    assert row.d == "髞,ru+x%zz"


def test_text_reader_splits_cr_lf_crlf(spark, scratch):
    path = f"{scratch}/lines.txt"
    with open(path, "wb") as handle:
        handle.write(b"a\r\nb\rc\nd")
    assert [r.value for r in spark.read.text(path).collect()] == ["a", "b", "c", "d"]


def tar_gz(members, crlf=False):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as archive:
        info = tarfile.TarInfo("logs")
        info.type = tarfile.DIRTYPE
        archive.addfile(info)
        for name, text in members:
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            archive.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_broken_off_archives_give_what_arrived(spark, scratch):
    texts = [("logs/a", "".join(f"line {i * i}\r\n" for i in range(300)) + "end"), ("logs/" + "long" * 40, "größe\r\n" * 90), ("c", "x" * 512)]
    content = tar_gz(texts)
    plain = gzip.decompress(content)
    starts = [plain.index(text.encode()) for _, text in texts]
    for cut in [*range(1, 40), *range(40, len(content), 7), len(content) - 1]:
        arrived = zlib.decompressobj(wbits=31).decompress(content[:cut])
        expected = []
        for (name, text), start in zip(texts, starts):
            data = arrived[start : start + len(text.encode())]
            lines = data.decode(errors="replace").replace("\r\n", "\n").replace("\r", "\n").split("\n")
            last = lines.pop()
            lines += [last] if last and len(data) == len(text.encode()) else []
            expected += [(name, number, value) for number, value in enumerate(lines, start=1)]
        *lines, end = recovered_rows(content[:cut])
        assert [row[:3] for row in lines] == expected, cut
        assert end[4] == len(expected)
    half = content[: len(content) // 2]
    # Made-up damage: wrong bytes before the break, a wrong checksum, and data that is no archive.
    damaged = half[:60] + bytes(40) + half[100:]
    others = [content, damaged, content[:-8] + bytes(8), gzip.compress(b"text" * 4000 + os.urandom(900))[:-50], b"", b"text"]
    assert all(list(recovered_rows(other)) == [] for other in others)
    assert list(recovered_rows(content + half))[-1][4] == 300 + 1 + 90 + 1

    rows = [(1, "whole", content), (2, "half", half), (3, "half_copy", half), (4, "start", content[:20])]
    df = spark.createDataFrame(rows, "archive_id bigint, archive_name string, content binary")
    lines, archives = read_broken_archives(df, f"{scratch}/salvaged")
    found = list(recovered_rows(half))[:-1]
    assert sorted((r.archive_name, r.member, r.line_no, r.value) for r in lines.collect()) == sorted(
        (name, *row[:3]) for name in ("half", "half_copy") for row in found
    )
    assert {(r.archive_name, r.lines) for r in archives.collect()} == {("half", len(found)), ("half_copy", len(found)), ("start", 0)}


def test_tar_archives(spark):
    good = tar_gz([("logs/a", "l1\nl2\n"), ("logs/b", "m1\r\nm2")])
    assert archive_state(good) == (2, 4)
    # Made-up damage: cut in the middle, in the checksum, before it, and a wrong checksum.
    damaged = [good[: len(good) // 2], good[:-3], good[:-8], good[:-8] + bytes(4) + good[-4:]]
    assert all(archive_state(content) == (-1, 0) for content in damaged)
    rows = [(1, "one.tar.gz", good), (3, "one_copy.tar.gz", good)]
    rows += [(10 + i, f"cut{i}.tar.gz", content) for i, content in enumerate(damaged)]
    df = spark.createDataFrame(rows, "archive_id bigint, archive_name string, content binary")
    lines, states = read_archives(df), archive_states(df)
    assert sorted((r.archive_name, r.member, r.line_no, r.value) for r in lines.collect()) == sorted(
        (n, m, i, v) for n in ("one.tar.gz", "one_copy.tar.gz")
        for m, i, v in [("logs/a", 1, "l1"), ("logs/a", 2, "l2"), ("logs/b", 1, "m1"), ("logs/b", 2, "m2")]
    )
    assert {r.archive_name: (r.readable, r.members, r.lines) for r in states.collect()} == {
        "one.tar.gz": (True, 2, 4), "one_copy.tar.gz": (True, 2, 4), **{f"cut{i}.tar.gz": (False, 0, 0) for i in range(4)}
    }


def test_records_end_at_a_delimiter_or_with_their_file(spark):
    content = tar_gz([("a", "x||y\n|z"), ("b", "1||"), ("c", "")])
    df = spark.createDataFrame([(1, "one.tar.gz", content)], "archive_id bigint, archive_name string, content binary")
    records = read_archives(df, "||")
    assert sorted((r.member, r.line_no, r.value) for r in records.collect()) == [("a", 1, "x"), ("a", 2, "y\n|z"), ("b", 1, "1")]
