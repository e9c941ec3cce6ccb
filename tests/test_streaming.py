"""Streaming jobs over a folder of files appended in arrival order, checked against batch answers.

The change rows and lookup rows are made up for the tests.  Each stream is
run, stopped and restarted on the same checkpoint with more files, as a
restarted job would be.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from graphdocs.sources.lines import CHANGESET_DDL, LOOKUP_DDL
from graphdocs.streaming import changes as sc

T0 = datetime(2024, 5, 1, 10, 0)
STMT = '<http://dbpedia.org/resource/A> <http://www.w3.org/2000/01/rdf-schema#label> "A"@en .'


def append(spark, rows, ddl, folder):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)


def change(cid, minutes, op="added"):
    t = T0 + timedelta(minutes=minutes)
    return (cid, 1, cid, op, STMT, t, t)


def test_dedupe_changes_delivers_each_change_once_across_restarts(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("source", "sink", "checkpoint"))
    first = [change(1, 0), change(1, 0), change(2, 1, " Removed"), change(3, 2, "ADDED ")]  # copy in one file
    second = [change(4, 5), change(2, 1, " Removed")]                                      # copy in the next file
    third = [change(5, 30), change(3, 2, "ADDED "), change(6, 31)]                          # after the restart
    append(spark, first, CHANGESET_DDL, source)
    append(spark, second, CHANGESET_DDL, source)
    sc.dedupe_changes(spark, source, sink, ckpt)
    append(spark, third, CHANGESET_DDL, source)
    sc.dedupe_changes(spark, source, sink, ckpt)
    sc.dedupe_changes(spark, source, sink, ckpt)  # nothing new: nothing delivered twice

    got = sorted((r.change_id, r.op) for r in spark.read.schema(CHANGESET_DDL).parquet(sink).collect())
    assert got == [(1, "added"), (2, "removed"), (3, "added"), (4, "added"), (5, "added"), (6, "added")]


def test_many_files_are_read_in_few_batches(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("source", "sink", "checkpoint"))
    spark.createDataFrame([change(i % 20, i % 20) for i in range(24)], CHANGESET_DDL).repartition(6).write.parquet(source)
    sc.dedupe_changes(spark, source, sink, ckpt, files_per_batch=3)
    assert len([name for name in os.listdir(os.path.join(ckpt, "commits")) if name.isdigit()]) == 2
    assert sorted(r.change_id for r in spark.read.parquet(sink).collect()) == [*range(20)]


def test_state_is_split_into_as_many_parts_as_asked_for(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("source", "sink", "checkpoint"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    append(spark, [change(i, i) for i in range(9)], CHANGESET_DDL, source)
    sc.changeset_window_counts(spark, source, sink, ckpt, partitions=3)
    operators = os.path.join(ckpt, "state")
    assert {len([p for p in os.listdir(os.path.join(operators, o)) if p.isdigit()]) for o in os.listdir(operators)} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def made_up_lookups():
    rows = []
    for i in range(60):
        asked = T0 + timedelta(minutes=3 * i)
        delay = timedelta(minutes=1) if i % 7 else timedelta(hours=2)       # every seventh is too late
        session = None if i % 4 == 0 else f"s{i % 3}"
        query = "   " if i % 9 == 0 else ("Paris" if i % 5 else None)
        rows.append((i, asked, asked + delay, session, query, None, None, None))
    return sorted(rows, key=lambda r: r[2])


def counts_per_window(rows):
    want = {}
    for _, asked, logged, session, query, *_ in rows:
        start = asked.replace(minute=asked.minute - asked.minute % 10, second=0, microsecond=0)
        if logged >= start + timedelta(minutes=10) + timedelta(hours=1):
            continue
        n, sessions, anon, empty = want.get(start, (0, set(), 0, 0))
        want[start] = (
            n + 1, sessions | ({session} if session else set()), anon + (session is None),
            empty + (query is None or query.strip() == ""),
        )
    return {k: (n, len(s), a, e) for k, (n, s, a, e) in want.items()}


@pytest.mark.parametrize("tasks", [1, 4])
def test_lookup_windows_match_batch_counts(spark, scratch, tasks):
    """With four tasks every slice comes as four files that each span all of its time."""
    source, root, ckpt = (os.path.join(scratch, d) for d in ("source", "state", "checkpoint"))
    rows, overlap = made_up_lookups(), 0 if tasks == 1 else 240
    for k in range(0, len(rows), 30):
        for task in range(tasks):
            append(spark, rows[k:k + 30][task::tasks], LOOKUP_DDL, source)
        sc.lookup_traffic_windows(spark, source, root, ckpt, overlap=overlap)
    end = rows[-1][2] + timedelta(days=3)  # a request long after the others, which closes their windows
    append(spark, [(99, end, end, None, "x", None, None, None)], LOOKUP_DDL, source)
    sc.lookup_traffic_windows(spark, source, root, ckpt, overlap=overlap)
    found = spark.read.parquet(root).collect()
    got = {r.window_start: (r.lookups, r.sessions, r.anonymous, r.empty) for r in found}
    assert len(got) == len(found)
    assert got == counts_per_window(rows)


def test_change_windows_survive_restarts(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("source", "sink", "checkpoint"))

    def late(cid, published, received, op="added", value=STMT):
        return (cid, 1, cid, op, value, None if published is None else T0 + timedelta(minutes=published), T0 + timedelta(minutes=received))

    rows = [
        late(1, 0, 0), late(1, 0, 0), late(2, 5, 6, " Removed"), late(3, 10, 10, value=STMT.replace("/A>", "/B>")), late(4, 20, 20, value="no statement"),
        late(5, None, 30), late(6, 40, 40, "moved"), late(7, 70, 71), late(8, 30, 419), late(1, 0, 0), late(9, 50, 420), late(10, 71, 421),
    ]
    for at in range(0, len(rows), 4):
        append(spark, rows[at:at + 4], CHANGESET_DDL, source)
        sc.changeset_window_counts(spark, source, sink, ckpt)
    append(spark, [late(99, 9000, 9000)], CHANGESET_DDL, source)  # closes the windows before its own
    for _ in range(2):
        sc.changeset_window_counts(spark, source, sink, ckpt)
    got = sorted((r.window_start, r.op, r.changes, r.entities) for r in spark.read.parquet(sink).collect())
    assert got == [(T0, "added", 4, 2), (T0, "removed", 1, 1), (T0 + timedelta(hours=1), "added", 2, 1)]
