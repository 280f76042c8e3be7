"""Containment supersession against a brute-force model of the sequential loop."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from staffweave.operators.dominance import later_contained_max
from staffweave.operators.intervals import overlapping
from staffweave.operators.windows import prioritize_active
from staffweave.plans import incidents as inc


def sequential_model(rows):
    """Apply rows one by one: upsert by id, then delete same-employee rows containing it."""
    table = {}
    for seq, (iid, emp_id, s, e) in enumerate(rows):
        table[iid] = (seq, emp_id, s, e)
        if s is None or e is None:
            continue
        for other, (oseq, oemp, os_, oe) in list(table.items()):
            if other != iid and oemp == emp_id and os_ is not None and oe is not None and os_ <= s and oe >= e:
                del table[other]
    return sorted(table)


def as_frame(spark, rows):
    data = [
        (iid, emp_id, s, e, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i))
        for i, (iid, emp_id, s, e) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "id bigint, employee_id bigint, start_date date, end_date date, ts timestamp")
    return df.withColumn("_arrival", F.struct("ts"))


def random_history(rng, n):
    base = dt.date(2024, 1, 1)
    out = []
    for _ in range(n):
        s = base + dt.timedelta(days=rng.randint(0, 30))
        e = s + dt.timedelta(days=rng.randint(-1, 10))
        if rng.random() < 0.1:
            s = None
        out.append((rng.randint(1, 12), rng.randint(1, 3), s, e))
    return out


def test_matches_sequential_model_on_random_histories(spark):
    rng = random.Random(7)
    for _ in range(8):
        rows = random_history(rng, 40)
        got = sorted(r.id for r in inc.supersede(as_frame(spark, rows)).collect())
        assert got == sequential_model(rows)


def test_equal_contained_and_overlapping(spark):
    d = dt.date
    rows = [
        (1, 1, d(2024, 1, 1), d(2024, 1, 10)),
        (2, 1, d(2024, 1, 1), d(2024, 1, 10)),  # equal: removes 1
        (3, 1, d(2024, 2, 1), d(2024, 2, 5)),
        (4, 1, d(2024, 2, 3), d(2024, 2, 9)),  # partial overlap: keeps 3
        (5, 2, d(2024, 2, 2), d(2024, 2, 3)),  # other employee: keeps 3
        (6, 1, None, d(2024, 2, 4)),  # null date: keeps everything
    ]
    got = sorted(r.id for r in inc.supersede(as_frame(spark, rows)).collect())
    assert got == [2, 3, 4, 5, 6]


def test_dominance_against_pairs(spark):
    rng = random.Random(3)
    pts = [(rng.randint(1, 3), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60)), rng.randint(0, 20), w) for w in range(60)]
    points = spark.createDataFrame(
        [(k, s, s + dt.timedelta(days=n), w) for k, s, n, w in pts], "k bigint, s date, e date, w bigint"
    )
    queries = points.select("k", "s", "e", F.col("w").alias("q"))
    got = {r.q: r.best for r in later_contained_max(points, queries, "k", "s", "e", "w", "q").collect()}
    rows = points.collect()
    for q in rows:
        inside = [p.w for p in rows if p.k == q.k and p.s >= q.s and p.e <= q.e]
        assert got[q.w] == (max(inside) if inside else None)


def test_blocks_are_never_gathered_for_a_broadcast(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(1, day, day, 1)], "k bigint, s date, e date, w bigint")
    other = rows.select("k", F.col("s").alias("s2"), F.col("e").alias("e2"))
    contained = later_contained_max(rows, rows.withColumn("q", F.col("w")), "k", "s", "e", "w", "q")
    common = overlapping(rows, other, "k", (F.col("s"), F.col("e")), (F.col("s2"), F.col("e2")))
    for found in (contained, common):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_equal_intervals_become_one_row_before_they_are_cut_into_blocks(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(1, day, day, w) for w in range(3)], "k bigint, s date, e date, w bigint")
    found = later_contained_max(rows, rows.withColumn("q", F.col("w")), "k", "s", "e", "w", "q")
    assert sorted(found.collect()) == [(0, 2), (1, 2), (2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    cut = re.findall(r"Generate explode.*\n(?:.*Project.*\n)*(.*)", plan)
    assert cut and all("Aggregate" in below for below in cut)


def test_people_are_never_gathered_for_a_broadcast(spark):
    staff = spark.createDataFrame([(1, 1, "activo"), (1, 2, "inactivo"), (2, 1, "baja")], "person bigint, n bigint, status string")
    kept = prioritize_active(staff, ["person"], "n")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(kept.collect()) == [(1, 1, "activo"), (2, 1, "inactivo")]
