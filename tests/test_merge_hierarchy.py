"""Keyed merge semantics and the reporting-line closure on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from staffweave.operators.merge import preserved_flag, upsert_by_key
from staffweave.plans import hierarchy as hier
from staffweave.session import new_workspace
from staffweave.sources.store import TableStore

TS1 = dt.datetime(2026, 1, 1)
TS2 = dt.datetime(2026, 1, 2)


def test_upsert_null_overwrites_and_keeps_created(spark):
    target = spark.createDataFrame(
        [(1, "a", TS1, TS1), (2, "b", TS1, TS1)], "id bigint, v string, created_at timestamp_ntz, updated_at timestamp_ntz"
    )
    batch = spark.createDataFrame([(1, None), (3, "c")], "id bigint, v string")
    out = upsert_by_key(target, batch, ["id"], ["id", "v", "created_at", "updated_at"], F.lit(TS2).cast("timestamp_ntz"))
    rows = {r.id: r for r in out.collect()}
    assert rows[1].v is None and rows[1].created_at == TS1 and rows[1].updated_at == TS2 and rows[1]._action == "update"
    assert rows[2].v == "b" and rows[2]._action is None
    assert rows[3].created_at == TS2 and rows[3]._action == "insert"


def test_upsert_is_idempotent(spark):
    cols = ["id", "v", "created_at", "updated_at"]
    empty = spark.createDataFrame([], "id bigint, v string, created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "x"), (2, None)], "id bigint, v string")
    ts = F.lit(TS1).cast("timestamp_ntz")
    once = upsert_by_key(empty, batch, ["id"], cols, ts).drop("_action")
    twice = upsert_by_key(once, batch, ["id"], cols, ts).drop("_action")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_preserved_flags(spark):
    target = spark.createDataFrame([(1, True), (2, None)], "id bigint, sent boolean")
    batch = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    out = upsert_by_key(
        target, batch, ["id"], ["id", "sent"], F.lit(TS1), keep_from_target={"sent": preserved_flag("sent")},
        created_col=None, updated_col=None,
    )
    assert {r.id: r.sent for r in out.collect()} == {1: True, 2: False, 3: False}


def employees(spark, boss):
    """Made-up staff: employee i has rut 'r<i>' and reports to rut 'r<boss[i]>'."""
    rows = [(i, f"r{i}", None if b is None else f"r{b}", "activo") for i, b in boss.items()]
    return spark.createDataFrame(rows, "id bigint, rut string, rut_boss string, status string")


def brute_closure(boss):
    out = {}
    for e in boss:
        seen, cur, d = set(), boss[e], 1
        while cur is not None and cur in boss and cur != e and cur not in seen:
            out[(e, cur)] = d
            seen.add(cur)
            cur, d = boss[cur], d + 1
    return out


def test_closure_matches_walk_and_finds_cycles(spark):
    rng = random.Random(5)
    boss = {i: (rng.randint(1, 20) if rng.random() < 0.85 else None) for i in range(1, 21)}
    boss[21], boss[22], boss[23] = 22, 23, 21  # a three-member cycle
    boss[24] = 24  # a self edge
    store = TableStore(spark, new_workspace(spark, "test-hier"))
    got = {(r.employee_id, r.ancestor_id): r.depth for r in hier.management_hierarchy(employees(spark, boss), store).collect()}
    assert got == brute_closure(boss)
    cyc = {r.employee_id: (r.cycle_length, r.cycle_min_id) for r in hier.manager_cycle_detection(employees(spark, boss), store).collect()}
    assert cyc[21] == (3, 21) and cyc[23] == (3, 21) and cyc[24] == (1, 24)
