"""Reporting lines: management hierarchy, manager cycles and span of control.

An employee's manager is the employee whose raw rut equals its ``rut_boss``
(an active one first, then the highest id), so every employee has at most one
manager edge.  The hierarchy is the transitive closure of those edges, built
breadth first: each round joins the newest (employee, ancestor) pairs to the
edges and keeps the pairs not seen before.  Every round is written to the
shared folder, which cuts the lineage, and the loop ends when a round adds
nothing, so cycles stop by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffweave.operators.windows import is_active_loose, prefer_active_then_highest
from staffweave.sources.store import TableStore


def manager_edges(employees: DataFrame) -> DataFrame:
    """(employee_id, manager_id) for every employee whose rut_boss matches someone."""
    look = prefer_active_then_highest(employees.select("id", "rut", "status"), "rut").select(
        F.col("rut").alias("_mrut"), F.col("id").alias("manager_id")
    )
    return employees.join(look, employees["rut_boss"] == look["_mrut"], "inner").select(
        F.col("id").alias("employee_id"), "manager_id"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def closure(edges: DataFrame, store: TableStore, name: str = "hierarchy") -> tuple[DataFrame, DataFrame]:
    """(employee_id, ancestor_id, depth) with the least depth, and (employee_id, cycle_length).

    A pair whose ancestor is the employee itself is never kept; the depth at
    which it first appears is the length of the cycle the employee lies on.
    Only each round's new pairs are written; the pairs seen so far are the union
    of those written rounds.
    """
    e = store.write(
        f"{name}_edges", edges.select(F.col("employee_id").alias("_via"), F.col("manager_id").alias("_next"))
    )
    step = e.select(F.col("_via").alias("employee_id"), F.col("_next").alias("ancestor_id"), F.lit(1).alias("depth"))
    rounds: list[DataFrame] = []
    loops: list[DataFrame] = []
    depth = 1
    while True:
        loops.append(step.where(F.col("employee_id") == F.col("ancestor_id")))
        fresh = step.where(F.col("employee_id") != F.col("ancestor_id"))
        if rounds:
            fresh = fresh.join(
                _union(rounds).select("employee_id", "ancestor_id"), ["employee_id", "ancestor_id"], "left_anti"
            )
        fresh = store.write(f"{name}_round", fresh.distinct())
        if fresh.isEmpty():
            break
        rounds.append(fresh)
        depth += 1
        step = fresh.join(e, fresh["ancestor_id"] == e["_via"], "inner").select(
            "employee_id", F.col("_next").alias("ancestor_id"), F.lit(depth).alias("depth")
        )
    pairs = _union(rounds) if rounds else fresh
    cycles = _union(loops).groupBy("employee_id").agg(F.min("depth").alias("cycle_length"))
    return pairs, cycles


def management_hierarchy(employees: DataFrame, store: TableStore) -> DataFrame:
    pairs, _ = closure(manager_edges(employees), store)
    return pairs


def manager_cycle_detection(employees: DataFrame, store: TableStore) -> DataFrame:
    """Employees on a cycle of manager edges with the cycle's length and least id.

    The other members of an employee's cycle are its ancestors closer than the
    cycle length, since each employee has a single manager.
    """
    pairs, cycles = closure(manager_edges(employees), store, "cycles")
    members = pairs.join(cycles, "employee_id").where(F.col("depth") < F.col("cycle_length"))
    least = members.groupBy("employee_id").agg(F.min("ancestor_id").alias("_m"))
    return cycles.join(least, "employee_id", "left").select(
        "employee_id",
        F.col("cycle_length").cast("int").alias("cycle_length"),
        F.least(F.col("employee_id"), F.coalesce(F.col("_m"), F.col("employee_id"))).alias("cycle_min_id"),
    )


def span_of_control(employees: DataFrame, store: TableStore) -> DataFrame:
    """Per active manager: direct reports, all reports below, and the deepest level."""
    edges = manager_edges(employees)
    active = employees.where(is_active_loose("status"))
    as_report = active.select(F.col("id").alias("_rid"))
    as_manager = active.select(F.col("id").alias("_mid"))
    both = edges.join(as_report, F.col("employee_id") == F.col("_rid"), "left_semi").join(
        as_manager, F.col("manager_id") == F.col("_mid"), "left_semi"
    )
    pairs, _ = closure(both, store, "span")
    return pairs.groupBy(F.col("ancestor_id").alias("manager_id")).agg(
        F.count_if(F.col("depth") == 1).alias("direct"),
        F.count_distinct("employee_id").alias("total"),
        F.max("depth").cast("int").alias("max_depth"),
    ).where(F.col("direct") > 0)
