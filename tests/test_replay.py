"""Replaying quarantined rows of all entities, with rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from staffweave import schemas
from staffweave.plans import areas, incidents, recovery


def test_one_of_two_bad_rows_of_an_id_recovers(spark):
    old, new = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)

    def row(at, start, end="2026-02-09"):
        sent = {"id": 8, "employee_id": 3, "working_days": "4", "status": "aprobado", "start_date": start, "end_date": end, "extracted_at": "2026-05-01T00:00:00.000Z", "page": 1, "position": len(start)}
        return (at, "vacations", "8", "start_date unreadable", json.dumps(sent))

    schema = schemas.struct_type(schemas.QUARANTINE)
    quarantine = spark.createDataFrame([row(old, "2026-02-01"), row(new, "2026-02-05"), row(new, "0000-00-00")], schema)
    empty = spark.createDataFrame([], schemas.struct_type(schemas.VACATIONS))
    merged, remaining, counts = recovery.replay_quarantine(quarantine, "vacations", empty, new)
    assert [tuple(r) for r in counts.collect()] == [("vacations", 2, 1, 1)]
    assert [(r.id, r.start_date, r.working_days) for r in merged.collect()] == [(8, dt.date(2026, 2, 5), 4)]
    assert sorted(json.loads(r.payload)["start_date"] for r in remaining.collect()) == ["0000-00-00", "2026-02-01"]


def batches(spark, entity, *rows):
    """Quarantine records of ``entity`` from (time, payload) pairs."""
    records = [(at, entity, str(sent["id"]), "made up", json.dumps(sent)) for at, sent in rows]
    return spark.createDataFrame(records, schemas.struct_type(schemas.QUARANTINE))


def test_corrected_areas_replay_in_arrival_order(spark):
    old, new = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    unit = lambda position, iid, name: {"id": iid, "name": name, "extracted_at": "2026-05-01T00:00:00.000Z", "page": 1, "position": position}
    quarantine = batches(spark, "areas", (old, unit(0, 3, "Old")), (new, unit(2, 1, "Second")), (new, unit(1, 1, "First")), (new, unit(3, 2, "x" * 5000)), (new, unit(4, 4, "Last")))
    table = spark.createDataFrame([], schemas.struct_type(schemas.AREAS))
    merged, remaining, counts = recovery.replay_quarantine(quarantine, "areas", table, new)
    assert [tuple(r) for r in counts.collect()] == [("areas", 4, 3, 1)]
    assert {(r.id, r.name) for r in merged.collect()} == {(1, "Second"), (4, "Last")} and merged.columns == areas.AREA_COLUMNS
    assert sorted(r.clave for r in remaining.collect()) == ["2", "3"]
    merged, remaining, counts = recovery.replay_quarantine(quarantine, "areas", table, new, limit=1)
    assert [(r.id, r.name) for r in merged.collect()] == [(1, "First")] and remaining.count() == 4
    # The failing row alone is left in the batch: a second replay recovers nothing.
    _, left, _ = recovery.replay_quarantine(quarantine, "areas", table, new)
    assert [tuple(r) for r in recovery.replay_quarantine(left, "areas", table, new)[2].collect()] == [("areas", 1, 0, 1)]


def test_replayed_incidents_supersede_earlier_ones(spark):
    at = dt.datetime(2026, 5, 2)
    sent = "id bigint, employee_id bigint, feed string, start_date date, end_date date, status string, extracted_at timestamp, page int, position int"
    absences = [(1, 7, "licences", dt.date(2026, 1, 1), dt.date(2026, 1, 9), "ok", dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), 1, 1)]
    rest = [f.name for f in schemas.struct_type(schemas.INCIDENTS) if f.name not in sent]
    frame = spark.createDataFrame(absences, sent).selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in rest])
    held = recovery._valid_incidents(frame, at).drop("_errors")
    inside = {"id": 2, "employee_id": 7, "feed": "absences", "start_date": "2026-01-02", "end_date": "2026-01-03", "extracted_at": "2026-03-01T00:00:00.000Z", "page": 1, "position": 1}
    quarantine = batches(spark, "consolidado_incidencias", (at, inside), (at, {**inside, "id": 3, "employee_id": 8}))
    merged, remaining, counts = recovery.replay_quarantine(quarantine, "consolidado_incidencias", held, at)
    assert [tuple(r) for r in counts.collect()] == [("consolidado_incidencias", 2, 2, 0)] and remaining.count() == 0
    assert {r.id for r in incidents.incident_table(merged).collect()} == {2, 3}


def test_nothing_quarantined_counts_nothing(spark):
    quarantine = spark.createDataFrame([], schemas.struct_type(schemas.QUARANTINE))
    table = spark.createDataFrame([], schemas.struct_type(schemas.VACATIONS))
    assert [tuple(r) for r in recovery.replay_quarantine(quarantine, "vacations", table, dt.datetime(2026, 5, 2))[2].collect()] == [("vacations", 0, 0, 0)]
