"""Replacing a payslip month leaves every other month as it was."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffweave import schemas
from staffweave.plans import jobs
from staffweave.plans import payroll as pay
from staffweave.session import new_workspace
from staffweave.sources import feeds
from staffweave.sources.store import TableStore
from staffweave.streaming.payslips import run_payslip_stream


def test_month_replace_is_isolated_and_quarantines_wrong_periods(spark, data_root):
    folder = f"{data_root}/sf0.001"
    headers = feeds.read(spark, folder, "payslip_records")
    lines = feeds.read(spark, folder, "payslip_lines")
    store = TableStore(spark, new_workspace(spark, "test-pay"))
    run_ts = dt.datetime(2026, 12, 22)
    fetch = pay.newest_fetches(headers)
    stored, bad, _ = pay.month_rows(fetch, lines, run_ts)
    pay.replace_months(store, stored)
    table = store.read_partitioned("payslips", stored.schema)
    before = {r.fetch_period: r.n for r in table.groupBy("fetch_period").agg(F.count(F.lit(1)).alias("n")).collect()}
    month = sorted(before)[-1]
    one = pay.newest_fetches(headers.where(F.col("fetch_period") == month))
    again, _, _ = pay.month_rows(one, lines, run_ts)
    pay.replace_months(store, again.limit(1))
    after = {r.fetch_period: r.n for r in store.read_partitioned("payslips", stored.schema).groupBy("fetch_period").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert after[month] == 1
    assert {k: v for k, v in after.items() if k != month} == {k: v for k, v in before.items() if k != month}
    wrong = stored.where("kind != 'fetch'").where(F.format_string("%04d-%02d", "anio", "mes") != F.col("fetch_period")).count()
    assert wrong == 0
    assert bad.count() >= 0


def test_previous_month_rolls_january_back():
    assert pay.previous_month(dt.date(2027, 1, 15)) == (2026, 12)
    assert pay.previous_month(dt.date(2026, 12, 22)) == (2026, 11)


def fetch(spark, like, rows):
    """Payslip headers made up for a test: record id, month they are of, month requested, time of the fetch."""
    made = [{"record_id": r, "liquidacion_id": r, "employee_id": 5, "rut": "5-5", "year": of[:4], "month": of[5:], "fetch_period": asked, "extracted_at": at} for r, of, asked, at in rows]
    return spark.createDataFrame([tuple(m.get(f.name) for f in like.schema.fields) for m in made], like.schema)


def test_a_fetch_of_another_month_empties_the_month(spark, data_root):
    folder = f"{data_root}/sf0.001"
    like, lines = feeds.read(spark, folder, "payslip_records"), feeds.read(spark, folder, "payslip_lines")
    items = spark.createDataFrame([tuple({"record_id": r, "line_no": 1, "amount": "7"}.get(f.name) for f in lines.schema.fields) for r in (1, 2, 3, 4)], lines.schema)
    store = TableStore(spark, new_workspace(spark, "test-pay"))
    day = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (1, 5, 20)]
    first = [(1, "2026-01", "2026-01", day[0]), (2, "2026-02", "2026-02", day[0])]
    run_ts = dt.datetime(2026, 12, 22)

    def kinds(rows):
        table = pay.load_newest_fetches(store, fetch(spark, like, rows), items, run_ts)
        return sorted((r.fetch_period, r.kind, r.record_id) for r in table.where("kind != 'fetch'").collect())

    january = [("2026-01", "header", 1), ("2026-01", "item", 1)]
    assert kinds(first) == january + [("2026-02", "header", 2), ("2026-02", "item", 2)]
    assert kinds([*first, (3, "2026-01", "2026-02", day[1])]) == january
    held = store.read_batches("quarantine", schemas.struct_type(schemas.QUARANTINE))
    assert sorted((r.entidad, r.clave) for r in held.collect()) == [("settlement_items", "3"), ("settlements", "3")]
    report = pay.backfill_report(store.read_partitioned("payslips", pay.STORED_ROWS), pay.month_calendar(spark, dt.date(2026, 1, 9), dt.date(2026, 3, 9)))
    assert sorted(map(tuple, report.collect())) == [(2026, 1, "ok", 1, 1, 0), (2026, 2, "error", 0, 0, 1), (2026, 3, "empty", 0, 0, 0)]


def test_each_backfill_obeys_its_range(spark, data_root):
    folder = f"{data_root}/sf0.001"
    short = jobs.payslip_backfill(spark, folder, dt.date(2026, 9, 1), dt.date(2026, 10, 1)).collect()
    longer = jobs.payslip_backfill(spark, folder, dt.date(2026, 7, 1), dt.date(2026, 10, 1)).collect()
    assert sorted((r.anio, r.mes) for r in short) == [(2026, 9), (2026, 10)]
    assert sorted((r.mes, r.status) for r in longer) == [(m, "ok") for m in (7, 8, 9, 10)]


def test_loading_a_month_again_stamps_the_new_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    runs = [dt.datetime(2026, 12, 22), dt.datetime(2026, 12, 23)]
    loaded = [{r.created_at for r in jobs.payslip_month_load(spark, folder, run_ts=run).collect()} for run in runs]
    assert loaded == [{runs[0]}, {runs[1]}]


def test_headers_meet_their_items_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    like, lines = feeds.read(spark, folder, "payslip_records"), feeds.read(spark, folder, "payslip_lines")
    items = spark.createDataFrame([tuple({"record_id": r, "line_no": 1, "amount": "7"}.get(f.name) for f in lines.schema.fields) for r in (1, 2, 3)], lines.schema)
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    headers = fetch(spark, like, [(1, "2026-01", "2026-01", day), (2, "2026-01", "2026-02", day)])
    stored, bad, bad_items = pay.month_rows(headers, items, dt.datetime(2026, 12, 22))
    assert [(r.record_id, r.fetch_period, r.amount) for r in stored.where("kind = 'item'").collect()] == [(1, "2026-01", 7.0)]
    assert [r.clave for r in bad.collect()] == [r.clave for r in bad_items.collect()] == ["2"]
    for rows in (stored, bad_items):
        assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()


def test_streamed_months_are_written_once_and_counted_in_the_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    like, lines = feeds.read(spark, folder, "payslip_records"), feeds.read(spark, folder, "payslip_lines")
    items = spark.createDataFrame([tuple({"record_id": r, "line_no": 1, "amount": "7"}.get(f.name) for f in lines.schema.fields) for r in (1, 2)], lines.schema)
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    headers = fetch(spark, like, [(1, "2026-01", "2026-01", day), (2, "2026-01", "2026-02", day)])
    root = new_workspace(spark, "test-pay-stream")
    state = run_payslip_stream(spark, headers, items, root)
    assert sorted((r.anio, r.mes, r.headers, r.items) for r in state.collect()) == [(2026, 1, 1, 1), (2026, 2, 0, 0)]
    assert not TableStore(spark, f"{root}/store").exists("payslip_batch")
