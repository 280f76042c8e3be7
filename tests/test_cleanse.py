"""Cleansing rules on hand-written edge values."""

from __future__ import annotations

import datetime as dt

from staffweave.functions import cleanse as C


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_lenient_numbers(spark):
    vals = ["100.0", "-100.9", "", "N/A", "-", "1d", "nan", "inf", "true", "false", "\t5.5 ", "1e999", "1,000", None]
    assert one_col(spark, vals, C.lenient_float) == [100.0, -100.9, None, None, None, None, None, None, 1.0, 0.0, 5.5, None, None, None]
    assert one_col(spark, vals, C.lenient_int) == [100, -100, None, None, None, None, None, None, 1, 0, 5, None, None, None]
    assert one_col(spark, ["2147483647.9", "2147483648", "-2.5"], C.lenient_int) == [2147483647, None, -2]


def test_clean_text(spark):
    assert one_col(spark, ["\t abc  ", "-", "  ", None, "ñandú"], lambda c: C.clean_text(c, 3)) == ["abc", None, None, None, "ñan"]


def test_dates(spark):
    vals = ["2024-1-5", "2024-02-30", "0000-00-00", "2023-09-16T06:12:04Z", "", None, "2024-13-01"]
    assert one_col(spark, vals, C.clean_date) == [dt.date(2024, 1, 5), None, None, dt.date(2023, 9, 16), None, None, None]
    assert one_col(spark, vals, C.unreadable_date) == [False, True, True, False, False, False, True]


def test_timestamps(spark):
    vals = [
        "2019-06-17T15:00:00Z",
        "2022-09-22T12:00:00.000-03:00",
        "2025-01-28T17:00:00-04:00",
        "2021-03-22 16:00:00",
        "",
        "2024-02-30 10:00:00",
    ]
    assert one_col(spark, vals, C.clean_timestamp) == [
        dt.datetime(2019, 6, 17, 15),
        dt.datetime(2022, 9, 22, 12),
        None,
        dt.datetime(2021, 3, 22, 16),
        None,
        None,
    ]


def test_national_id(spark):
    raw_and_key = {"7.004.215-K": "7004215-k", "  7004215-k\t": "7004215-k", "7 004 215 - k": "7004215-k", "19.3-0": "193-0", ".": None, " - ": None, None: None}
    assert one_col(spark, list(raw_and_key), C.normalize_national_id) == list(raw_and_key.values())


def test_inclusive_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 1)), (dt.date(2024, 1, 5), dt.date(2024, 1, 3))], "s date, e date"
    )
    assert [r[0] for r in df.select(C.inclusive_days("s", "e")).collect()] == [1, -1]
