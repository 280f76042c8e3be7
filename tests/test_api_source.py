"""The paged source: short, empty and missing pages, and requests that fail."""

from __future__ import annotations

import json

import pytest

from staffweave.sources import api_source


def save(base, feed, page, records):
    folder = base / f"feed={feed}" / "period=2026-01" / f"page={page}"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text(json.dumps({"data": records}))


def read(base, feed, **options):
    reader = api_source.HrApiReader({"base": str(base), "feeds": feed, "periods": "2026-01", "page_size": "2", "backoff_seconds": "0", **options})
    return [(page, position, json.loads(record)) for p in reader.partitions() for _, _, page, position, record in reader.read(p)]


def test_reading_ends_at_a_short_or_empty_page(tmp_path):
    for page, records in enumerate(([1, 2], [3], [9]), 1):
        save(tmp_path, "short", page, records)
    for page, records in enumerate(([1, 2], []), 1):
        save(tmp_path, "empty", page, records)
    assert read(tmp_path, "short") == [(1, 0, 1), (1, 1, 2), (2, 0, 3)]
    assert read(tmp_path, "empty") == [(1, 0, 1), (1, 1, 2)]


def test_a_missing_first_page_is_an_error(tmp_path):
    with pytest.raises(FileNotFoundError):
        read(tmp_path, "never_saved")


def test_failed_requests_are_repeated_but_not_forever(monkeypatch):
    answers = [OSError("busy"), OSError("busy"), {"data": [5]}]

    def flaky(*request):
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setitem(api_source.TRANSPORTS, "flaky", flaky)
    assert read("x", "f", transport="flaky", attempts="3") == [(1, 0, 5)]
    answers[:] = [OSError("down")] * 3
    with pytest.raises(OSError, match="down"):
        read("x", "f", transport="flaky", attempts="3")
