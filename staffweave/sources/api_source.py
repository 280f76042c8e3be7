"""The paged HR API as a Spark data source, read in parallel.

Each input partition is one (feed, period) request.  Its reader asks for page 1,
2, ... until a page comes back empty or shorter than the page size, retrying a
failed request with exponential backoff; a request that keeps failing fails the
task (and so the batch) instead of yielding a partial extract.  Many periods and
feeds are fetched by many tasks at once.

The transport is pluggable: ``file`` reads pages saved under
``<base>/feed=<feed>/period=<period>/page=<n>/`` (one envelope per folder, the
layout of a partitioned text write) on any file system that Arrow can open, and
fails if a request has no first page; ``http`` requests ``<base>/<feed>?period=<period>&page=<n>&per_page=<size>``.
"""

from __future__ import annotations

import json
import time

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("feed", StringType(), False),
        StructField("period", StringType(), False),
        StructField("page", IntegerType(), False),
        StructField("position", IntegerType(), False),
        StructField("record", StringType(), True),
    ]
)


class Request(InputPartition):
    def __init__(self, feed: str, period: str):
        super().__init__((feed, period))
        self.feed = feed
        self.period = period


def _file_page(base: str, feed: str, period: str, page: int, size: int) -> dict:
    if base.startswith("file:") and not base.startswith("file://"):
        base = base.removeprefix("file:")
    system, root = fs.FileSystem.from_uri(base)
    folder = fs.FileSelector(f"{root}/feed={feed}/period={period}/page={page}", allow_not_found=True)
    parts = sorted(f.path for f in system.get_file_info(folder) if f.base_name.startswith("part-"))
    if parts:
        with system.open_input_stream(parts[0]) as page_file:
            return json.loads(page_file.read())
    if page == 1:
        raise FileNotFoundError(f"no saved page for feed {feed}, period {period} under {base}")
    return {"data": []}


def _http_page(base: str, feed: str, period: str, page: int, size: int) -> dict:
    from urllib.parse import urlencode
    from urllib.request import urlopen

    url = f"{base}/{feed}?{urlencode({'period': period, 'page': page, 'per_page': size})}"
    with urlopen(url, timeout=60) as resp:
        return json.loads(resp.read().decode("utf-8"))


TRANSPORTS = {"file": _file_page, "http": _http_page}


class HrApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = options["base"]
        self.feeds = [f for f in options.get("feeds", "").split(",") if f]
        self.periods = [p for p in options.get("periods", "").split(",") if p]
        self.page_size = int(options.get("page_size", "100"))
        self.attempts = int(options.get("attempts", "5"))
        self.backoff = float(options.get("backoff_seconds", "0.5"))
        self.transport = options.get("transport", "file")

    def partitions(self):
        return [Request(f, p) for f in self.feeds for p in self.periods]

    def _fetch(self, feed: str, period: str, page: int) -> dict:
        get = TRANSPORTS[self.transport]
        for attempt in range(self.attempts):
            try:
                return get(self.base, feed, period, page, self.page_size)
            except Exception:
                if attempt == self.attempts - 1:
                    raise
                time.sleep(self.backoff * (2**attempt))
        raise RuntimeError("unreachable")

    def read(self, partition: Request):
        page = 1
        while True:
            body = self._fetch(partition.feed, partition.period, page)
            data = body.get("data") or []
            for pos, rec in enumerate(data):
                yield (partition.feed, partition.period, page, pos, json.dumps(rec, ensure_ascii=False))
            if len(data) < self.page_size:
                return
            page += 1


class HrApiDataSource(DataSource):
    """``spark.read.format("hr_api").option("base", ...).option("feeds", ...).option("periods", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "hr_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return HrApiReader(self.options)


def register(spark) -> None:
    """Register the source; its classes travel by value, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(HrApiDataSource)
