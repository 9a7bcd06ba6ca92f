"""Fetch indicator pages from a paginated JSON service on the executors.

A Spark Python Data Source (``format("indicator_pages")``). Each requested indicator is one
input partition: its task fetches page 1, reads the page count from the first element of
the response (``[meta, records]``, ``meta.pages``; one page when absent), then fetches the
remaining pages. Every HTTP attempt becomes one row shaped like ``feed_pages`` (request
number, indicator, page, attempt, status, body), so the landing rules apply to live fetches
and to saved pages alike.

Transport failures (HTTP errors, timeouts, refused connections) are retried up to
``retries`` attempts with a ``backoff ** attempt`` second sleep; an exhausted page or a
status-200 body that is not JSON ends that indicator's fetch, and the landing rule then
keeps the whole run out. Parallelism equals the number of indicators, which keeps the
load on the remote service bounded.

Options: ``url`` (required; a template with ``{indicator}``, ``{start_year}``,
``{end_year}``, ``{per_page}`` and ``{page}``), ``indicators`` (comma-separated; items
trimmed, blanks dropped, repeats kept), ``start_year``, ``end_year``, ``per_page`` (20000),
``retries`` (3), ``backoff`` (1.5), ``timeout`` (60 seconds).
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from panelkit.model import DEFAULT_PER_PAGE

# The source's classes travel to the Python workers by value, so the workers need nothing of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_ROW_DDL = (
    "request_no int, indicator_id string, page int, per_page int, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)


class IndicatorRequest(InputPartition):
    def __init__(self, request_no: int, indicator: str):
        super().__init__((request_no, indicator))
        self.request_no = request_no
        self.indicator = indicator


def _get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one attempt; status None when no response came."""
    from urllib.error import HTTPError, URLError
    from urllib.request import urlopen

    try:
        with urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8")
    except HTTPError as exc:
        try:
            body = exc.read().decode("utf-8", "replace")
        except Exception:
            body = None
        return exc.code, body
    except (URLError, TimeoutError, OSError):
        return None, None


class IndicatorPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.indicators = [s.strip() for s in options.get("indicators", "").split(",") if s.strip()]
        this_year = dt.datetime.now(dt.timezone.utc).year
        self.start_year = int(options.get("start_year", this_year - 30))
        self.end_year = int(options.get("end_year", this_year - 1))
        self.per_page = int(options.get("per_page", DEFAULT_PER_PAGE))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 1.5))
        self.timeout = float(options.get("timeout", 60))

    def partitions(self):
        return [IndicatorRequest(i + 1, ind) for i, ind in enumerate(self.indicators)]

    def _fetch_page(self, part: IndicatorRequest, page: int):
        """Attempt rows of one page, and the parsed body of its good response (or None)."""
        url = self.url.format(
            indicator=part.indicator, start_year=self.start_year, end_year=self.end_year,
            per_page=self.per_page, page=page,
        )
        rows = []
        for attempt in range(1, self.retries + 1):
            status, body = _get(url, self.timeout)
            now = dt.datetime.now(dt.timezone.utc)
            rows.append((part.request_no, part.indicator, page, self.per_page, attempt, now, status, body))
            if status == 200:
                try:
                    return rows, ("ok", json.loads(body))
                except ValueError:
                    return rows, ("bad", None)
            if attempt < self.retries:
                time.sleep(self.backoff ** attempt)
        return rows, ("failed", None)

    def read(self, partition: IndicatorRequest):
        rows, (state, doc) = self._fetch_page(partition, 1)
        yield from rows
        if state != "ok" or not isinstance(doc, list) or len(doc) < 2:
            return
        meta = doc[0]
        pages = meta.get("pages", 1) if isinstance(meta, dict) else 1
        pages = pages if isinstance(pages, int) and not isinstance(pages, bool) else 1
        for page in range(2, pages + 1):
            rows, (state, _) = self._fetch_page(partition, page)
            yield from rows
            if state in ("failed", "bad"):
                return


class IndicatorPagesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "indicator_pages"

    def schema(self) -> str:
        return PAGE_ROW_DDL

    def reader(self, schema):
        return IndicatorPagesReader(self.options)


def fetch_run_pages(spark: SparkSession, run_id: int, options: dict) -> DataFrame:
    """Fetch one run's pages; rows carry ``run_id`` and a unique ``page_fetch_id`` so they
    can be appended to ``feed_pages`` and landed like saved pages."""
    spark.dataSource.register(IndicatorPagesSource)
    reader = spark.read.format("indicator_pages")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    rows = reader.load()
    return rows.select(
        (F.lit(int(run_id)).cast("bigint") * F.lit(1_000_000_000).cast("bigint") + F.monotonically_increasing_id()).alias("page_fetch_id"),
        F.lit(int(run_id)).cast("bigint").alias("run_id"),
        "request_no", "indicator_id", "page", "per_page", "attempt", "fetched_at", "http_status", "body",
    )
