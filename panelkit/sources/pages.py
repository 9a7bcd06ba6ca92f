"""Saved response pages of fetch runs -> per-page facts, run verdicts and landed records.

A fetch run asks for its indicators in list order and pages through each one. Every HTTP
attempt is one ``feed_pages`` row. A page's *response* is its status-200 attempt. A run is
*complete* when every request's page 1 and every page 2..P that page 1 announces have responses
of valid JSON. Complete runs land their records.

Each body is parsed once, in the JVM with ``from_json``, for its facts and its records together.
Verdicts read only the small facts, and only the records of landing runs are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.json import json_array_items, one_json_value
from panelkit.model import DEFAULT_PER_PAGE, DEFAULT_YEARS_BACK, LANDED_COLUMNS
from panelkit.session import stored

PAGE_KEY = ["run_id", "request_no", "page"]
META_DDL = "page int, pages int, per_page int, total bigint"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


# The request expansion stated as SQL over a ``fetch_runs`` view (DuckDB dialect), used to
# check ``run_requests``.
RUN_REQUESTS_SQL = r"""
WITH items AS (
  SELECT run_id, start_year, end_year, per_page, started_at,
         unnest(string_split(indicators, ',')) AS raw_item,
         generate_subscripts(string_split(indicators, ','), 1) AS pos
  FROM fetch_runs
), kept AS (
  SELECT *, regexp_replace(raw_item, '^\s+|\s+$', '', 'g') AS item FROM items
)
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY pos) AS INTEGER) AS request_no,
       item AS indicator_id,
       CAST(coalesce(start_year, year(timezone('UTC', started_at)) - 30) AS INTEGER) AS start_year,
       CAST(coalesce(end_year, year(timezone('UTC', started_at)) - 1) AS INTEGER) AS end_year,
       CAST(coalesce(per_page, 20000) AS INTEGER) AS per_page
FROM kept
WHERE item <> ''
"""


def run_requests(runs: DataFrame) -> DataFrame:
    """One row per (run_id, request_no): the typed indicator list split on commas, items
    trimmed, blanks dropped, repeats kept; year window and page size with their defaults."""
    items = F.filter(F.transform(F.split(F.col("indicators"), ","), _trim_ws), lambda x: x != "")
    run_year = F.year(F.to_utc_timestamp(F.col("started_at"), F.current_timezone()))
    start = F.coalesce(F.col("start_year"), run_year - DEFAULT_YEARS_BACK)
    end = F.coalesce(F.col("end_year"), run_year - 1)
    exploded = runs.select(
        "run_id",
        start.cast("int").alias("start_year"),
        end.cast("int").alias("end_year"),
        F.coalesce(F.col("per_page"), F.lit(DEFAULT_PER_PAGE)).cast("int").alias("per_page"),
        F.posexplode(items).alias("pos", "indicator_id"),
    )
    return exploded.select(
        "run_id",
        (F.col("pos") + 1).cast("int").alias("request_no"),
        "indicator_id",
        "start_year",
        "end_year",
        "per_page",
    )


# Two things Spark's JSON writer cannot give back exactly when it splits a page into records:
# a bare NaN / Infinity token (it becomes the *string* "NaN"), and an array element that is a
# bare string (it loses its quotes). A NaN token can only follow '[', ':' or ','; a string
# element sits between '[' or ',' and ',' or ']'. Pages that may hold either are split by a
# small Python helper, which writes every record back exactly; matching more pages than
# needed only sends them down that exact path.
NON_NUMERIC_TOKEN = r"[\[:,]\s*-?(?:NaN|Infinity)\b"
STRING_ELEMENT = r'[\[,]\s*"(?:[^"\\]++|\\.)*+"\s*[,\]]'
NEEDS_PYTHON = f"{NON_NUMERIC_TOKEN}|{STRING_ELEMENT}"


# Partitions that pages are dealt over; adaptive execution merges small ones and splits large ones. Up to
# this number (spark.shuffle.sort.bypassMergeThreshold) Spark writes rows straight to files, while for
# more it first gathers them in memory.
DEALT_OVER = 200


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Per attempt, from one parse of its body: the facts of ``page_facts``; ``payloads``, the JSON text
    of its records (a JSON null as 'null'); and ``exact_body``, the body where the records must be split
    by Python instead (see NEEDS_PYTHON), else NULL.

    Pages are few long rows, so a file can hold them all in one row group, which one task reads. They are
    dealt out before they are parsed (see DEALT_OVER)."""
    ids = ["page_fetch_id", "run_id", "request_no", "indicator_id", "page", "attempt", "http_status"]
    dealt = pages.select(*ids, "body").hint("rebalance", DEALT_OVER, "page_fetch_id")
    items = dealt.select(*ids, "body", json_array_items(F.col("body")).alias("items"))
    listed = items.withColumn("listed", json_array_items(F.get("items", F.lit(1))))
    first = F.get("items", F.lit(0))
    is_array = F.col("items").isNotNull()
    is_array2 = F.coalesce(F.size("items") >= 2, F.lit(False))
    # Only bodies that are not arrays need the general validity test.
    is_json = is_array | (F.col("body").isNotNull() & one_json_value(F.col("body"), "variant").isNotNull())
    first_obj = F.from_json(first, "map<string,variant>")
    meta = F.when(first_obj.isNotNull(), F.from_json(first, META_DDL))
    special = F.col("listed").isNotNull() & F.col("body").rlike(NEEDS_PYTHON)
    return listed.select(
        *ids,
        F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("ok"),
        F.coalesce(is_json, F.lit(False)).alias("is_json"),
        is_array2.alias("is_array2"),
        F.coalesce(is_array & F.map_contains_key(first_obj, "message"), F.lit(False)).alias("has_message"),
        F.when(is_array2, meta["pages"]).alias("meta_pages"),
        F.when(is_array2, meta["total"]).alias("meta_total"),
        F.coalesce(F.size("listed"), F.lit(0)).cast("bigint").alias("records"),
        F.when(~special, F.transform("listed", lambda x: F.coalesce(x, F.lit("null")))).alias("payloads"),
        F.when(special, F.col("body")).alias("exact_body"),
    )


def page_facts(pages: DataFrame) -> DataFrame:
    """Per attempt: the response shape, announced pages/total and record count, without body.

    Columns: page_fetch_id, run_id, request_no, indicator_id, page, attempt, http_status, ok
    (status 200), is_json (body is valid JSON), is_array2 (a JSON array of two or more
    elements), has_message (first element is an object with a message key), meta_pages,
    meta_total, records (items of the second element when it is an array, else 0).
    """
    return parsed_pages(pages).drop("payloads", "exact_body")


def responses(facts: DataFrame) -> DataFrame:
    """The response of each (run_id, request_no, page): its status-200 attempt (the first one
    should a page have several), chosen in one aggregate over the small per-attempt facts."""
    rest = [c for c in facts.columns if c not in (*PAGE_KEY, "attempt", "payloads", "exact_body")]
    ok = facts.where(F.col("ok"))
    first = ok.groupBy(*PAGE_KEY).agg(F.min(F.struct("attempt", *rest)).alias("r"))
    return first.select(*PAGE_KEY, "r.*")


def pages_due(resp: DataFrame) -> DataFrame:
    """Per request whose page 1 has a valid response: how many pages it announces (1 when the
    page does not say)."""
    announced = F.when(F.col("is_array2"), F.coalesce(F.col("meta_pages"), F.lit(1))).otherwise(1)
    return resp.where("page = 1 AND is_json").select("run_id", "request_no", announced.alias("pages_due"))


def run_verdicts(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Per fetch run: ``lands`` (every request has valid responses for page 1 and all pages it
    announces) and ``has_invalid`` (some status-200 body is not valid JSON)."""
    resp = responses(facts)
    later = resp.where("page >= 2 AND is_json").select("run_id", "request_no", "page")
    per_request = (
        run_requests(runs).select("run_id", "request_no")
        .join(pages_due(resp), ["run_id", "request_no"], "left")
        .join(later, ["run_id", "request_no"], "left")
        .groupBy("run_id", "request_no", "pages_due")
        .agg(F.count(F.when(F.col("page") <= F.col("pages_due"), 1)).alias("later_pages"))
    )
    complete = F.coalesce(F.col("later_pages") >= F.col("pages_due") - 1, F.lit(False))
    per_run = per_request.groupBy("run_id").agg(F.bool_and(complete).alias("lands"))
    invalid = facts.where("ok").groupBy("run_id").agg(F.bool_or(~F.col("is_json")).alias("has_invalid"))
    out = runs.select("run_id").join(per_run, "run_id", "left").join(invalid, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("lands", F.lit(True)).alias("lands"),
        F.coalesce("has_invalid", F.lit(False)).alias("has_invalid"),
    )


def record_pages(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """The responses whose records a run carries, with the requested id and the run's label.

    These are arrays of two or more elements. Pages beyond the announced last one do not count;
    where page 1 has no valid response, nothing is announced and every page counts."""
    resp = responses(facts)
    asked = run_requests(runs).select("run_id", "request_no", F.col("indicator_id").alias("requested_id"))
    carrying = (
        resp.where("is_array2").select("page_fetch_id", "run_id", "request_no", "page", "records")
        .join(pages_due(resp), ["run_id", "request_no"], "left")
        .where("page = 1 OR pages_due IS NULL OR page <= pages_due")
        .join(asked, ["run_id", "request_no"])
        .join(runs.select("run_id", "source_label"), "run_id")
    )
    return carrying.select("page_fetch_id", "run_id", "request_no", "requested_id", "source_label", "records")


RECORDS_DDL = "payload string, indicator_id string, source string, run_id long"


def _record_splitter():
    """mapInPandas function: one row per item of each page body's second element.

    Built inside a function so that Spark ships it to the Python workers by value; the
    workers need nothing of this package installed."""

    def split(batches):
        import json

        import pandas as pd

        for pdf in batches:
            for body, *labels in zip(pdf["body"], pdf["indicator_id"], pdf["source"], pdf["run_id"]):
                records = [json.dumps(r, ensure_ascii=False, separators=(",", ":")) for r in json.loads(body)[1] or []]
                rows = [(record, *labels) for record in records]
                yield pd.DataFrame(rows, columns=["payload", "indicator_id", "source", "run_id"], dtype=object)

    return split


def page_records(parsed: DataFrame, which: DataFrame) -> DataFrame:
    """One row (payload, indicator_id, source, run_id) per record of the pages in ``which`` (see
    ``record_pages``), from ``parsed_pages``.

    Ids and labels join the pages, not the records, so that a page's records stay where it was read."""
    labels = which.select("page_fetch_id", F.col("requested_id").alias("indicator_id"), F.col("source_label").alias("source"), "run_id")
    chosen = parsed.select("page_fetch_id", "payloads", "exact_body").join(labels, "page_fetch_id")
    plain = chosen.select(F.explode("payloads").alias("payload"), "indicator_id", "source", "run_id")
    exact = chosen.where("exact_body IS NOT NULL").select(F.col("exact_body").alias("body"), "indicator_id", "source", "run_id")
    return plain.unionByName(exact.mapInPandas(_record_splitter(), RECORDS_DDL))


def complete_runs(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records (see ``page_records``) of the runs that completed, and those runs' ids (run_id).

    The parsed pages are written once: verdicts read their facts alone, the landing only the records of
    complete runs. The list of pages to land is written too, so that Spark knows its size and
    broadcasts it only when small.
    """
    parsed = stored(parsed_pages(pages), "parsed-pages")
    landed = stored(run_verdicts(runs, parsed).where("lands").select("run_id"), "landing-runs")
    which = stored(record_pages(runs, parsed).join(landed, "run_id", "left_semi"), "landing-pages")
    return page_records(parsed, which), landed


def prepare_landing(pages: DataFrame, runs: DataFrame, load_time: Column) -> tuple[DataFrame, DataFrame]:
    """The rows (payload, indicator_id, source, ingestion_ts) that complete runs land, and those
    runs' ids (run_id)."""
    records, landed = complete_runs(pages, runs)
    return records.withColumn("ingestion_ts", load_time.cast("timestamp")).select(*LANDED_COLUMNS), landed
