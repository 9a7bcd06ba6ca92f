"""Audits of fetch runs and their saved response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import stored
from panelkit.sources.pages import PAGE_KEY, page_facts, record_pages, run_requests, run_verdicts


def _failed(facts: DataFrame) -> F.Column:
    return F.count(F.when(~F.col("ok"), 1))


def run_fetch_outcomes(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per fetch run: complete, failed or stopped, with attempt, page and record counts."""
    facts = stored(page_facts(pages), "page-facts")
    verdicts = run_verdicts(runs, facts)
    per_page = facts.groupBy(*PAGE_KEY).agg(
        F.count(F.when(~F.col("ok"), 1)).alias("failed"), F.count(F.when(F.col("ok"), 1)).alias("oks")
    )
    exhausted = per_page.groupBy("run_id").agg(
        F.bool_or((F.col("failed") >= 3) & (F.col("oks") == 0)).alias("exhausted")
    )
    attempts = facts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        _failed(facts).alias("failed_attempts"),
        F.count_distinct(F.when(F.col("ok"), F.struct("request_no", "page"))).alias("pages_ok"),
    )
    records = record_pages(runs, facts).groupBy("run_id").agg(F.sum("records").alias("records"))
    out = (
        verdicts.join(attempts, "run_id", "left")
        .join(exhausted, "run_id", "left")
        .join(records, "run_id", "left")
    )
    failed = F.coalesce(F.col("exhausted"), F.lit(False)) | F.col("has_invalid")
    outcome = F.when(F.col("lands"), "complete").when(failed, "failed").otherwise("stopped")
    return out.select(
        "run_id",
        outcome.alias("outcome"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.coalesce(F.col("pages_ok"), F.lit(0)).cast("bigint").alias("pages_ok"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def page_audit(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per fetch request: pages and records announced by page 1 against those received."""
    facts = stored(page_facts(pages), "page-facts")
    req_key = ["run_id", "request_no"]
    first_ok = facts.where(F.col("ok") & (F.col("page") == 1)).groupBy(*req_key).agg(
        F.min_by(F.struct("meta_pages", "meta_total"), "attempt").alias("m")
    )
    per_req = facts.groupBy(*req_key).agg(
        F.first("indicator_id").alias("page_indicator_id"),
        F.count_distinct(F.when(F.col("ok"), F.col("page"))).alias("pages_received"),
        F.count(F.when(F.col("ok") & ~F.col("is_array2"), 1)).alias("pages_unusable"),
        F.count(F.lit(1)).alias("attempts"),
        _failed(facts).alias("failed_attempts"),
    )
    records = record_pages(runs, facts).groupBy(*req_key).agg(F.sum("records").alias("records_received"))
    reqs = run_requests(runs).select(*req_key, F.col("indicator_id").alias("requested_id"))
    out = per_req.join(first_ok, req_key, "left").join(records, req_key, "left").join(reqs, req_key, "left")
    return out.select(
        "run_id",
        "request_no",
        F.coalesce(F.col("requested_id"), F.col("page_indicator_id")).alias("indicator_id"),
        F.col("m.meta_pages").alias("pages_announced"),
        F.col("m.meta_total").alias("total_announced"),
        "pages_received",
        "pages_unusable",
        F.coalesce(F.col("records_received"), F.lit(0)).cast("bigint").alias("records_received"),
        "attempts",
        "failed_attempts",
    )


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Every saved attempt whose response cannot yield records, with the first reason."""
    facts = page_facts(pages)
    s = F.col("http_status")
    usable = F.col("ok") & F.col("is_array2")
    reason = (
        F.when(usable, F.lit(None).cast("string"))
        .when(s.isNull(), "no_response")
        .when(s != 200, "http_error")
        .when(~F.col("is_json"), "not_json")
        .when(F.col("has_message"), "error_message")
        .when(~F.col("is_array2"), "wrong_shape")
    )
    out = facts.select("page_fetch_id", "run_id", "indicator_id", "page", "attempt", "http_status", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())
