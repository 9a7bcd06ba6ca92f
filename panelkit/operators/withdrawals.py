"""Observations that the service stopped delivering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.silver import candidates
from panelkit.session import stored
from panelkit.sources.pages import page_records, parsed_pages, record_pages, run_requests, run_verdicts


def newest_fetches(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Per requested indicator: the newest complete run that asked for it, and the years it asked for."""
    complete = run_verdicts(runs, facts).where("lands").select("run_id").join(runs.select("run_id", "started_at"), "run_id")
    asked = run_requests(runs).join(complete, "run_id")
    newest = asked.groupBy("indicator_id").agg(
        F.max_by(F.struct("run_id", "start_year", "end_year"), F.struct("started_at", "run_id")).alias("r")
    )
    return newest.select("indicator_id", "r.*")


def withdrawn_observations(silver: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Silver rows within the years of their indicator's newest complete fetch that this fetch
    did not deliver. A delivered NULL value is not a withdrawal."""
    facts = stored(parsed_pages(pages), "parsed-pages")
    newest = stored(newest_fetches(runs, facts), "newest-fetches")
    fetched = newest.select("run_id", F.col("indicator_id").alias("requested_id"))
    which = stored(record_pages(runs, facts).join(fetched, ["run_id", "requested_id"], "left_semi"), "fetched-pages")
    records = page_records(facts, which).withColumn("ingestion_ts", F.lit(None).cast("timestamp"))
    delivered = candidates(records).select("indicator_id", "country_iso3", "year").distinct()
    asked = silver.join(newest, "indicator_id").where("year BETWEEN start_year AND end_year")
    return asked.join(delivered, ["indicator_id", "country_iso3", "year"], "left_anti").select(
        "indicator_id",
        "country_iso3",
        "year",
        F.col("value").alias("last_value"),
        F.col("ingestion_ts").alias("last_ingestion_ts"),
        "run_id",
    )
