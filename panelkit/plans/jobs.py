"""Runnable jobs: each takes a Spark session and the folder holding the feed tables
(``raw_observations``, ``feed_pages``, ``fetch_runs`` as Parquet) and returns its result.

Jobs that publish tables write them as tables of a catalog database (see ``sources.layers``): the one
they are given, or else a new one under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import coverage, export, fetch_audit, forecast, gold, lineage, panels, quality, refetch
from panelkit.operators import regions, revisions, silver, withdrawals
from panelkit.plans import incremental, refresh, repair, review
from panelkit.session import configure, new_work_dir, stored
from panelkit.sources import pages as feed
from panelkit.sources.layers import Layers
from panelkit.sources.tables import read_feed_pages, read_fetch_runs, read_landed, read_table

log = logging.getLogger("panelkit")

# Load time used when a job lands saved pages: just after the last fetch run ends.
DEFAULT_LOAD_TIME = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _layers(spark: SparkSession, folder: str, database: str | None = None, root: str | None = None) -> Layers:
    """Tables whose landed layer began with the folder's ``raw_observations``."""
    configure(spark)
    layers = Layers(spark, database, root)
    layers.begin_with(read_landed(spark, folder))
    return layers


def _empty_layers(spark: SparkSession, database: str | None = None) -> Layers:
    configure(spark)
    return Layers(spark, database)


def _report(name: str, df: DataFrame) -> DataFrame:
    log.info("%s rows: %d", name, df.count())
    return df


def silver_observations(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rebuild silver from the landed history and publish it."""
    return _report("silver", _empty_layers(spark, database).replace("silver", _silver(spark, folder)))


def gold_country_year_metrics(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rebuild silver, then publish the gold metrics from it."""
    return _empty_layers(spark, database).replace("gold_metrics", _gold(spark, folder))


def gold_kpis_latest(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rebuild silver and gold metrics, then publish each country's latest rows."""
    return _empty_layers(spark, database).replace("gold_latest", gold.gold_kpis_latest(_gold(spark, folder)))


def land_feed_pages(
    spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME, database: str | None = None
) -> DataFrame:
    """Land the complete fetch runs of the saved pages as one load appended to the landed table;
    report the table's total rows and return the new rows."""
    layers = _empty_layers(spark, database)
    refresh.land_load(layers, read_feed_pages(spark, folder), read_fetch_runs(spark, folder), load_ts)
    _report("landed table", layers.read("landed"))
    return layers.load(load_ts)


def daily_refresh(
    spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME, database: str | None = None
) -> DataFrame:
    """The scheduled refresh over the history plus the saved pages; returns the latest KPIs."""
    layers = _layers(spark, folder, database)
    latest = refresh.daily_refresh(layers, read_feed_pages(spark, folder), read_fetch_runs(spark, folder), load_ts)
    for r in refresh.refresh_counts(layers).collect():
        log.info("layer %s rows: %d", r["layer"], r["row_count"])
    return latest


def layer_row_counts(spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Row counts of the four layers after a refresh."""
    layers = _layers(spark, folder)
    refresh.daily_refresh(layers, read_feed_pages(spark, folder), read_fetch_runs(spark, folder), load_ts)
    return refresh.refresh_counts(layers)


class StopRefresh(RuntimeError):
    """Raised by a stop hook to interrupt a refresh."""


def refresh_after_stop(spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """A refresh stopped after landing and publishing silver, then started again with the
    same load time; returns the latest KPIs of the completed run. The restart finds the load
    in the landed table and lands nothing twice."""
    layers = _layers(spark, folder)
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)

    def stop(current: str) -> None:
        if current == "gold_metrics":
            raise StopRefresh(current)

    try:
        refresh.daily_refresh(layers, pages, runs, load_ts, stop_before=stop)
    except StopRefresh:
        log.info("refresh stopped before gold_metrics; restarting")
    return refresh.daily_refresh(layers, pages, runs, load_ts)


def refresh_named_tables(
    spark: SparkSession, folder: str, database: str | None = None, root: str | None = None, take_over: bool = False
) -> DataFrame:
    """Each day's refresh in turn over the same lasting tables, open to SQL by name, from
    ``<database>.landed`` to ``<database>.gold_latest``. Called again for the same tables, it resumes
    after the last finished refresh. For ``root`` and ``take_over`` see ``sources.layers.Layers``."""
    layers = _layers(spark, folder, database, root)
    return refresh.refresh_each_day(layers, read_feed_pages(spark, folder), read_fetch_runs(spark, folder), take_over)


def _newest_load(landed: DataFrame) -> dt.datetime:
    newest = landed.agg(F.unix_micros(F.max("ingestion_ts"))).first()[0] or 0
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)


def undo_load(spark: SparkSession, folder: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Publish the layers over the history, then take back one load (default: the newest). One row
    per key whose value came from it, with what the key has now."""
    layers = _layers(spark, folder)
    refresh.publish(layers)
    return refresh.undo_load(layers, load_ts or _newest_load(layers.read("landed")))


def shared_tables_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the tables over the history without its newest load, which another program then inserts
    by the landed table's name, and refresh again: how each layer changed."""
    configure(spark)
    history = read_landed(spark, folder)
    newest = F.col("ingestion_ts").eqNullSafe(F.lit(_newest_load(history)))
    layers = Layers(spark)
    layers.begin_with(history.where(~newest))
    return refresh.changes_after_insert(layers, history.where(newest))


def reviewed_refresh(
    spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME, move: float = 0.02, share: float = 0.01
) -> DataFrame:
    """Refresh from the fetch runs that pass a review; hold back those that move more than ``share`` of
    the known values by more than ``move`` (``plans.review.release_run`` lands one later)."""
    layers = _layers(spark, folder)
    return review.reviewed_refresh(layers, read_feed_pages(spark, folder), read_fetch_runs(spark, folder), load_ts, move, share)


def repair_indicator_ids(spark: SparkSession, folder: str) -> DataFrame:
    """File landed rows under the right spelling of their indicator id, in all layers; the silver keys
    that change."""
    return repair.repair_indicator_ids(_layers(spark, folder))


def landing_preview(spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The rows a landing at ``load_ts`` would append, without writing them."""
    configure(spark)
    rows, _ = feed.prepare_landing(read_feed_pages(spark, folder), read_fetch_runs(spark, folder), F.lit(load_ts))
    return rows


# -- analytics over silver and gold ---------------------------------------------------------

# Moment used by the as-of jobs when none is given.
DEFAULT_CUTOFF = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return silver.silver_observations(read_landed(spark, folder))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_metrics(_silver(spark, folder))


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return silver.candidates(read_landed(spark, folder))


def obs_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per (indicator_id, obs_status): rows and rows with a reported value."""
    return coverage.obs_status_breakdown(_silver(spark, folder))


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator: rows, reported rows, economies and year span of reported rows, share."""
    return coverage.indicator_coverage(_silver(spark, folder))


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per (indicator_id, year): economies with a row, those reporting a value, and the share."""
    return coverage.coverage_by_year(_silver(spark, folder))


def indicator_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per (indicator_id, year): rows, reported values, and their min, max and mean."""
    return coverage.indicator_year_stats(_silver(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per (indicator_id, year): n reported values and approximate p10, p50, p90."""
    return coverage.approx_value_quantiles(_silver(spark, folder))


def approx_distinct_economies(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator_id: HyperLogLog++ estimate of distinct economy codes among candidates."""
    return coverage.approx_distinct_economies(_candidates(spark, folder))


def most_recent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per (indicator_id, country_iso3): the greatest year with a reported value, that value and
    the country name of that row."""
    return coverage.most_recent_values(_silver(spark, folder))


def stale_series(spark: SparkSession, folder: str, cutoff_year: int = 2020) -> DataFrame:
    """Series whose last reported year is before ``cutoff_year``, or that never report."""
    return coverage.stale_series(_silver(spark, folder), cutoff_year)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing years strictly inside each series' reported span."""
    return coverage.series_gaps(_silver(spark, folder))


def economy_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per economy: years with any default indicator, years where all of them report, and the
    latest complete year."""
    return coverage.economy_completeness(_silver(spark, folder))


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per economy code: current name and short code, year span, indicator count."""
    return coverage.country_dimension(_silver(spark, folder))


def indicator_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per requested indicator: current name and code, economies and year span."""
    return coverage.indicator_dimension(_silver(spark, folder))


def dense_country_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every year from each economy's first to last silver year, with population and GDP."""
    return panels.dense_country_year_panel(_silver(spark, folder))


def forward_filled_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The dense panel with population and GDP carried forward from the latest earlier reported
    year of the same economy."""
    return panels.forward_filled_panel(_silver(spark, folder))


def annual_growth_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Growth against the immediately preceding calendar year only; a gap gives NULL."""
    return panels.annual_growth_strict(_silver(spark, folder))


def cagr_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Compound annual growth of population and GDP between each economy's first and last reported
    years."""
    return panels.cagr_first_last(_silver(spark, folder))


def rolling_gdp_growth_3y(spark: SparkSession, folder: str) -> DataFrame:
    """Per gold row: mean GDP growth over the economy's rows of years y-2..y, any name."""
    return panels.rolling_gdp_growth_3y(_gold(spark, folder))


def top_gdp_per_capita_by_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per year, the economies ranked in the top ``k`` by GDP per capita, ties included."""
    return panels.top_gdp_per_capita_by_year(_gold(spark, folder), k)


def latest_non_null_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per economy, the latest year and value of each KPI that is available."""
    return panels.latest_non_null_kpis(_gold(spark, folder))


def kpi_source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how many gold rows take each KPI from a reported figure, a computation, or have
    none."""
    return panels.kpi_source_breakdown(_gold(spark, folder))


def growth_correlation_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the Pearson correlation across economies of population and GDP growth."""
    return panels.growth_correlation_by_year(_gold(spark, folder))


def growth_discrepancy_audit(spark: SparkSession, folder: str, threshold: float = 0.02) -> DataFrame:
    """Gold rows whose reported growth and growth computed from levels differ by more than
    ``threshold``, per measure."""
    return panels.growth_discrepancy_audit(_gold(spark, folder), threshold)


def per_capita_discrepancy_audit(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Gold rows whose reported GDP per capita differs from GDP / population by more than
    ``threshold``, relative."""
    return panels.per_capita_discrepancy_audit(_gold(spark, folder), threshold)


def regional_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Latest KPIs by region, income group and both, weighted by population."""
    return regions.regional_kpis(gold.gold_kpis_latest(_gold(spark, folder)), read_table(spark, folder, "economy_listings"))


def kpi_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per published KPI, the observations, loads and source labels it rests on."""
    configure(spark)
    return lineage.kpi_lineage(read_landed(spark, folder))


def series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every series projected three years past its last reported year, with a backtest row each."""
    return forecast.series_forecast(_silver(spark, folder))


def wide_year_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """All series as comma-separated files, a column for each year, written to ``path`` or a new folder."""
    rows = export.wide_years(stored(_silver(spark, folder), "silver"))
    return export.written_csv(rows, path or new_work_dir(spark, "wide-years"))


# -- vintage history ------------------------------------------------------------------------


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, each load that first delivered or changed its value, numbered from 1."""
    return revisions.revision_history(_candidates(spark, folder))


def silver_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each key's values: [valid_from, valid_to), current when open."""
    return revisions.silver_scd2(revisions.revision_history(_candidates(spark, folder)))


def load_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per (load, indicator): keys delivered, first seen, revised, and unchanged."""
    return revisions.load_change_log(_candidates(spark, folder))


def revision_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per (indicator, year): revisions after the first release, keys revised, and the mean
    absolute relative revision."""
    return revisions.revision_magnitude(revisions.revision_history(_candidates(spark, folder)))


def first_release_vs_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: the first delivered value against the current one."""
    return revisions.first_release_vs_latest(revisions.revision_history(_candidates(spark, folder)))


def revision_alerts(spark: SparkSession, folder: str, threshold: float = 0.02) -> DataFrame:
    """Keys whose newest load moved the value by more than ``threshold``, for review before publishing."""
    return revisions.revision_alerts(_candidates(spark, folder), threshold)


def silver_as_of(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Silver as it stood at ``cutoff``."""
    configure(spark)
    return revisions.silver_as_of(read_landed(spark, folder), cutoff)


def kpi_changes_since_cutoff(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Latest KPIs as of ``cutoff`` against today's, per (country, name); changed pairs only."""
    configure(spark)
    return revisions.kpi_changes_since_cutoff(read_landed(spark, folder), cutoff)


# -- audits of the landed records -------------------------------------------------------------


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_landed(spark, folder)


def flag_numeric_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed row: whether its raw value is a number, null, a boolean or absent."""
    return quality.flag_numeric_value(_landed(spark, folder))


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed row: the code, year and value rules on its raw JSON, and their AND."""
    return quality.validate_observations(_landed(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed object row: the raw value as text and that text read as a number."""
    return quality.coerce_numeric(_landed(spark, folder))


def rejected_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected landed rows to their quarantine table and return it."""
    rejected = quality.rejected_observations(_landed(spark, folder))
    return _report("rejected", _empty_layers(spark).replace("rejected_observations", rejected))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested indicator: landed rows kept and rejected by each silver rule."""
    landed = _landed(spark, folder)
    return quality.validation_summary(landed, silver.silver_observations(landed))


def payload_shape_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys found in landed object payloads, plus the eight expected ones, with how many
    object rows carry each."""
    return quality.payload_shape_drift(_landed(spark, folder))


def indicator_id_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """(requested id, payload id) pairs that differ, with row counts and load time span."""
    return quality.indicator_id_mismatches(_landed(spark, folder))


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes seen under two or more names, with the newest load's name."""
    return quality.country_name_variants(_candidates(spark, folder))


def same_load_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Series keys that one load delivered more than once with different values."""
    return quality.same_load_conflicts(_candidates(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows written more than once, with their number of copies."""
    return quality.exact_duplicate_rows(_landed(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (ingestion_ts, source): rows, distinct requested ids, and JSON object rows."""
    return quality.load_summary(_landed(spark, folder))


# -- fetch runs and saved pages ---------------------------------------------------------------


def run_indicator_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (run_id, request_no): the typed indicator list split on commas, items trimmed,
    blanks dropped, repeats kept; year window and page size with their defaults."""
    configure(spark)
    return feed.run_requests(read_fetch_runs(spark, folder))


def run_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: complete, failed or stopped, with attempt, page and record counts."""
    configure(spark)
    return fetch_audit.run_fetch_outcomes(read_fetch_runs(spark, folder), read_feed_pages(spark, folder))


def page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch request: pages and records announced by page 1 against those received."""
    configure(spark)
    return fetch_audit.page_audit(read_fetch_runs(spark, folder), read_feed_pages(spark, folder))


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unusable saved attempts to their own table and return it."""
    bad = fetch_audit.quarantine_bad_pages(read_feed_pages(spark, folder))
    return _report("quarantined", _empty_layers(spark).replace("bad_pages", bad))


def refetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators and ranges of years whose newest fetch run did not complete."""
    configure(spark)
    return refetch.refetch_requests(read_fetch_runs(spark, folder), read_feed_pages(spark, folder))


def withdrawn_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows that the newest complete fetch of their indicator no longer delivered."""
    return withdrawals.withdrawn_observations(
        _silver(spark, folder), read_fetch_runs(spark, folder), read_feed_pages(spark, folder)
    )


# -- incremental maintenance ------------------------------------------------------------------


def silver_merge_new_load(spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Publish silver over the history, then upsert the new load into it."""
    layers = _empty_layers(spark)
    layers.replace("silver", _silver(spark, folder))
    refresh.merge_loads(layers, stored(landing_preview(spark, folder, load_ts), "new-load"))
    return _report("silver", layers.silver())


def gold_incremental_refresh(spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Publish silver, gold and latest KPIs over the history; then land the new load, merge it
    into silver, and rebuild gold and latest KPIs for the touched countries only."""
    layers = _empty_layers(spark)
    old_silver = layers.replace("silver", _silver(spark, folder))
    old_gold = layers.replace("gold_metrics", gold.gold_metrics(old_silver))
    old_latest = layers.replace("gold_latest", gold.gold_kpis_latest(old_gold))
    refresh.land_load(layers, read_feed_pages(spark, folder), read_fetch_runs(spark, folder), load_ts)
    new_rows = layers.load(load_ts)
    touched = stored(incremental.touched_by_load(old_silver, new_rows), "touched-countries")
    refresh.merge_loads(layers, new_rows)
    new_gold = stored(incremental.refresh_gold_for(old_gold, layers.silver(), touched), "gold-metrics")
    new_gold = layers.replace("gold_metrics", new_gold)
    layers.replace("gold_latest", stored(incremental.refresh_latest_for(old_latest, new_gold, touched), "gold-latest"))
    return new_gold


def incoming_change_summary(spark: SparkSession, folder: str, load_ts: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per indicator: keys of the new load that are new, revised or unchanged against the current
    silver."""
    configure(spark)
    current = silver.silver_observations(read_landed(spark, folder))
    return incremental.incoming_change_summary(current, landing_preview(spark, folder, load_ts))


def bronze_compaction(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish a landed table with only the rows silver still needs and return it."""
    layers = _empty_layers(spark, database)
    return _report("compacted", layers.replace("landed", incremental.compact_landed(read_landed(spark, folder))))


def gdp_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each economy's share of the year's summed GDP, from the gold metrics."""
    return panels.gdp_share_by_year(_gold(spark, folder))
