"""panelkit: Spark jobs that turn raw indicator feeds into validated country-year panels.

Layers:
  landed (bronze)  raw JSON records, append-only
  silver           typed observations, one per (indicator_id, country_iso3, year)
  gold             one row per (country_iso3, country_name, year) with derived KPIs,
                   plus each country's latest rows

Every step is a DataFrame -> DataFrame function built from Spark's own expressions.
Only modules under ``panelkit.sources`` and ``panelkit.plans`` read or write storage.
"""

__version__ = "0.1.0"
