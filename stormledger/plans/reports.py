"""Named report queries: each reads the tables of a folder and returns a
DataFrame.  The operators they call hold the logic and its documentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import (
    analyses,
    approx,
    dashboard,
    flatten,
    gold,
    history,
    measured,
    outlook,
    places,
    quality,
    responses,
    revisions,
    rollups,
    star,
    storms,
)
from stormledger.session import work_dir
from stormledger.sources.tables import read_table

# The saved selection applied by ``filtered_forecast_view``: every city, the
# month of June 2025, and the two highest risk levels.
SELECTION_CITIES: list[str] = []
SELECTION_DATES = [dt.date(2025, 6, 1), dt.date(2025, 6, 30)]
SELECTION_LEVELS = ["eleve", "critique"]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _star(spark: SparkSession, d: str) -> DataFrame:
    return star.star(_t(spark, d, "fact_weather_forecasts"), _t(spark, d, "dim_cities"))


def _view(spark: SparkSession, d: str) -> DataFrame:
    return star.forecast_view(_t(spark, d, "fact_weather_forecasts"), _t(spark, d, "dim_cities"))


# analyses
def hottest_forecasts(spark, d):
    return analyses.hottest_forecasts(_star(spark, d))


def max_precipitation_by_city(spark, d):
    return analyses.max_precipitation_by_city(_star(spark, d))


def mean_risk_by_city(spark, d):
    return analyses.mean_risk_by_city(_star(spark, d))


def periods_by_risk(spark, d):
    return analyses.periods_by_risk(_star(spark, d))


def peak_risk_by_city(spark, d):
    return analyses.peak_risk_by_city(_star(spark, d))


# dashboard
def forecast_view(spark, d):
    return star.ordered_view(_view(spark, d))


def city_options(spark, d):
    return dashboard.city_options(_view(spark, d))


def date_bounds(spark, d):
    return dashboard.date_bounds(_view(spark, d))


FILTERED_FORECAST_VIEW_SQL = dashboard.filtered_view_sql(SELECTION_CITIES, SELECTION_DATES, SELECTION_LEVELS)


def filtered_forecast_view(spark, d):
    v = dashboard.filter_view(_view(spark, d), SELECTION_CITIES, SELECTION_DATES, SELECTION_LEVELS)
    return star.ordered_view(v)


def kpi_summary(spark, d):
    return dashboard.kpi_summary(_view(spark, d))


def kpi_by_filter(spark, d):
    return dashboard.kpi_by_filter(_view(spark, d), _t(spark, d, "dashboard_filters"))


def risk_alert_text(spark, d):
    return dashboard.risk_alert(kpi_by_filter(spark, d))


# rollups
def weekly_risk_rollup(spark, d):
    return rollups.weekly_risk_rollup(_star(spark, d))


def level_counts_by_city(spark, d):
    return rollups.level_counts_by_city(_star(spark, d))


def daily_level_counts(spark, d):
    return rollups.daily_level_counts(_star(spark, d))


def top_risk_cities_per_day(spark, d):
    return rollups.top_risk_cities_per_day(_star(spark, d))


def risk_streaks_by_city(spark, d):
    return rollups.risk_streaks_by_city(_star(spark, d))


def city_forecast_coverage(spark, d):
    return rollups.city_forecast_coverage(_t(spark, d, "dim_cities"), _t(spark, d, "fact_weather_forecasts"))


# responses and Bronze
def split_fetch_responses(spark, d):
    return responses.split_fetch_responses(_t(spark, d, "fetch_responses"))


def fetch_retry_outcomes(spark, d):
    return responses.fetch_retry_outcomes(_t(spark, d, "fetch_responses"))


def fetch_failure_summary(spark, d):
    return responses.fetch_failure_summary(_t(spark, d, "fetch_responses"))


def flatten_daily_text(spark, d):
    return flatten.flatten_daily_text(_t(spark, d, "bronze_forecasts"))


def junk_cell_report(spark, d):
    return flatten.junk_cell_report(_t(spark, d, "bronze_forecasts"))


def duplicate_bronze_fetches(spark, d):
    return quality.duplicate_bronze_fetches(_t(spark, d, "bronze_forecasts"))


def forecast_revision_changes(spark, d):
    return revisions.forecast_revision_changes(flatten.silver_from_bronze(_t(spark, d, "bronze_forecasts")))


def stale_locations(spark, d):
    return quality.stale_locations(_t(spark, d, "locations"), _t(spark, d, "bronze_forecasts"))


def namesake_conflicts(spark, d):
    return quality.namesake_conflicts(_t(spark, d, "locations"))


# Silver
def latest_forecast_per_city_day(spark, d):
    return revisions.latest_forecast_per_city_day(_t(spark, d, "silver_forecasts"))


def risk_level_revisions(spark, d):
    return revisions.risk_level_revisions(gold.gold_from_silver(_t(spark, d, "silver_forecasts")))


def risk_by_lead_time(spark, d):
    return revisions.risk_by_lead_time(gold.gold_from_silver(_t(spark, d, "silver_forecasts")))


def risk_category_counts(spark, d):
    return gold.risk_category_counts(gold.gold_from_silver(_t(spark, d, "silver_forecasts")))


def risk_score_distribution(spark, d):
    return gold.risk_score_distribution(gold.gold_from_silver(_t(spark, d, "silver_forecasts")))


def coordinate_drift(spark, d):
    return quality.coordinate_drift(_t(spark, d, "dim_cities"), _t(spark, d, "silver_forecasts"))


def unmatched_batch_cities(spark, d):
    return quality.unmatched_batch_cities(_t(spark, d, "silver_forecasts"), _t(spark, d, "dim_cities"))


# warehouse audits
def orphan_facts(spark, d):
    return quality.orphan_facts(_t(spark, d, "fact_weather_forecasts"), _t(spark, d, "dim_cities"))


def warehouse_constraint_report(spark, d):
    return quality.warehouse_constraint_report(_t(spark, d, "dim_cities"), _t(spark, d, "fact_weather_forecasts"))


def score_consistency_audit(spark, d):
    return quality.score_consistency_audit(_t(spark, d, "fact_weather_forecasts"))


# approximate figures
def approx_daily_fetched_cities(spark, d):
    return approx.daily_fetched_cities(_t(spark, d, "bronze_forecasts"))


def approx_distinct_cities_kpi(spark, d):
    return approx.distinct_cities(_star(spark, d))


def approx_risk_quantiles_by_city(spark, d):
    return approx.risk_quantiles_by_city(_star(spark, d))


def approx_heavy_fetch_cities(spark, d):
    return approx.heavy_fetch_cities(_t(spark, d, "bronze_forecasts"))


# trends, checks against measured weather, regions
def _forecasts_of(spark, d):
    return flatten.silver_from_bronze(_t(spark, d, "bronze_forecasts"))


def forecast_history(spark, d):
    return history.forecast_history(_t(spark, d, "bronze_forecasts"))


def city_risk_trend(spark, d):
    return outlook.city_risk_trend(_forecasts_of(spark, d))


def forecast_error_by_horizon(spark, d):
    forecasts = outlook.forecast_measures(_t(spark, d, "bronze_forecasts"))
    return outlook.forecast_error_by_horizon(forecasts, _t(spark, d, "dim_cities"), _t(spark, d, "observed_weather"))


def alert_verification(spark, d):
    return outlook.alert_verification(_forecasts_of(spark, d), _t(spark, d, "dim_cities"), _t(spark, d, "observed_weather"))


def regional_risk_summary(spark, d):
    return outlook.regional_risk_summary(_t(spark, d, "fact_weather_forecasts"), _t(spark, d, "dim_cities"), _t(spark, d, "city_registry"))


def record_forecasts(spark, d):
    return measured.record_forecasts(_t(spark, d, "fact_weather_forecasts"), _t(spark, d, "dim_cities"), _t(spark, d, "observed_weather"))


def bias_correction_backtest(spark, d):
    """Writes every corrected forecast and returns what the corrections gained."""
    forecasts = outlook.forecast_measures(_t(spark, d, "bronze_forecasts"))
    folder = work_dir(spark, "corrected-forecasts")
    measured.corrected_forecasts(forecasts, _t(spark, d, "dim_cities"), _t(spark, d, "observed_weather")).write.mode("overwrite").parquet(folder)
    return measured.correction_gain(spark.read.parquet(folder))


def resolve_fetched_places(spark, d):
    return places.resolve_fetched_places(_t(spark, d, "bronze_forecasts"), _t(spark, d, "city_registry"))


def storm_events(spark, d):
    return storms.storm_events(_t(spark, d, "fact_weather_forecasts"), _t(spark, d, "dim_cities"))
