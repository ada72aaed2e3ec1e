"""Forecast jobs: yearly deaths per state, drift and ARIMA forecasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans import forecast, reports
from roadlens.session import run_dir, shared_dir
from roadlens.sources import tables


def _history(spark: SparkSession, root: str) -> DataFrame:
    return reports.fatalities_by_state_year(tables.crash(spark, root))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return forecast.gap_fill(_history(spark, root))


def series_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Regular yearly deaths per state with interior gaps filled linearly."""
    return _series(spark, root)


def drift_forecast(spark: SparkSession, root: str, horizon: int = 3, level: float = 0.9) -> DataFrame:
    """Random walk with drift per state, three years ahead with 0.9 intervals."""
    return forecast.drift_forecast(_series(spark, root).drop("filled"), horizon, level)


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Drift forecasts rounded and summed per year and state, ordered."""
    return forecast.forecast_report(drift_forecast(spark, root))


def top_states_forecast(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Drift forecasts of the ``k`` states with the most historical deaths."""
    return forecast.top_states_forecast(_history(spark, root), drift_forecast(spark, root), k)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Drift forecasts of each state's last three years against what happened."""
    return forecast.backtest(_series(spark, root).drop("filled"))


def store_models(spark: SparkSession, models: DataFrame, path: str) -> DataFrame:
    """Write the model table to ``path``, replacing earlier models, and read it back."""
    models.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def arima_fit(spark: SparkSession, root: str, max_order: int = 5, model_path: str | None = None) -> DataFrame:
    """Fit one automatically ordered ARIMA per state on yearly deaths and store the model table.

    The models go to ``model_path`` (a fresh shared folder by default), replacing
    any models stored there; the stored table is returned.
    """
    path = model_path or f"{run_dir(spark, 'arima_models')}/models"
    return store_models(spark, forecast.arima_fit(_series(spark, root).drop("filled"), max_order), path)


def current_models(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The stored models of the tables below ``root``, after fitting those whose deaths have changed.

    Without a ``model_path`` they are kept in the shared folder under the name of
    ``root``, so that all jobs over the same tables use the same models.
    """
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:32]
    path = model_path or f"{shared_dir(spark)}/roadlens/current_models/{name}"
    return forecast.refresh_models(_series(spark, root), path)


def arima_evaluate(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit diagnostics of the stored models."""
    return forecast.arima_evaluate(current_models(spark, root, model_path))


def arima_coefficients(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Coefficients of the stored models."""
    return forecast.arima_coefficients(current_models(spark, root, model_path))


def arima_forecast(spark: SparkSession, root: str, horizon: int = 3, level: float = 0.9, model_path: str | None = None) -> DataFrame:
    """Forecasts of the stored models with standard errors and intervals."""
    return forecast.arima_forecast(current_models(spark, root, model_path), horizon, level)


#: Rows loaded from this time on arrive after the first models were fitted.
FIRST_FIT = "2021-06-01 00:00:00"


def forecast_model_refresh(spark: SparkSession, root: str, first_fit: str = FIRST_FIT, model_path: str | None = None) -> DataFrame:
    """Fit a model per state on the rows loaded before ``first_fit`` (UTC), refit only where later rows change the deaths, and forecast.

    ``refitted`` tells the states whose model is from the second run.
    """
    path = model_path or run_dir(spark, "forecast_models")
    crash = tables.crash(spark, root)
    early = F.unix_seconds("LOADED_AT") < F.unix_seconds(F.to_timestamp(F.lit(f"{first_fit}+00:00")))
    forecast.refresh_models(forecast.gap_fill(reports.fatalities_by_state_year(crash.filter(early))), path)
    models = forecast.refresh_models(forecast.gap_fill(reports.fatalities_by_state_year(crash)), path)
    ahead = forecast.arima_forecast(models).join(models.select("State", "refitted"), "State")
    return ahead.select("State", "Year", "refitted", "value", "lower", "upper")


def state_fatality_forecast(spark: SparkSession, root: str, model_path: str | None = None, horizon: int = 3) -> DataFrame:
    """Whole forecast job: fit and store one ARIMA per state, forecast, round, sum and sort."""
    models = arima_fit(spark, root, model_path=model_path)
    return forecast.forecast_report(forecast.arima_forecast(models, horizon, 0.9))
