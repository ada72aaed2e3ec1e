"""Stored forecast models are fitted once and again only when their series changes."""

from pyspark.sql import functions as F

from roadlens.jobs import forecast as jobs
from roadlens.plans import forecast


def series(spark, changed=()):
    rows = [(s, y, float(100 + 3 * (y - 1990) + 7 * ((y * k) % 5) + (s in changed and y == 2004))) for k, s in enumerate(("Ohio", "Utah", "Iowa"), 2) for y in range(1990, 2005)]
    return spark.createDataFrame([*rows, ("Guam", 2001, 4.0)], "State string, Year int, Fatals double")


def by_state(df):
    return {r.State: r for r in df.collect()}


def test_only_changed_series_are_fitted_again(spark, tmp_dir):
    path = f"{tmp_dir}/models"
    first = by_state(forecast.refresh_models(series(spark), path, 1))
    assert {s: (r.refitted, r.version) for s, r in first.items()} == {s: (True, 1) for s in ("Ohio", "Utah", "Iowa", "Guam")}
    files = spark.read.parquet(path).inputFiles()
    again = by_state(forecast.refresh_models(series(spark).orderBy(F.desc("Fatals")), path, 1))
    assert not any(r.refitted for r in again.values()) and spark.read.parquet(path).inputFiles() == files
    third = by_state(forecast.refresh_models(series(spark, ["Utah"]), path, 1))
    assert {s for s, r in third.items() if r.refitted} == {"Utah"} and third["Utah"].history != first["Utah"].history
    same = ("ar", "ma", "intercept", "history", "version")
    assert all([third[s][c] for c in same] == [first[s][c] for c in same] for s in ("Ohio", "Iowa", "Guam"))


def test_refresh_forecasts_every_state(spark, small, tmp_dir):
    rows = jobs.forecast_model_refresh(spark, small, model_path=f"{tmp_dir}/models").collect()
    assert len({(r.State, r.Year) for r in rows}) == len(rows) == 3 * len({r.State for r in rows})
    assert {r.refitted for r in rows} == {True, False}
    assert all(r.value == r.value and (r.lower is None or r.lower <= r.value <= r.upper) for r in rows)
    # The stored models are those of the last run, so nothing is left to fit.
    assert jobs.current_models(spark, small, f"{tmp_dir}/models").filter("refitted").isEmpty()
    stored = {(r.State, r.Year): r.value for r in jobs.arima_forecast(spark, small, model_path=f"{tmp_dir}/models").collect()}
    assert stored == {(r.State, r.Year): r.value for r in rows}


def test_an_empty_series_stores_nothing(spark, tmp_dir):
    none = series(spark).filter("Year < 0")
    assert forecast.refresh_models(none, f"{tmp_dir}/none").collect() == []
