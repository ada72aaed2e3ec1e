"""Forecasting many yearly series in parallel.

Series are long DataFrames of (id, period, value).  The closed-form drift
forecast (a random walk with drift) is pure DataFrame work: window functions
over each series and a generated horizon.  The automatically ordered ARIMA is
fitted per series inside ``applyInPandas`` after Spark has shuffled the rows
by series id; each group is one short yearly series, so the Python side only
ever sees a few dozen points at a time.  A fitted model is one row of plain
columns and arrays, stored as a table and forecast with ``mapInPandas``
without going back to the history.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code
from roadlens.operators import arima
from roadlens.sources.tables import stored

def gap_fill(series: DataFrame, id_col: str = "State", period: str = "Year", value: str = "Fatals") -> DataFrame:
    """Regular yearly series: repeats summed, interior missing periods filled on a straight line.

    Returns (id, period, value double, filled boolean) for every period from
    each series' first to its last observed period.
    """
    obs = series.filter(F.col(period).isNotNull()).groupBy(id_col, period).agg(F.sum(value).cast("double").alias("__obs"))
    spans = obs.groupBy(id_col).agg(F.min(period).alias("__lo"), F.max(period).alias("__hi"))
    grid = spans.select(id_col, F.explode(F.sequence("__lo", "__hi")).alias(period))
    full = grid.join(obs, [id_col, period], "left")
    w_prev = Window.partitionBy(id_col).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(id_col).orderBy(period).rowsBetween(0, Window.unboundedFollowing)
    obs_period = F.when(F.col("__obs").isNotNull(), F.col(period))
    full = full.select(
        id_col,
        period,
        "__obs",
        F.last(obs_period, ignorenulls=True).over(w_prev).alias("__p0"),
        F.last("__obs", ignorenulls=True).over(w_prev).alias("__v0"),
        F.first(obs_period, ignorenulls=True).over(w_next).alias("__p1"),
        F.first("__obs", ignorenulls=True).over(w_next).alias("__v1"),
    )
    interp = F.col("__v0") + (F.col("__v1") - F.col("__v0")) * (F.col(period) - F.col("__p0")) / (F.col("__p1") - F.col("__p0"))
    return full.select(
        id_col,
        F.col(period).cast("int").alias(period),
        F.coalesce(F.col("__obs"), interp).alias(value),
        F.col("__obs").isNull().alias("filled"),
    )


def drift_forecast(
    series: DataFrame,
    horizon: int = 3,
    level: float = 0.9,
    id_col: str = "State",
    period: str = "Year",
    value: str = "Fatals",
) -> DataFrame:
    """Random walk with drift per series: y_T + h*c with standard error s*sqrt(h).

    ``series`` must be regular (see ``gap_fill``).  c and s are the mean and the
    sample standard deviation of the first differences; series with fewer than
    three points forecast their last value with no interval.
    """
    z = NormalDist().inv_cdf(0.5 + level / 2)
    w = Window.partitionBy(id_col).orderBy(period)
    diffs = series.select(id_col, period, value, (F.col(value) - F.lag(value).over(w)).alias("__d"))
    last = F.max_by(F.col(value), F.col(period))
    stats = diffs.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(period).alias("__last"),
        last.alias("__y"),
        F.avg("__d").alias("__c"),
        F.coalesce(F.stddev_samp("__d"), F.lit(0.0)).alias("__s"),
    )
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    rows = stats.select("*", h)
    enough = F.col("__n") >= 3
    val = F.when(enough, F.col("__y") + F.col("h") * F.col("__c")).otherwise(F.col("__y"))
    se = F.when(enough, F.col("__s") * F.sqrt(F.col("h").cast("double")))
    return rows.select(
        id_col,
        F.col("h").cast("int").alias("h"),
        (F.col("__last") + F.col("h")).cast("int").alias(period),
        val.cast("double").alias("value"),
        se.alias("std_error"),
        (val - F.lit(z) * se).alias("lower"),
        (val + F.lit(z) * se).alias("upper"),
    )


def forecast_report(forecasts: DataFrame, id_col: str = "State", period: str = "Year", value: str = "value") -> DataFrame:
    """Round each forecast to a whole number (halves away from zero), sum per period and id, ordered."""
    out = forecasts.groupBy(period, id_col).agg(F.sum(F.round(F.col(value), 0)).cast("double").alias("Forcasted_Fatals"))
    return out.orderBy(period, id_col)


def top_ids(series: DataFrame, k: int, id_col: str = "State", value: str = "Fatals") -> DataFrame:
    """The ``k`` ids with the largest total value, ranked (ties by id); at most ``k`` rows."""
    totals = series.groupBy(id_col).agg(F.sum(value).alias("__total"))
    order = [F.desc_nulls_last("__total"), F.asc(id_col)]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), id_col)


def top_states_forecast(history: DataFrame, forecasts: DataFrame, k: int = 3) -> DataFrame:
    """Forecast rows of the ``k`` states with the most historical deaths."""
    ranked = top_ids(history, k)
    # At most k rows: safe to broadcast whatever the data size.
    return forecasts.join(F.broadcast(ranked), "State", "inner").select("rank", "State", "h", "Year", "value")


def backtest(series: DataFrame, holdout: int = 3, min_points: int = 6, id_col: str = "State", period: str = "Year", value: str = "Fatals") -> DataFrame:
    """Hold out each series' last ``holdout`` periods, forecast them by drift and report the errors."""
    w = Window.partitionBy(id_col).orderBy(F.desc(period))
    ranked = series.select("*", F.row_number().over(w).alias("__back"), F.count(F.lit(1)).over(Window.partitionBy(id_col)).alias("__n"))
    ranked = ranked.filter(F.col("__n") >= min_points)
    train = ranked.filter(F.col("__back") > holdout).select(id_col, period, value)
    test = ranked.filter(F.col("__back") <= holdout).select(id_col, period, F.col(value).alias("actual"))
    fc = drift_forecast(train, holdout, id_col=id_col, period=period, value=value).select(id_col, period, F.col("value").alias("forecast"))
    out = test.join(fc, [id_col, period], "inner")
    abs_err = F.abs(F.col("forecast") - F.col("actual"))
    return out.select(
        id_col,
        period,
        F.col("actual").cast("double").alias("actual"),
        "forecast",
        abs_err.alias("abs_error"),
        F.when(F.col("actual") != 0, abs_err / F.abs(F.col("actual"))).alias("pct_error"),
    )


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("State", T.StringType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("q", T.IntegerType()),
        T.StructField("has_drift", T.BooleanType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("ar", T.ArrayType(T.DoubleType())),
        T.StructField("ma", T.ArrayType(T.DoubleType())),
        T.StructField("variance", T.DoubleType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("last_period", T.IntegerType()),
        T.StructField("history", T.ArrayType(T.DoubleType())),
        T.StructField("residuals", T.ArrayType(T.DoubleType())),
    ]
)


def _fit_group(max_order: int, orders: tuple | None):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Year")
        m = arima.auto_arima(pdf["Fatals"].astype(float).tolist(), int(pdf["Year"].iloc[-1]), max_order, orders)
        row = {"State": pdf["State"].iloc[0], **{f.name: getattr(m, f.name) for f in MODEL_SCHEMA.fields if f.name != "State"}}
        for k in ("log_likelihood", "aic"):
            if row[k] is not None and not math.isfinite(row[k]):
                row[k] = None
        return pd.DataFrame([row], columns=[f.name for f in MODEL_SCHEMA.fields])

    return fit


def arima_fit(series: DataFrame, max_order: int = 5, orders: tuple | None = None) -> DataFrame:
    """One automatically ordered ARIMA per state (``orders`` = (p, d, q) fixes it).

    ``series`` is (State, Year, Fatals), regular per state.  Spark shuffles it by
    state and fits every state's series in parallel, one short series per call.
    """
    ship_code()
    return series.select("State", "Year", "Fatals").groupBy("State").applyInPandas(_fit_group(max_order, orders), MODEL_SCHEMA)


def series_digests(series: DataFrame) -> DataFrame:
    """``(State, series)``: a digest of each state's yearly values, equal only for equal series."""
    points = F.sort_array(F.collect_list(F.struct("Year", "Fatals")))
    return series.groupBy("State").agg(F.sha2(F.to_json(points), 256).alias("series"))


def current_models(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest stored model of every state, or None before anything was stored at ``path``."""
    models = stored(spark, path)
    if models is None:
        return None
    latest = F.max_by(F.struct(*[c for c in models.columns if c != "State"]), "version").alias("m")
    return models.groupBy("State").agg(latest).select("State", "m.*")


def refresh_models(series: DataFrame, path: str, max_order: int = 5) -> DataFrame:
    """Fit the states whose series is not the one behind their stored model, and return all current models.

    Models are only ever added: each fit is stored with the number of its run
    (``version``) and a digest of its series, and the latest one of a state
    counts.  A failed run therefore leaves the models as they were, and a run
    without news stores nothing.  ``refitted`` tells the models of this run.
    """
    spark = series.sparkSession
    series = series.select("State", "Year", "Fatals")
    digests = series_digests(series)
    known = current_models(spark, path)
    version = 1
    if known is not None:
        version = known.agg(F.max("version")).first()[0] + 1
        digests = digests.join(known.select("State", "series"), ["State", "series"], "left_anti")
    # One short row per state.
    stale = digests.persist()
    try:
        if not stale.isEmpty():
            fitted = arima_fit(series.join(stale, "State", "left_semi"), max_order)
            fitted.join(stale, "State").withColumn("version", F.lit(version)).write.mode("append").parquet(path)
    finally:
        stale.unpersist()
    models = current_models(spark, path)
    if models is None:
        models = spark.createDataFrame([], T.StructType([*MODEL_SCHEMA.fields, T.StructField("series", T.StringType()), T.StructField("version", T.IntegerType())]))
    return models.withColumn("refitted", F.col("version") == version)


def arima_evaluate(models: DataFrame) -> DataFrame:
    """Fit diagnostics per model."""
    return models.select("State", "p", "d", "q", "has_drift", "log_likelihood", "aic", "variance", "status")


def arima_coefficients(models: DataFrame) -> DataFrame:
    """Coefficients per model: one row per (term, lag)."""
    ar = models.select("State", F.lit("ar").alias("term"), F.posexplode("ar").alias("pos", "value"))
    ma = models.select("State", F.lit("ma").alias("term"), F.posexplode("ma").alias("pos", "value"))
    lagged = ar.unionByName(ma).select("State", "term", (F.col("pos") + 1).cast("int").alias("lag"), "value")
    const = models.filter(F.col("status") == "ok").select(
        "State",
        F.when(F.col("d") == 0, F.lit("intercept")).otherwise(F.lit("drift")).alias("term"),
        F.lit(0).alias("lag"),
        F.col("intercept").alias("value"),
    )
    return lagged.unionByName(const)


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("State", T.StringType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)


def arima_forecast(models: DataFrame, horizon: int = 3, level: float = 0.9) -> DataFrame:
    """Forecast every stored model ``horizon`` periods ahead with intervals at ``level``."""

    def run(batches):
        names = [f.name for f in MODEL_SCHEMA.fields]
        for pdf in batches:
            out = []
            for rec in pdf[names].to_dict("records"):
                m = arima.ArimaModel(**{k: _plain(v) for k, v in rec.items() if k != "State"})
                for h, period, value, se, lo, hi in arima.forecast(m, horizon, level):
                    out.append((rec["State"], h, period, value, se, lo, hi))
            yield pd.DataFrame(out, columns=[f.name for f in FORECAST_SCHEMA.fields])

    ship_code()
    return models.mapInPandas(run, FORECAST_SCHEMA)


def _plain(v):
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v
