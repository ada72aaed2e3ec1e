"""Forecast fixtures: known series, closed forms and awkward inputs."""

import math

import numpy as np
import pytest

from roadlens.operators import arima
from roadlens.plans import forecast


def series(spark, rows):
    return spark.createDataFrame(rows, "State string, Year int, Fatals double")


def test_gap_fill_and_drift_on_a_line(spark):
    rows = [("A", 1975 + i, 100.0 + 2 * i) for i in range(46) if i != 10]
    rows += [("A", 1980, 0.0)]  # a repeat of 1980 adds nothing here but must be summed
    filled = forecast.gap_fill(series(spark, rows)).orderBy("Year").collect()
    assert len(filled) == 46
    gap = [r for r in filled if r.Year == 1985][0]
    assert gap.filled and gap.Fatals == pytest.approx(120.0)
    fc = forecast.drift_forecast(forecast.gap_fill(series(spark, rows)).drop("filled")).orderBy("h").collect()
    assert [round(r.value, 6) for r in fc] == [192.0, 194.0, 196.0]
    assert all(r.std_error == pytest.approx(0.0) for r in fc)


def test_drift_matches_a_direct_computation(spark):
    rng = np.random.default_rng(7)
    ys = list(np.cumsum(rng.normal(3, 5, 30)) + 500)
    rows = [("B", 1990 + i, float(y)) for i, y in enumerate(ys)]
    fc = forecast.drift_forecast(series(spark, rows)).orderBy("h").collect()
    d = np.diff(ys)
    c, s = d.mean(), d.std(ddof=1)
    for r in fc:
        assert r.value == pytest.approx(ys[-1] + r.h * c)
        assert r.std_error == pytest.approx(s * math.sqrt(r.h))
        assert r.lower <= r.value <= r.upper
    widths = [r.upper - r.lower for r in fc]
    assert widths == sorted(widths)


def test_short_and_null_year_series(spark):
    rows = [("C", 2000, 5.0), ("C", 2001, 7.0), ("C", None, 100.0)]
    fc = forecast.drift_forecast(forecast.gap_fill(series(spark, rows)).drop("filled")).collect()
    assert len(fc) == 3 and all(r.value == 7.0 and r.std_error is None for r in fc)


def test_constant_series_is_flat(spark):
    rows = [("D", 1975 + i, 40.0) for i in range(46)]
    models = forecast.arima_fit(series(spark, rows))
    out = forecast.arima_forecast(models).collect()
    assert all(r.value == pytest.approx(40.0) for r in out)


def test_auto_arima_on_a_line():
    m = arima.auto_arima([100.0 + 2 * i for i in range(46)], 2020)
    vals = [v for _, _, v, *_ in arima.forecast(m, 3)]
    assert vals == pytest.approx([192.0, 194.0, 196.0], abs=1e-6)


def test_fixed_order_recovers_ar1():
    rng = np.random.default_rng(42)
    y = [0.0]
    for _ in range(499):
        y.append(0.6 * y[-1] + rng.normal())
    m = arima.auto_arima(y, 2000, orders=(1, 0, 0))
    assert abs(m.ar[0] - 0.6) < 0.1


def test_too_short_series():
    m = arima.auto_arima([3.0, 4.0], 2001)
    assert m.status == "too_short"
    out = arima.forecast(m, 3)
    assert [r[2] for r in out] == [4.0, 4.0, 4.0] and out[0][3] is None


def test_arima_intervals_widen(spark, small):
    from roadlens.jobs import forecast as jobs

    out = jobs.arima_forecast(spark, small).collect()
    by_state = {}
    for r in out:
        assert r.value is not None and math.isfinite(r.value)
        by_state.setdefault(r.State, []).append(r)
    for rows in by_state.values():
        rows.sort(key=lambda r: r.h)
        se = [r.std_error for r in rows if r.std_error is not None]
        assert se == sorted(se)


def test_unstable_fit_falls_back_to_last_value():
    m = arima.ArimaModel(p=1, d=0, q=0, intercept=float("inf"), ar=[0.5], variance=1.0, status="ok", n=5, last_period=2000, history=[1.0, 2.0, 3.0])
    out = arima.forecast(m, 3)
    assert [r[2] for r in out] == [3.0, 3.0, 3.0] and out[0][3] is None


def test_fixed_random_walk_with_drift_equals_the_closed_form(spark):
    rng = np.random.default_rng(3)
    ys = list(np.cumsum(rng.normal(2, 4, 25)) + 300)
    m = arima.auto_arima(ys, 2000, orders=(0, 1, 0))
    fitted = [v for _, _, v, *_ in arima.forecast(m, 3)]
    rows = [("S", 1976 + i, float(y)) for i, y in enumerate(ys)]
    closed = [r.value for r in forecast.drift_forecast(series(spark, rows)).orderBy("h").collect()]
    assert fitted == pytest.approx(closed)
