"""Automatic ARIMA for one short yearly series (a per-group helper).

Runs inside ``applyInPandas`` on one state's series at a time; Spark shuffles
the series by state and fits them in parallel.  Methods, all published:

1. choose the differencing order ``d`` (0 to 2) by repeated KPSS level tests
   (Kwiatkowski, Phillips, Schmidt and Shin, 1992) at the 5% level;
2. try every ARMA(p, q) with ``p + q <= max_order`` on the differenced series,
   with a constant when ``d <= 1``;
3. estimate by two-stage least squares (Hannan and Rissanen, 1982): a long
   autoregression gives residual estimates, then one regression on lagged
   values and lagged residuals;
4. reject non-stationary or non-invertible fits and keep the lowest AIC over a
   sample common to all candidates, smaller models winning ties;
5. forecast recursively with intervals from the psi weights (Box and Jenkins).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

KPSS_CRITICAL_5PCT = 0.463


@dataclass
class ArimaModel:
    p: int = 0
    d: int = 0
    q: int = 0
    has_drift: bool = False
    intercept: float = 0.0
    ar: list[float] = field(default_factory=list)
    ma: list[float] = field(default_factory=list)
    variance: float = 0.0
    log_likelihood: float | None = None
    aic: float | None = None
    status: str = "ok"
    n: int = 0
    last_period: int | None = None
    history: list[float] = field(default_factory=list)
    residuals: list[float] = field(default_factory=list)


def kpss_statistic(y: np.ndarray) -> float:
    """KPSS statistic for level stationarity with a Bartlett long-run variance."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(math.floor(3 * math.sqrt(n) / 13))
    lrv = float(e @ e) / n
    for lag in range(1, lags + 1):
        w = 1 - lag / (lags + 1)
        lrv += 2 * w * float(e[lag:] @ e[:-lag]) / n
    if lrv <= 1e-12:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d = 0
    w = y
    while d < max_d and len(w) > 4 and kpss_statistic(w) > KPSS_CRITICAL_5PCT:
        w = np.diff(w)
        d += 1
    return d


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns x[t-1], ..., x[t-lags] for t = start..len(x)-1."""
    n = len(x)
    return np.column_stack([x[start - k : n - k] for k in range(1, lags + 1)]) if lags else np.empty((n - start, 0))


def _roots_ok(coefs: list[float]) -> bool:
    """True when 1 - c1 z - ... - ck z^k has all roots outside the unit circle."""
    if not coefs:
        return True
    k = len(coefs)
    companion = np.zeros((k, k))
    companion[0, :] = coefs
    if k > 1:
        companion[1:, :-1] = np.eye(k - 1)
    return bool(np.all(np.abs(np.linalg.eigvals(companion)) < 0.999))


def _residuals(w: np.ndarray, c: float, ar: list[float], ma: list[float]) -> np.ndarray:
    e = np.zeros(len(w))
    p, q = len(ar), len(ma)
    for t in range(len(w)):
        pred = c
        for i in range(1, p + 1):
            if t - i >= 0:
                pred += ar[i - 1] * w[t - i]
        for j in range(1, q + 1):
            if t - j >= 0:
                pred += ma[j - 1] * e[t - j]
        e[t] = w[t] - pred
    return e


def fit_arma(w: np.ndarray, p: int, q: int, const: bool, start: int, long_ar: int) -> tuple | None:
    """Hannan-Rissanen estimate of ARMA(p, q); returns (c, ar, ma, residuals) or None."""
    n = len(w)
    if q > 0:
        m = long_ar
        if n - m < m + 2:
            return None
        X = _lagmat(w, m, m)
        X = np.column_stack([np.ones(len(X)), X])
        beta, *_ = np.linalg.lstsq(X, w[m:], rcond=None)
        ehat = np.zeros(n)
        ehat[m:] = w[m:] - X @ beta
    else:
        ehat = np.zeros(n)
    cols = []
    if const:
        cols.append(np.ones(n - start))
    if p:
        cols.append(_lagmat(w, p, start))
    if q:
        cols.append(_lagmat(ehat, q, start))
    y = w[start:]
    if not cols:
        return 0.0, [], [], w.copy()
    X = np.column_stack(cols)
    if X.shape[0] <= X.shape[1]:
        return None
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    k = 0
    c = 0.0
    if const:
        c = float(beta[0])
        k = 1
    ar = [float(b) for b in beta[k : k + p]]
    ma = [float(b) for b in beta[k + p : k + p + q]]
    if not _roots_ok(ar) or not _roots_ok([-m_ for m_ in ma]):
        return None
    return c, ar, ma, _residuals(w, c, ar, ma)


def _gaussian_fit(e: np.ndarray, k: int) -> tuple[float, float, float]:
    n = len(e)
    var = max(float(e @ e) / n, 1e-12)
    ll = -0.5 * n * (math.log(2 * math.pi * var) + 1)
    return var, ll, -2 * ll + 2 * (k + 1)


def auto_arima(y: list[float], last_period: int | None, max_order: int = 5, orders: tuple | None = None) -> ArimaModel:
    """Fit the ARIMA of lowest AIC to ``y`` (``orders`` = (p, d, q) fixes the order)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3:
        return ArimaModel(status="too_short", n=n, last_period=last_period, history=[float(v) for v in y[-1:]])
    d = orders[1] if orders else choose_d(y)
    w = np.diff(y, n=d) if d else y.copy()
    nw = len(w)
    long_ar = max(2, min(int(round(math.log(max(nw, 2)) ** 2)), nw // 3))
    start = min(nw - 3, max(max_order, long_ar + max_order)) if not orders else max(orders[0], orders[2] + long_ar)
    start = max(start, 1)
    candidates = [(orders[0], orders[2])] if orders else [(p, q) for s in range(max_order + 1) for p in range(s + 1) for q in [s - p]]
    best = None
    for p, q in candidates:
        if p + q > 0 and nw - start < p + q + 3:
            continue
        for const in [d <= 1]:
            fit = fit_arma(w, p, q, const, start, long_ar)
            if fit is None:
                continue
            c, ar, ma, e = fit
            var, ll, aic = _gaussian_fit(e[start:], p + q + int(const))
            key = (round(aic, 9), p + q + int(const))
            if best is None or key < best[0]:
                best = (key, p, q, const, c, ar, ma, e, var, ll, aic)
    if best is None:
        return ArimaModel(status="failed", d=d, n=n, last_period=last_period, history=[float(v) for v in y])
    _, p, q, const, c, ar, ma, e, var, ll, aic = best
    # Orders are compared on a common sample; the chosen order is then
    # re-estimated on every point it can use.
    own_start = max(p, long_ar + q if q else 0)
    if own_start < start:
        refit = fit_arma(w, p, q, const, own_start, long_ar)
        if refit is not None:
            c, ar, ma, e = refit
            var, ll, aic = _gaussian_fit(e[own_start:], p + q + int(const))
    tail = max(p + d, 1) + d
    return ArimaModel(
        p=p, d=d, q=q, has_drift=bool(const and d == 1), intercept=c, ar=ar, ma=ma, variance=var,
        log_likelihood=ll, aic=aic, status="ok", n=n, last_period=last_period,
        history=[float(v) for v in y[-(tail + p + 1):]], residuals=[float(v) for v in e[-q:]] if q else [],
    )


def psi_weights(ar: list[float], ma: list[float], d: int, h: int) -> np.ndarray:
    """MA(infinity) weights of the integrated model, psi_0 .. psi_{h-1}."""
    phi = np.array([1.0] + [-a for a in ar])
    for _ in range(d):
        phi = np.convolve(phi, [1.0, -1.0])
    phi_star = -phi[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        acc = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i in range(1, min(j, len(phi_star)) + 1):
            acc += phi_star[i - 1] * psi[j - i]
        psi[j] = acc
    return psi


def forecast(model: ArimaModel, horizon: int = 3, level: float = 0.9) -> list[tuple]:
    """(h, period, value, std_error, lower, upper) for h = 1..horizon."""
    last = model.last_period
    if model.status != "ok":
        value = model.history[-1] if model.history else None
        return [(h, None if last is None else last + h, value, None, None, None) for h in range(1, horizon + 1)]
    y = list(model.history)
    ws = list(np.diff(np.asarray(y), n=model.d)) if model.d else list(y)
    e = list(model.residuals)
    p, q = model.p, model.q
    w_fore = []
    for h in range(1, horizon + 1):
        pred = model.intercept
        for i in range(1, p + 1):
            pred += model.ar[i - 1] * ws[-i]
        for j in range(1, q + 1):
            idx = len(e) - j
            pred += model.ma[j - 1] * (e[idx] if idx >= 0 else 0.0)
        ws.append(pred)
        e.append(0.0)
        w_fore.append(pred)
    levels = list(y)
    values = []
    if model.d == 0:
        values = w_fore
    else:
        # Integrate the differenced forecasts back to levels.
        diffs = [np.asarray(levels, dtype=float)]
        for _ in range(model.d - 1):
            diffs.append(np.diff(diffs[-1]))
        lasts = [float(a[-1]) for a in diffs]
        for wf in w_fore:
            new = wf
            for k in range(model.d - 1, -1, -1):
                new = lasts[k] + new
                lasts[k] = new
            values.append(new)
    if not all(math.isfinite(v) for v in values):
        # A numerically unstable fit: fall back to the last observed value.
        return [(h, None if last is None else last + h, float(y[-1]), None, None, None) for h in range(1, horizon + 1)]
    z = NormalDist().inv_cdf(0.5 + level / 2)
    psi = psi_weights(model.ar, model.ma, model.d, horizon)
    sigma = math.sqrt(model.variance)
    out = []
    for h in range(1, horizon + 1):
        se = sigma * math.sqrt(float(np.sum(psi[:h] ** 2)))
        v = float(values[h - 1])
        out.append((h, None if last is None else last + h, v, se, v - z * se, v + z * se))
    return out
