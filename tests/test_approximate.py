"""Approximate answers stay within the bounds they promise, checked against exact DuckDB answers."""

import math

import duckdb
import pytest

from roadlens.jobs import reports
from roadlens.oracles import oracle_sql

TABLES = ["crash", "crash_vehicle", "crash_person"]


@pytest.fixture(params=["medium", "odd"])
def setup(request):
    root = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_distinct_cases_per_state(spark, setup):
    root, con = setup
    exact = dict(con.sql("SELECT State, count(DISTINCT (ST_CASE, Year)) FROM " + _facts() + " f GROUP BY State").fetchall())
    got = {r.State: r.cases_approx for r in reports.approx_distinct_cases_by_state(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[s] - exact[s]) / exact[s] for s in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _facts():
    return oracle_sql("distinct_states").split("FROM", 1)[1].strip().rsplit(" f", 1)[0]


def _check_quantile(values, q, p):
    n = len(values)
    values = sorted(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    assert ranks, (q, p)
    assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_response_quantiles(spark, setup):
    root, con = setup
    sql = oracle_sql("ems_response_minutes")
    inner = sql.split("FROM (", 1)[1].rsplit(") m", 1)[0]
    minutes = {}
    for state, _, m in con.sql(inner).fetchall():
        minutes.setdefault(state, []).append(m)
    out = reports.approx_response_quantiles(spark, root).collect()
    assert {r.State for r in out} == set(minutes)
    for r in out:
        assert r.n == len(minutes[r.State])
        _check_quantile(minutes[r.State], r.p50, 0.5)
        _check_quantile(minutes[r.State], r.p90, 0.9)
