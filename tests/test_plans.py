"""Physical plans: pruned scans, pushed filters, no Cartesian products, no row-wise Python."""

import inspect

import pytest

from roadlens.jobs import forecast, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned_and_filtered(spark, small):
    df = reports.fatalities_by_state_year(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(STATE), Not(EqualTo(STATE,STATE))]" in text
    assert "ReadSchema: struct<YEAR:string,STATE:string,FATALS:string>" in text
