"""Mart schemas, row counts and left-join laws on the small and odd table sets."""

import pytest
from pyspark.sql import functions as F
from roadlens.plans import decoded
from roadlens.sources import tables

ACCIDENT_TYPES = {
    "Case_Number": "string", "Year": "int", "Date": "date", "Num_Per_Inv": "int", "Fatals": "int",
    "On_Nat_Highway_Sys": "boolean", "Sch_Bus_Involved": "boolean", "Latitude": "decimal(7,5)", "Longitude": "decimal(7,4)",
}


def test_repaired_mart_differs_only_where_repaired(spark, odd):
    crash = tables.crash(spark, odd)
    base = decoded.accident_mart(crash)
    fixed = decoded.accident_mart(crash, repair=True)
    assert fixed.count() >= base.count()
    states = {r.State for r in fixed.select("State").distinct().collect()}
    assert "New Hamsphire" not in states
    hosp = fixed.filter(F.col("Hospital_Arrival_Time").isNotNull()).select("Hospital_Arrival_Time").first()
    assert hosp is None or hosp[0][-3] == " "


def test_decoded_views_plan_has_no_python(spark, small):
    df = decoded.accident_mart(tables.crash(spark, small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_repair_on_person_and_vehicle_views(spark):
    cols = "ST_CASE string, YEAR string, VEH_NO string, PER_NO string, AGE string, SEX string, RACE string, INJ_SEV string, MAKE string, MOD_YEAR string, SOURCE_FILE string"
    # Made-up person rows covering each repaired defect.
    rows = [
        ("10001", "77", "1", "1", "99", "1", "3", "4", "58", "5", "raw/person/1977_person.parquet"),
        ("10002", "2008", "1", "1", "99", "2", "1", "0", "12", "9999", "raw/person/2008_person.parquet"),
        ("10003", "2010", "1", "1", None, "1", "1", "0", "12", "2001", "raw/person/2010_person.parquet"),
    ]
    p = spark.createDataFrame(rows, cols)
    base = {r.UNIQ_ID: r for r in decoded.decoded_persons(p).collect()}
    fixed = {r.UNIQ_ID: r for r in decoded.decoded_persons(p, repair=True).collect()}
    assert set(base) == {"10001", "1000208"}  # NULL age dropped; two-digit year adds nothing to the key
    assert set(fixed) == {"1000177", "1000208", "1000310"}
    assert base["10001"].AGE == 99 and fixed["1000177"].AGE is None and fixed["1000208"].AGE is None
    assert base["10001"].MOD_YEAR == "195" and fixed["1000177"].MOD_YEAR == "1905"
    assert base["1000208"].MOD_YEAR == "9999" and fixed["1000208"].MOD_YEAR is None
    assert base["10001"].RACE == "American Indian (Includes Alaska Native" and fixed["1000177"].RACE.endswith("Native)")
    assert fixed["1000177"].MAKE == "Infiniti"
