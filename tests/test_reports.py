"""Reports that aggregate on raw codes first give the same rows as decoding every row."""

import pytest
from pyspark.sql import functions as F

from roadlens.functions import codes
from roadlens.functions.codebook import decode
from roadlens.plans import decoded, reports
from roadlens.sources import tables


def rows(df):
    return sorted(tuple((x is None, str(round(x, 9)) if isinstance(x, float) else str(x)) for x in r) for r in df.collect())


def decade(c):
    return (c - F.pmod(c, F.lit(10))).cast("int")


def brute(facts, name):
    y = F.col("Year")
    if name == "accidents_by_weather":
        return facts.groupBy(decode("WEATHER", y, codes.WEATHER).alias("Weather_Conditions")).agg(
            F.count(F.lit(1)).alias("crashes"), F.sum("Deaths").cast("bigint").alias("Fatals"))
    if name == "weather_light_by_era":
        return facts.groupBy(decade(y).alias("decade"), decode("WEATHER", y, codes.WEATHER).alias("w"), decode("LGT_COND", y, codes.LIGHT).alias("l")).agg(
            F.count(F.lit(1)), F.sum("Deaths").cast("bigint"))
    if name == "collision_manner_by_era":
        c = facts.groupBy("Year", decode("MAN_COLL", y, codes.COLLISION).alias("m")).agg(F.count(F.lit(1)).alias("crashes"))
        tot = facts.groupBy("Year").agg(F.count(F.lit(1)).alias("t"))
        return c.join(tot, "Year").select("Year", "m", "crashes", (F.col("crashes") / F.col("t")).alias("share"))
    if name == "crash_hour_weekday_grid":
        h = F.col("HOUR").try_cast("int")
        return facts.groupBy(decode("DAY_WEEK", None, codes.DAY_OF_WEEK).alias("d"), F.when(h.between(0, 23), h).alias("h")).agg(
            F.count(F.lit(1)), F.sum("Deaths").cast("bigint"))
    if name == "severity_histogram":
        d = F.col("Deaths")
        return facts.groupBy(decade(y).alias("decade"), F.when(d > 9, 10).otherwise(d).cast("int").alias("d")).agg(F.count(F.lit(1)))
    if name == "school_bus_crashes":
        return facts.filter(F.col("SCH_BUS") == "1").groupBy("State", "Year").agg(F.count(F.lit(1)), F.sum("Deaths").cast("bigint"))
    if name == "rural_urban_fatality_share":
        s = facts.groupBy("Year", reports.rural_urban_label(facts).alias("r")).agg(F.sum("Deaths").cast("bigint").alias("f"))
        tot = s.groupBy("Year").agg(F.sum("f").alias("t"))
        return s.join(tot, "Year").select("Year", "r", "f", F.when(F.col("t") != 0, F.col("f") / F.col("t")))
    if name == "county_hotspots":
        s = facts.filter(F.col("COUNTY").isNotNull()).groupBy("State", F.col("COUNTY").alias("County")).agg(F.sum("Deaths").cast("bigint").alias("f"))
        from pyspark.sql import Window
        w = Window.partitionBy("State").orderBy(F.desc_nulls_last("f"), "County")
        return s.withColumn("p", F.row_number().over(w)).filter("p <= 5")
    if name == "distinct_states":
        return facts.select("State").distinct()
    if name == "top_states":
        from pyspark.sql import Window
        t = facts.groupBy("State").agg(F.sum("Deaths").cast("bigint").alias("f"))
        w = Window.orderBy(F.desc_nulls_last("f"), "State")
        return t.withColumn("r", F.row_number().over(w)).filter("r <= 10").select("r", "State", "f")
    raise KeyError(name)


NAMES = [
    "accidents_by_weather", "weather_light_by_era", "collision_manner_by_era", "crash_hour_weekday_grid",
    "severity_histogram", "school_bus_crashes", "rural_urban_fatality_share", "county_hotspots",
    "distinct_states", "top_states",
]


@pytest.mark.parametrize("root_name", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_same_as_decoding_every_row(spark, request, root_name, name):
    crash = tables.crash(spark, request.getfixturevalue(root_name))
    facts = decoded.crash_facts(crash)
    assert rows(getattr(reports, name)(crash)) == rows(brute(facts, name))


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_yearly_trend_for_one_make_counts_each_crash_row_once(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    crash, vehicle = tables.crash(spark, root), tables.vehicles(spark, root)
    keys = decoded.decoded_vehicles(vehicle).filter(F.col("MAKE") == "Ford").select("UNIQ_ID").distinct().collect()
    wanted = {r.UNIQ_ID for r in keys}
    expected = {}
    for r in decoded.crash_facts(crash).select("UNIQ_ID", "Year", "Deaths").collect():
        if r.UNIQ_ID in wanted and r.Year is not None:
            n, d = expected.get(r.Year, (0, None))
            expected[r.Year] = (n + 1, d if r.Deaths is None else (d or 0) + r.Deaths)
    got = {r.Year: (r.crashes, r.Fatals) for r in reports.yearly_trend(crash, vehicle, "Ford").collect()}
    assert got == expected


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_pivot_cells_equal_deaths_per_state_and_year(spark, request, root_name):
    crash = tables.crash(spark, request.getfixturevalue(root_name))
    wide = {r["Year"]: r.asDict() for r in reports.state_year_pivot(crash).collect()}
    long = {(r.Year, r.State): r.Fatals for r in reports.fatalities_by_state_year(crash).collect()}
    assert set(wide) == {y for y, _ in long}
    for year, row in wide.items():
        for state, value in row.items():
            if state != "Year":
                assert value == long.get((year, state)), (year, state)
