"""Trend, ranking and breakdown reports over the crash data.

Every report is a grouped aggregation over clean crash, person or vehicle rows.
Spark aggregates partially on the map side, so a skewed state or a very large
crash costs one partial row per task before the shuffle.  Windows only ever
run over already aggregated (state, year) or (state, county) rows, never over
raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import clean, codes
from roadlens.functions.codebook import decode
from roadlens.plans import decoded, versions


def _decade(year: Column) -> Column:
    return (year - F.pmod(year, F.lit(10))).cast("int")


def _deaths_sum(col: str = "Deaths") -> Column:
    return F.sum(col).cast("bigint")


RAW_NAMES = {"YEAR": "YEAR_RAW", "STATE": "STATE_CODE"}


def code_totals(crash: DataFrame, code_columns: list[str], where: Column | None = None) -> DataFrame:
    """Clean crash rows counted (``n``) and their deaths summed (``d``) per combination of raw codes.

    Raw codes have few distinct values, so this first aggregation shrinks the
    data to a handful of rows per code combination before any label is
    computed: decoding then runs once per group instead of once per row.
    ``YEAR`` and ``STATE`` come back as ``YEAR_RAW`` and ``STATE_CODE``.
    """
    rows = decoded.drop_header_rows(crash, "STATE")
    if where is not None:
        rows = rows.filter(where)
    keys = [F.col(c).alias(RAW_NAMES.get(c, c)) for c in code_columns]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(clean.cast_count("FATALS")).alias("d"))


def _year(raw: str = "YEAR_RAW") -> Column:
    return clean.year_number(clean.expand_year(raw))


def _state(raw: str = "STATE_CODE") -> Column:
    return decode(raw, None, codes.STATE)


# ---------------------------------------------------------------------------
# Deaths per state and year, and what is derived from it


def fatalities_by_state_year(crash: DataFrame) -> DataFrame:
    """Deaths per (Year, State): the forecast input and the flagship summary."""
    t = code_totals(crash, ["YEAR", "STATE"]).select(_year().alias("Year"), _state().alias("State"), "d")
    t = t.filter(F.col("Year").isNotNull())
    return t.groupBy("Year", "State").agg(F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("Fatals"))


def state_year_preview(crash: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of deaths per year and state, ordered by Year then State."""
    return fatalities_by_state_year(crash).orderBy("Year", "State").limit(n)


def ordered_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort a report ascending by ``keys``."""
    return df.orderBy(*keys)


def state_yoy_change(crash: DataFrame) -> DataFrame:
    """Deaths per state and year next to the same state's deaths in the previous calendar year."""
    fy = fatalities_by_state_year(crash)
    prev = fy.select("State", (F.col("Year") + 1).alias("Year"), F.col("Fatals").alias("prev_fatals"))
    out = fy.join(prev, ["State", "Year"], "left")
    change = F.col("Fatals") - F.col("prev_fatals")
    return out.select(
        "State",
        "Year",
        "Fatals",
        "prev_fatals",
        change.cast("bigint").alias("change"),
        F.when(F.col("prev_fatals") != 0, change / F.col("prev_fatals")).alias("pct_change"),
    )


def rolling_3yr_fatalities(crash: DataFrame) -> DataFrame:
    """Trailing three-calendar-year sum and average of deaths per state."""
    fy = fatalities_by_state_year(crash)
    w = Window.partitionBy("State").orderBy("Year").rangeBetween(-2, 0)
    return fy.select(
        "State",
        "Year",
        F.sum("Fatals").over(w).cast("bigint").alias("sum3"),
        F.count("Fatals").over(w).cast("int").alias("years3"),
    ).withColumn("avg3", F.col("sum3") / F.col("years3"))


def state_share_of_nation(crash: DataFrame) -> DataFrame:
    """Each state's share of the year's national deaths and its rank that year."""
    fy = fatalities_by_state_year(crash)
    total = F.sum("Fatals").over(Window.partitionBy("Year"))
    rank = F.rank().over(Window.partitionBy("Year").orderBy(F.desc("Fatals")))
    return fy.select(
        "State",
        "Year",
        "Fatals",
        F.when(total != 0, F.col("Fatals") / total).alias("share"),
        rank.cast("int").alias("rank"),
    )


def state_year_pivot(crash: DataFrame) -> DataFrame:
    """One row per year, one column of deaths per state label (the label list is fixed)."""
    labels = sorted(set(codes.STATE_NAMES.values()) | {"Unknown"})
    fy = fatalities_by_state_year(crash)
    return fy.groupBy("Year").pivot("State", labels).agg(F.first("Fatals")).orderBy("Year")


def top_states(crash: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most deaths over all years, ranked 1..k."""
    t = code_totals(crash, ["STATE"]).select(_state().alias("State"), "d")
    totals = t.groupBy("State").agg(_deaths_sum("d").alias("Fatals"))
    order = [F.desc_nulls_last("Fatals"), F.asc("State")]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "State", "Fatals")


def distinct_states(crash: DataFrame) -> DataFrame:
    """Distinct decoded state names present in the crash data."""
    return code_totals(crash, ["STATE"]).select(_state().alias("State")).distinct()


def preview(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in a fixed order."""
    return df.orderBy(*keys).limit(n)


# ---------------------------------------------------------------------------
# Breakdowns by decoded condition


def accidents_by_weather(crash: DataFrame) -> DataFrame:
    """Crash rows and deaths per decoded weather condition."""
    t = code_totals(crash, ["WEATHER", "YEAR"]).select(decode("WEATHER", _year(), codes.WEATHER).alias("Weather_Conditions"), "n", "d")
    return t.groupBy("Weather_Conditions").agg(F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals"))


def weather_light_by_era(crash: DataFrame) -> DataFrame:
    """Crashes and deaths by decade, decoded weather and decoded light condition."""
    t = code_totals(crash, ["WEATHER", "LGT_COND", "YEAR"]).select(
        _decade(_year()).alias("decade"),
        decode("WEATHER", _year(), codes.WEATHER).alias("Weather_Conditions"),
        decode("LGT_COND", _year(), codes.LIGHT).alias("Light_Conditions"),
        "n",
        "d",
    )
    return t.groupBy("decade", "Weather_Conditions", "Light_Conditions").agg(
        F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals")
    )


def collision_manner_by_era(crash: DataFrame) -> DataFrame:
    """Crashes per year and decoded manner of collision, with the share of that year's crashes."""
    t = code_totals(crash, ["MAN_COLL", "YEAR"]).select(
        _year().alias("Year"), decode("MAN_COLL", _year(), codes.COLLISION).alias("Manner_of_Collision"), "n"
    )
    counts = t.groupBy("Year", "Manner_of_Collision").agg(F.sum("n").alias("crashes"))
    total = F.sum("crashes").over(Window.partitionBy("Year"))
    return counts.withColumn("share", F.col("crashes") / total)


def crash_hour_weekday_grid(crash: DataFrame) -> DataFrame:
    """Crashes and deaths by stored day of week and hour of day (unknown hours as NULL)."""
    hour = clean.cast_count("HOUR")
    t = code_totals(crash, ["DAY_WEEK", "HOUR"]).select(
        decode("DAY_WEEK", None, codes.DAY_OF_WEEK).alias("Day_Of_Week"),
        F.when(hour.between(0, 23), hour).alias("hour"),
        "n",
        "d",
    )
    return t.groupBy("Day_Of_Week", "hour").agg(F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals"))


def drunk_driver_trend(crash: DataFrame) -> DataFrame:
    """Share of crashes with at least one drinking driver per year, and deaths in them."""
    drunk = clean.cast_count("DRUNK_DR")
    facts = decoded.crash_facts(crash).withColumn("drunk", drunk).filter(F.col("drunk").isNotNull())
    is_drunk = F.col("drunk") >= 1
    out = facts.groupBy("Year").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(is_drunk, 1)).alias("drunk_crashes"),
        F.sum(F.when(is_drunk, F.col("Deaths"))).cast("bigint").alias("Fatals"),
    )
    return out.select("Year", "crashes", "drunk_crashes", (F.col("drunk_crashes") / F.col("crashes")).alias("share"), "Fatals")


def school_bus_crashes(crash: DataFrame) -> DataFrame:
    """Crashes involving a school bus, and their deaths, per state and year."""
    t = code_totals(crash, ["STATE", "YEAR"], where=F.col("SCH_BUS") == "1").select(
        _state().alias("State"), _year().alias("Year"), "n", "d"
    )
    return t.groupBy("State", "Year").agg(F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals"))


def rural_urban_label(crash_clean: DataFrame) -> Column:
    code = clean.merge_gated_columns(
        F.col("Y"), [(F.col("LAND_USE"), None, None), (F.col("ROAD_FNC"), 1987, None), (F.col("RUR_URB"), None, None)]
    )
    return decode(code, F.col("Y"), codes.RURAL_URBAN)


def rural_urban_fatality_share(crash: DataFrame) -> DataFrame:
    """Deaths per year and rural/urban class, with the class's share of the year's deaths."""
    t = code_totals(crash, ["YEAR", "LAND_USE", "ROAD_FNC", "RUR_URB"]).withColumn("Y", _year())
    t = t.select(F.col("Y").alias("Year"), rural_urban_label(t).alias("Rural_Or_Urban"), "d")
    sums = t.groupBy("Year", "Rural_Or_Urban").agg(_deaths_sum("d").alias("Fatals"))
    total = F.sum("Fatals").over(Window.partitionBy("Year"))
    return sums.withColumn("share", F.when(total != 0, F.col("Fatals") / total))


def severity_histogram(crash: DataFrame) -> DataFrame:
    """Crashes by number of deaths (10 means ten or more) per decade."""
    deaths = clean.cast_count("FATALS")
    t = code_totals(crash, ["YEAR", "FATALS"]).select(
        _decade(_year()).alias("decade"),
        F.when(deaths > 9, F.lit(10)).otherwise(deaths).cast("int").alias("deaths"),
        "n",
    )
    return t.groupBy("decade", "deaths").agg(F.sum("n").alias("crashes"))


def county_hotspots(crash: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` counties with the most deaths within each state."""
    t = code_totals(crash, ["STATE", "COUNTY"], where=F.col("COUNTY").isNotNull())
    t = t.select(_state().alias("State"), F.col("COUNTY").alias("County"), "d")
    sums = t.groupBy("State", "County").agg(_deaths_sum("d").alias("Fatals"))
    w = Window.partitionBy("State").orderBy(F.desc_nulls_last("Fatals"), F.asc("County"))
    return sums.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)


def city_fatalities_named(crash: DataFrame, cities: DataFrame) -> DataFrame:
    """Deaths per state and city code with the city's name from the city list ('Unlisted' if absent)."""
    names = cities.groupBy(F.col("STATE").alias("STATE_CODE"), "CITY").agg(F.min(F.trim("CITY_NAME")).alias("city_name"))
    facts = decoded.crash_facts(crash).filter(~F.col("CITY").eqNullSafe(F.lit("0")))
    per_city = facts.groupBy("STATE_CODE", "State", "CITY").agg(F.count(F.lit(1)).alias("crashes"), _deaths_sum().alias("Fatals"))
    # The city list is a fixed reference table; aggregating crashes first keeps the
    # join at one row per (state code, city) on the large side.
    named = per_city.join(names, ["STATE_CODE", "CITY"], "left").withColumn(
        "city_name", F.coalesce(F.col("city_name"), F.lit("Unlisted"))
    )
    return named.groupBy("State", "CITY", "city_name").agg(
        F.sum("crashes").cast("bigint").alias("crashes"), F.sum("Fatals").cast("bigint").alias("Fatals")
    )


# ---------------------------------------------------------------------------
# Response times


def _valid_minutes(hour: str, minute: str) -> Column:
    return clean.clock_minutes(hour, minute)


def ems_minutes(crash: DataFrame) -> DataFrame:
    """Clean crash rows with minutes from notification to EMS arrival (both times valid)."""
    facts = decoded.crash_facts(crash)
    notified = _valid_minutes("NOT_HOUR", "NOT_MIN")
    arrived = _valid_minutes("ARR_HOUR", "ARR_MIN")
    return facts.withColumn("minutes", F.pmod(arrived - notified, F.lit(1440))).filter(F.col("minutes").isNotNull())


def ems_response_minutes(crash: DataFrame) -> DataFrame:
    """Count, mean and exact median of EMS response minutes per state and year.

    Minutes take at most 1440 distinct values, so the exact median keeps a
    bounded value-count map per group.
    """
    m = ems_minutes(crash)
    return m.groupBy("State", "Year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.median("minutes").cast("double").alias("median_minutes"),
    )


def approx_response_quantiles(crash: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of EMS response minutes per state."""
    m = ems_minutes(crash)
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return m.groupBy("State").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "State", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def hospital_transfer_minutes(crash: DataFrame) -> DataFrame:
    """Minutes from EMS arrival to hospital arrival per decade and rural/urban class."""
    facts = decoded.crash_facts(crash)
    arrived = _valid_minutes("ARR_HOUR", "ARR_MIN")
    hospital = _valid_minutes("HOSP_HR", "HOSP_MN")
    m = facts.select(
        _decade(F.col("Year")).alias("decade"),
        rural_urban_label(facts).alias("Rural_Or_Urban"),
        F.pmod(hospital - arrived, F.lit(1440)).alias("minutes"),
    ).filter(F.col("minutes").isNotNull())
    return m.groupBy("decade", "Rural_Or_Urban").agg(
        F.count(F.lit(1)).alias("n"), F.avg("minutes").alias("mean_minutes"), F.max("minutes").cast("int").alias("max_minutes")
    )


# ---------------------------------------------------------------------------
# Data-quality views of crash records


def coordinate_validity_report(crash: DataFrame) -> DataFrame:
    """Crashes per year by coordinate status: missing, sentinel, invalid or valid."""
    lat, lon = F.col("LATITUDE"), F.col("LONGITUD")
    lat_d, lon_d = lat.try_cast("double"), lon.try_cast("double")
    numeric = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
    status = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(
            lat.isin("77.7777", "88.8888", "99.9999", "88888888") | lon.isin("777.7777", "888.8888", "999.9999", "999.99999"),
            "sentinel",
        )
        .when(~lat.rlike(numeric) | ~lon.rlike(numeric) | (F.abs(lat_d) > 90) | (F.abs(lon_d) > 180), "invalid")
        .otherwise("valid")
    )
    facts = decoded.crash_facts(crash).select("Year", status.alias("status"))
    return facts.groupBy("Year", "status").agg(F.count(F.lit(1)).alias("crashes"))


def invalid_date_report(crash: DataFrame) -> DataFrame:
    """Crashes whose month and day do not form a real date, by year and reason."""
    m, d = F.col("MONTH"), F.col("DAY")
    mi, di = m.try_cast("int"), d.try_cast("int")
    real = F.concat_ws("-", F.col("Year").cast("string"), mi.cast("string"), di.cast("string")).try_cast("date")
    reason = (
        F.when(m.isNull() | d.isNull(), "null_part")
        .when((d == "99") | (m == "99"), "unknown")
        .when(F.col("Year").isNotNull() & mi.isNotNull() & di.isNotNull() & real.isNull(), "impossible")
    )
    facts = decoded.crash_facts(crash).select("Year", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return facts.groupBy("Year", "reason").agg(F.count(F.lit(1)).alias("crashes"))


def late_record_report(crash: DataFrame) -> DataFrame:
    """Crash rows filed in a later year's file than their crash year, per file."""
    facts = decoded.crash_facts(crash).withColumn("file_year", clean.file_year("SOURCE_FILE"))
    late = facts.filter(F.col("Year") < F.col("file_year"))
    return late.groupBy("SOURCE_FILE").agg(F.count(F.lit(1)).alias("late_rows"), F.min("Year").cast("int").alias("earliest_year"))


def approx_distinct_cases_by_state(crash: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct crashes (case number, year) per state (HyperLogLog++)."""
    facts = decoded.crash_facts(crash)
    return facts.groupBy("State").agg(F.approx_count_distinct(F.struct("ST_CASE", "Year"), rsd).alias("cases_approx"))


# ---------------------------------------------------------------------------
# Person and vehicle reports


def age_sex_fatality_rate(person: DataFrame) -> DataFrame:
    """Fatality rate of people involved by ten-year age band and sex."""
    p = decoded.decoded_persons(person)
    age = F.col("AGE")
    lo = (age - F.pmod(age, F.lit(10))).cast("int")
    band = (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age >= 100, F.lit("100+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )
    out = p.groupBy(band.alias("age_band"), F.col("SEX").alias("Sex")).agg(
        F.count(F.lit(1)).alias("persons"), F.sum("FATAL").cast("bigint").alias("deaths")
    )
    return out.withColumn("rate", F.col("deaths") / F.col("persons"))


def approx_age_quantiles(person: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of age per sex."""
    p = decoded.decoded_persons(person).filter(F.col("AGE").isNotNull())
    q = F.percentile_approx("AGE", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = p.groupBy(F.col("SEX").alias("Sex")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("Sex", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def model_year_occupant_fatality(person: DataFrame) -> DataFrame:
    """Share of vehicle occupants killed by model-year decade of their vehicle."""
    p = decoded.decoded_persons(person).filter(F.col("VEH_NO") != "0")
    my = F.col("MOD_YEAR").try_cast("int")
    out = p.groupBy(_decade(my).alias("model_decade")).agg(
        F.count(F.lit(1)).alias("occupants"), F.sum("FATAL").cast("bigint").alias("deaths")
    )
    return out.withColumn("rate", F.col("deaths") / F.col("occupants"))


def vehicle_rows(vehicle: DataFrame) -> DataFrame:
    """Decoded vehicle rows with the year of their source file."""
    df = decoded.clean_vehicles(vehicle)
    y = F.col("Y")
    return df.select(
        clean.file_year("SOURCE_FILE").alias("file_year"),
        decode("MAKE", y, codes.MAKE).alias("Make"),
        clean.model_year("MOD_YEAR").alias("MOD_YEAR"),
        clean.driver_height("DR_HGT").alias("DR_HGT"),
        clean.driver_weight("DR_WGT", "DR_HGT").alias("DR_WGT"),
        clean.cast_count("DEATHS").alias("DEATHS"),
        F.col("TRAV_SP"),
    )


def vehicle_age_at_crash(vehicle: DataFrame) -> DataFrame:
    """Vehicle age at crash (file year minus model year) per make label."""
    v = vehicle_rows(vehicle)
    age = F.col("file_year") - F.col("MOD_YEAR").try_cast("int")
    v = v.withColumn("age", age).filter(F.col("age").between(-1, 60))
    return v.groupBy("Make").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("age").alias("mean_age"), F.max("age").cast("int").alias("max_age")
    )


def make_rank_by_decade(vehicle: DataFrame) -> DataFrame:
    """Makes ranked by number of crash-involved vehicles within each decade (ties share a rank)."""
    v = vehicle_rows(vehicle)
    counts = v.groupBy(_decade(F.col("file_year")).alias("decade"), "Make").agg(F.count(F.lit(1)).alias("vehicles"))
    w = Window.partitionBy("decade").orderBy(F.desc("vehicles"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def approx_make_heavy_hitters(vehicle: DataFrame, share: float = 0.01) -> DataFrame:
    """Makes that account for at least ``share`` of all vehicles, with their counts.

    The make label has bounded cardinality, so exact counts (partially
    aggregated per task) are both cheaper and tighter than a sketch.
    """
    v = vehicle_rows(vehicle)
    counts = v.groupBy("Make").agg(F.count(F.lit(1)).alias("count_approx"))
    total = F.sum("count_approx").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("N", total).filter(F.col("Make").isNotNull() & (F.col("count_approx") >= F.lit(share) * F.col("N"))).select(
        "Make", "count_approx"
    )


def driver_size_by_decade(vehicle: DataFrame) -> DataFrame:
    """Average driver height and weight per decade of the source file."""
    v = vehicle_rows(vehicle)
    return v.groupBy(_decade(F.col("file_year")).alias("decade")).agg(
        F.count("DR_HGT").alias("drivers_with_height"),
        F.avg("DR_HGT").alias("mean_height"),
        F.count("DR_WGT").alias("drivers_with_weight"),
        F.avg("DR_WGT").alias("mean_weight"),
    )


def speed_band_fatalities(vehicle: DataFrame) -> DataFrame:
    """Vehicles and deaths in them by travel-speed band and file year, across the 2009 code change."""
    v = vehicle_rows(vehicle)
    s = F.col("TRAV_SP").try_cast("int")
    y = F.col("file_year")
    old = y <= 2008
    band = (
        F.when(s.between(0, 29), "0-29")
        .when(s.between(30, 49), "30-49")
        .when(s.between(50, 69), "50-69")
        .when(s.between(70, 96), "70+")
        .when((s == 97) & old, "70+")
        .when(s.between(97, 151) & ~old, "70+")
        .when(s == 997, "70+")
        .otherwise("unknown")
    )
    return v.groupBy(y.alias("year"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("DEATHS").cast("bigint").alias("deaths")
    )


# ---------------------------------------------------------------------------
# Reports over the joined marts


def qualifying_crash_keys(vehicle: DataFrame, make: str) -> DataFrame:
    """Distinct case keys of crashes with at least one vehicle of the given make label."""
    v = decoded.decoded_vehicles(vehicle)
    return v.filter(F.col("MAKE") == F.lit(make)).select("UNIQ_ID").distinct()


def _crash_rows_by_key(crash: DataFrame, *extra: str) -> DataFrame:
    """Clean crash rows counted and their deaths summed per case key (and extra columns).

    Joining these per-key rows instead of raw rows keeps a crash with many
    copies to one row in the join.
    """
    facts = decoded.crash_facts(crash)
    return facts.groupBy("UNIQ_ID", *extra).agg(F.count(F.lit(1)).alias("n"), F.sum("Deaths").alias("d"))


def make_fatalities_by_state(crash: DataFrame, vehicle: DataFrame, make: str = "Ford") -> DataFrame:
    """Crashes and deaths per state among crashes involving a vehicle of ``make`` (each crash once)."""
    per_key = _crash_rows_by_key(crash, "STATE_CODE")
    hit = per_key.join(qualifying_crash_keys(vehicle, make), "UNIQ_ID", "left_semi")
    hit = hit.select(_state().alias("State"), "n", "d")
    return hit.groupBy("State").agg(F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals"))


def yearly_trend(crash: DataFrame, vehicle: DataFrame | None = None, make: str | None = None) -> DataFrame:
    """Crashes and deaths per year, optionally only crashes involving a vehicle of ``make``."""
    if make is None:
        t = code_totals(crash, ["YEAR"]).select(_year().alias("Year"), "n", "d").filter(F.col("Year").isNotNull())
        return t.groupBy("Year").agg(F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals"))
    per_key = _crash_rows_by_key(crash, "Year").filter(F.col("Year").isNotNull())
    hit = per_key.join(qualifying_crash_keys(vehicle, make), "UNIQ_ID", "left_semi")
    return hit.groupBy("Year").agg(F.sum("n").alias("crashes"), _deaths_sum("d").alias("Fatals"))


def license_state_flow(crash: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Vehicles and deaths per (licence state, crash state) pair.

    Counts the accident-vehicle mart's rows without building them: both sides
    are counted per case key first, and only the counts are joined.
    """
    crashes = decoded.accident_mart(crash).groupBy("Case_Number", "State").agg(F.count(F.lit(1)).alias("crashes"))
    vehicles = decoded.decoded_vehicles(vehicle).filter(F.col("VEH_NO").isNotNull())
    vehicles = vehicles.groupBy(F.col("UNIQ_ID").alias("Case_Number"), F.col("L_STAT").alias("License_State")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("DEATHS").alias("died")
    )
    return crashes.join(vehicles, "Case_Number").groupBy("License_State", "State").agg(
        F.sum(F.col("crashes") * F.col("n")).alias("vehicles"), F.sum(F.col("crashes") * F.col("died")).cast("bigint").alias("deaths")
    )


def out_of_state_drivers(crash: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Share of vehicles in each state's crashes whose driver holds another state's licence."""
    flow = license_state_flow(crash, vehicle).filter(F.col("License_State") != "Unknown")
    out = flow.groupBy("State").agg(
        F.sum("vehicles").alias("vehicles"),
        F.sum(F.when(F.col("License_State") != F.col("State"), F.col("vehicles")).otherwise(0)).alias("out_of_state"),
    )
    return out.withColumn("share", F.col("out_of_state") / F.col("vehicles"))


def big_crash_join_balance(crash: DataFrame, person: DataFrame, k: int = 10) -> DataFrame:
    """People per crash for the ``k`` crashes with most rows in the accident-person mart.

    The mart's rows per (case key, year) are the crash's rows times its person
    rows, so both sides are counted per key first and only the counts are joined:
    the largest crash never has to pass through one task.
    """
    acc = decoded.accident_mart(crash).groupBy("Case_Number", "Year").agg(F.count(F.lit(1)).alias("n_acc"))
    p = decoded.decoded_persons(person).groupBy(F.col("UNIQ_ID").alias("Case_Number")).agg(
        F.count("PER_NO").alias("n_person"), F.count(F.when(F.col("FATAL") == 1, 1)).alias("n_fatal")
    )
    joined = acc.join(p, "Case_Number", "left")
    rows = joined.select(
        "Case_Number",
        "Year",
        (F.col("n_acc") * F.coalesce(F.col("n_person"), F.lit(0))).cast("bigint").alias("person_rows"),
        (F.col("n_acc") * F.coalesce(F.col("n_fatal"), F.lit(0))).cast("bigint").alias("fatal_rows"),
    )
    order = [F.desc("person_rows"), F.asc_nulls_first("Case_Number"), F.asc_nulls_first("Year")]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "Case_Number", "Year", "person_rows", "fatal_rows")


def make_share_by_state_year(crash: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Share of crash-involved vehicles per make label within each crash state and year.

    Vehicles are counted per (case key, file year, make) first; each case key
    then takes the state of its current crash row ('Unknown' when the crash is
    missing), so the join carries one row per key and make.
    """
    v = decoded.clean_vehicles(vehicle)
    per_key = v.groupBy(
        "UNIQ_ID", clean.file_year("SOURCE_FILE").alias("Year"), decode("MAKE", F.col("Y"), codes.MAKE).alias("Make")
    ).agg(F.count(F.lit(1)).alias("n"))
    states = versions.latest_rows(
        decoded.clean_crashes(crash).select("UNIQ_ID", "LOADED_AT", "SOURCE_FILE", "STATE"), ["UNIQ_ID"], ["LOADED_AT", "SOURCE_FILE"]
    ).select("UNIQ_ID", _state("STATE").alias("State"))
    joined = per_key.join(states, "UNIQ_ID", "left").withColumn("State", F.coalesce("State", F.lit("Unknown")))
    counts = joined.groupBy("State", "Year", "Make").agg(F.sum("n").cast("bigint").alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy("State", "Year"))
    return counts.withColumn("share", F.col("vehicles") / total)


def state_rank_change(crash: DataFrame) -> DataFrame:
    """Each state's deaths rank per year next to its rank the year before (positive change = moved up)."""
    ranks = state_share_of_nation(crash).select("State", "Year", "rank")
    prev = ranks.select("State", (F.col("Year") + 1).alias("Year"), F.col("rank").alias("prev_rank"))
    out = ranks.join(prev, ["State", "Year"], "left")
    return out.select("State", "Year", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"))


def location_hotspots(crash: DataFrame) -> DataFrame:
    """Crashes and deaths per 0.1-degree coordinate cell and year, valid coordinates only.

    Coordinates are rounded half up as decimals (no floating-point ties); each
    cell also gets its rank within the year by crashes (ties share a rank).
    """
    facts = decoded.crash_facts(crash)
    lat = F.col("LATITUDE").try_cast("decimal(12,7)")
    lon = F.col("LONGITUD").try_cast("decimal(12,7)")
    sentinel = F.col("LATITUDE").isin("77.7777", "88.8888", "99.9999", "88888888") | F.col("LONGITUD").isin(
        "777.7777", "888.8888", "999.9999", "999.99999"
    )
    valid = lat.isNotNull() & lon.isNotNull() & ~sentinel & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    cells = facts.filter(valid).select(
        "Year", F.round(lat, 1).alias("lat_cell"), F.round(lon, 1).alias("lon_cell"), "Deaths"
    )
    counts = cells.groupBy("Year", "lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("crashes"), _deaths_sum().alias("Fatals"))
    w = Window.partitionBy("Year").orderBy(F.desc("crashes"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def night_crash_share(crash: DataFrame) -> DataFrame:
    """Share of crashes in dark light conditions (any 'Dark' label of the era) per state and decade."""
    t = code_totals(crash, ["STATE", "YEAR", "LGT_COND"]).select(
        _state().alias("State"),
        _decade(_year()).alias("decade"),
        decode("LGT_COND", _year(), codes.LIGHT).startswith("Dark").alias("dark"),
        "n",
    )
    out = t.groupBy("State", "decade").agg(
        F.sum("n").alias("crashes"), F.sum(F.when(F.col("dark"), F.col("n")).otherwise(F.lit(0))).alias("dark_crashes")
    )
    return out.withColumn("share", F.col("dark_crashes") / F.col("crashes"))


def ems_response_by_rural_urban(crash: DataFrame) -> DataFrame:
    """Count, mean and exact median of EMS response minutes per year and rural/urban class."""
    m = ems_minutes(crash)
    m = m.withColumn("Rural_Or_Urban", rural_urban_label(m))
    return m.groupBy("Year", "Rural_Or_Urban").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.median("minutes").cast("double").alias("median_minutes"),
    )


def dashboard_extract(crash: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Crashes and deaths for every choice of state, year and vehicle make, totals included.

    ``All`` stands for every state or make, a NULL year for all years.  A crash
    counts once per choice, however many vehicles of that make it has, so the
    makes of a year can add up to more than its total.  Both kinds of rows are
    summed to one row per state, year and make before the totals are formed.
    """
    per_key = _crash_rows_by_key(crash, "STATE_CODE", "Year").filter(F.col("Year").isNotNull())
    makes = decoded.decoded_vehicles(vehicle).select("UNIQ_ID", F.col("MAKE").alias("Make")).filter(F.col("Make").isNotNull()).distinct()

    def summed(df: DataFrame, *keys: Column) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.coalesce(F.sum("d"), F.lit(0)).alias("d"))

    place = [_state().alias("State"), F.col("Year")]
    every = summed(per_key, *place).withColumn("Make", F.lit("All"))
    by_make = summed(per_key.join(makes, "UNIQ_ID"), *place, F.col("Make"))
    cells = every.unionByName(by_make)
    # Every row counts for its own state and year, for either total and for both.
    choices = F.array(*[F.struct(s.alias("State"), y.alias("Year")) for s in (F.col("State"), F.lit("All")) for y in (F.col("Year"), F.lit(None).cast("int"))])
    out = cells.select("Make", "n", "d", F.explode(choices).alias("c")).groupBy("c.State", "c.Year", "Make")
    return out.agg(F.sum("n").alias("crashes"), F.sum("d").cast("bigint").alias("Fatals")).select("State", "Year", "Make", "crashes", "Fatals")
