"""Each building block applied to the whole lake tables.

These jobs run one operator over every row of the table it belongs to and
return its input columns next to its output, so each operator can be checked
and timed on its own at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import clean, codes
from roadlens.functions.codebook import decode, lookup_with_default
from roadlens.operators import conform
from roadlens.plans import decoded, forecast, reports
from roadlens.sources import files, tables

# --- scans, projections and filters ---------------------------------------


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stacked crash table as stored."""
    return files.parquet_scan(spark, tables.table_path(root, tables.CRASH))


def keep_columns(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows with only the listed accident columns (case-sensitive match)."""
    return conform.keep_columns(tables.crash(spark, root), decoded.ACCIDENT_COLUMNS)


def fill_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Person rows given every listed vehicle column too, absent ones as NULL text."""
    return conform.fill_missing_columns(tables.persons(spark, root), decoded.PERSON_COLUMNS + decoded.VEHICLE_COLUMNS)


def default_year(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle rows with a year column: the file's year where the table has none; NULL years stay NULL."""
    v = conform.default_year(tables.vehicles(spark, root), clean.file_year("SOURCE_FILE"))
    return v.select("ST_CASE", "VEH_NO", "SOURCE_FILE", "YEAR")


def conform_strings(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows conformed to the 42 accident columns as text, in the listed order."""
    return conform.conform(tables.crash(spark, root), decoded.ACCIDENT_COLUMNS)


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows without repeated header rows (and without NULL states, as published)."""
    return decoded.drop_header_rows(tables.crash(spark, root), "STATE")


def drop_null_period(spark: SparkSession, root: str) -> DataFrame:
    """Clean crash rows that have a year."""
    return conform.drop_null_period(decoded.crash_facts(tables.crash(spark, root)).select("ST_CASE", "Year", "State", "Deaths"), "Year")


def rebalance(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows spread evenly over partitions, values unchanged."""
    return files.rebalance(tables.crash(spark, root))


def view_sql(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per state through SQL over the decoded crash view registered as a temporary view."""
    view = decoded.crash_facts(tables.crash(spark, root)).select("State", "Year", "Deaths")
    return files.view_sql(spark, {"all_accidents": view}, "SELECT State, CAST(sum(Deaths) AS BIGINT) AS Fatals FROM all_accidents GROUP BY State")


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Case keys of crashes, vehicles and persons stacked by column name."""
    frames = [
        tables.crash(spark, root).select("ST_CASE", "YEAR", F.lit("crash").alias("entity")),
        tables.vehicles(spark, root).select(F.lit("vehicle").alias("entity"), "YEAR", "ST_CASE"),
        tables.persons(spark, root).select("YEAR", "ST_CASE", F.lit("person").alias("entity")),
    ]
    return conform.union_by_name(frames)


def union_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Case keys of crashes, vehicles and persons stacked by position under one set of names."""
    frames = [t.select("ST_CASE", "YEAR", "SOURCE_FILE") for t in (tables.crash(spark, root), tables.vehicles(spark, root), tables.persons(spark, root))]
    return conform.union_by_position(frames, ["case", "year", "file"])


# --- scalar functions ---------------------------------------------------------


def _crash(spark: SparkSession, root: str) -> DataFrame:
    return decoded.clean_crashes(tables.crash(spark, root))


def expand_year(spark: SparkSession, root: str) -> DataFrame:
    """Crash years with two-digit years expanded."""
    return _crash(spark, root).select("ST_CASE", "YEAR", clean.expand_year("YEAR").alias("expanded"))


def date_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Crash dates from expanded year, month and day."""
    return _crash(spark, root).select("ST_CASE", "YEAR_TEXT", "MONTH", "DAY", clean.date_from_parts("YEAR_TEXT", "MONTH", "DAY").alias("date"))


def year_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Crash years as 1 January and back as integers."""
    c = _crash(spark, root)
    return c.select("ST_CASE", "YEAR_TEXT", clean.year_anchor("YEAR_TEXT").alias("anchor"), clean.year_number("YEAR_TEXT").alias("year"))


def case_key(spark: SparkSession, root: str) -> DataFrame:
    """Crash case keys."""
    return _crash(spark, root).select("ST_CASE", "YEAR_TEXT", clean.case_key("ST_CASE", "YEAR_TEXT").alias("case_key"))


def clock_times(spark: SparkSession, root: str) -> DataFrame:
    """Crash, notification, EMS and hospital arrival clock times."""
    c = _crash(spark, root)
    return c.select(
        "ST_CASE",
        clean.clock_time("HOUR", "MINUTE").alias("crash_time"),
        clean.clock_time("NOT_HOUR", "NOT_MIN").alias("notified"),
        clean.clock_time("ARR_HOUR", "ARR_MIN").alias("ems_arrival"),
        clean.clock_time("HOSP_HR", "HOSP_MN", "hh:mm:a").alias("hospital_arrival"),
    )


def merge_era_columns(spark: SparkSession, root: str) -> DataFrame:
    """Route and junction codes merged across their eras."""
    c = _crash(spark, root)
    return c.select("ST_CASE", clean.merge_era_columns("ROUTE", "CL_TWAY").alias("route"), clean.merge_era_columns("REL_JUNC", "RELJCT2").alias("junction"))


def merge_gated_columns(spark: SparkSession, root: str) -> DataFrame:
    """Land use, functional class (from 1987) and rural/urban codes merged."""
    c = _crash(spark, root)
    merged = clean.merge_gated_columns(F.col("Y"), [(F.col("LAND_USE"), None, None), (F.col("ROAD_FNC"), 1987, None), (F.col("RUR_URB"), None, None)])
    return c.select("ST_CASE", "Y", merged.alias("rural_urban_code"))


def model_year(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle model years cleaned."""
    return tables.vehicles(spark, root).select("ST_CASE", "MOD_YEAR", clean.model_year("MOD_YEAR").alias("model_year"))


def fatal_flag(spark: SparkSession, root: str) -> DataFrame:
    """Person fatality flags."""
    return decoded.clean_persons(tables.persons(spark, root)).select("ST_CASE", "INJ_SEV", clean.fatal_flag("INJ_SEV").alias("fatal"))


def clean_age(spark: SparkSession, root: str) -> DataFrame:
    """Person ages cleaned."""
    p = decoded.clean_persons(tables.persons(spark, root))
    return p.select("ST_CASE", "AGE", clean.clean_age("AGE", F.col("Y")).alias("clean_age"))


def travel_speed(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle travel speeds with era sentinels labelled."""
    v = decoded.clean_vehicles(tables.vehicles(spark, root))
    return v.select("ST_CASE", "Y", "TRAV_SP", clean.travel_speed("TRAV_SP", F.col("Y"), codes.TRAVEL_SPEED).alias("speed"))


def driver_height(spark: SparkSession, root: str) -> DataFrame:
    """Driver heights with sentinels removed."""
    return tables.vehicles(spark, root).select("ST_CASE", "DR_HGT", clean.driver_height("DR_HGT").alias("height"))


def driver_weight(spark: SparkSession, root: str) -> DataFrame:
    """Driver weights with the published sentinel rule."""
    return tables.vehicles(spark, root).select("ST_CASE", "DR_WGT", "DR_HGT", clean.driver_weight("DR_WGT", "DR_HGT").alias("weight"))


def cast_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crash count columns as integers."""
    c = _crash(spark, root)
    cols = ["PERSONS", "FATALS", "DRUNK_DR", "VE_FORMS", "VE_TOTAL", "PERMVIT", "PERNOTMVIT", "PEDS", "PVH_INVL"]
    return c.select("ST_CASE", *[clean.lenient_count(x).alias(x) for x in cols])


def cast_flags(spark: SparkSession, root: str) -> DataFrame:
    """National highway system and school bus flags as booleans."""
    return _crash(spark, root).select("ST_CASE", clean.cast_flag("NHS").alias("NHS"), clean.cast_flag("SCH_BUS").alias("SCH_BUS"))


def cast_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Crash coordinates at fixed precision."""
    c = _crash(spark, root)
    return c.select("ST_CASE", clean.cast_coordinate("LATITUDE", 7, 5).alias("latitude"), clean.cast_coordinate("LONGITUD", 7, 4).alias("longitude"))


def period_and_round(spark: SparkSession, root: str) -> DataFrame:
    """Drift forecasts with their year taken from a period timestamp and values rounded."""
    fc = forecast.drift_forecast(forecast.gap_fill(reports.fatalities_by_state_year(tables.crash(spark, root))).drop("filled"))
    period = F.make_timestamp_ntz(F.col("Year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return fc.select("State", clean.period_year(period).alias("Year"), clean.round_half_away("value").alias("rounded"))


# --- decoding -------------------------------------------------------------------


def _decode_crash(spark: SparkSession, root: str, column, book, by_year: bool = True) -> DataFrame:
    c = _crash(spark, root)
    code = column if not isinstance(column, str) else F.col(column)
    return c.select("ST_CASE", "Y", code.alias("code"), decode(code, F.col("Y") if by_year else None, book).alias("label"))


def decode_state(spark: SparkSession, root: str) -> DataFrame:
    """Crash state codes labelled."""
    return _decode_crash(spark, root, "STATE", codes.STATE, False)


def decode_license_state(spark: SparkSession, root: str) -> DataFrame:
    """Driver licence state codes labelled."""
    v = tables.vehicles(spark, root)
    return v.select("ST_CASE", F.col("L_STAT").alias("code"), decode("L_STAT", None, codes.STATE).alias("label"))


def decode_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Stored weekday codes labelled."""
    return _decode_crash(spark, root, "DAY_WEEK", codes.DAY_OF_WEEK, False)


def decode_light(spark: SparkSession, root: str) -> DataFrame:
    """Light conditions labelled by era."""
    return _decode_crash(spark, root, "LGT_COND", codes.LIGHT)


def decode_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather conditions labelled by era."""
    return _decode_crash(spark, root, "WEATHER", codes.WEATHER)


def decode_rural_urban(spark: SparkSession, root: str) -> DataFrame:
    """Rural or urban class of the merged land-use codes, by era."""
    merged = clean.merge_gated_columns(F.col("Y"), [(F.col("LAND_USE"), None, None), (F.col("ROAD_FNC"), 1987, None), (F.col("RUR_URB"), None, None)])
    return _decode_crash(spark, root, merged, codes.RURAL_URBAN)


def decode_intersection(spark: SparkSession, root: str) -> DataFrame:
    """Intersection types labelled."""
    return _decode_crash(spark, root, "TYP_INT", codes.INTERSECTION, False)


def decode_collision(spark: SparkSession, root: str) -> DataFrame:
    """Manner of collision labelled across the 2002 recode."""
    return _decode_crash(spark, root, "MAN_COLL", codes.COLLISION)


def decode_route(spark: SparkSession, root: str) -> DataFrame:
    """Route classes of the merged route codes, by era (unmatched gives NULL)."""
    return _decode_crash(spark, root, clean.merge_era_columns("ROUTE", "CL_TWAY"), codes.ROUTE)


def decode_junction(spark: SparkSession, root: str) -> DataFrame:
    """Relation to junction of the merged junction codes, by era."""
    return _decode_crash(spark, root, clean.merge_era_columns("REL_JUNC", "RELJCT2"), codes.JUNCTION)


def decode_trafficway(spark: SparkSession, root: str) -> DataFrame:
    """Relation to trafficway labelled."""
    return _decode_crash(spark, root, "REL_ROAD", codes.TRAFFICWAY, False)


def decode_sex(spark: SparkSession, root: str) -> DataFrame:
    """Person sex codes labelled."""
    p = tables.persons(spark, root)
    return p.select("ST_CASE", F.col("SEX").alias("code"), decode("SEX", None, codes.SEX).alias("label"))


def decode_race(spark: SparkSession, root: str) -> DataFrame:
    """Person race codes labelled."""
    p = tables.persons(spark, root)
    return p.select("ST_CASE", F.col("RACE").alias("code"), decode("RACE", None, codes.RACE).alias("label"))


def decode_make(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle makes labelled by era."""
    v = decoded.clean_vehicles(tables.vehicles(spark, root))
    return v.select("ST_CASE", "Y", F.col("MAKE").alias("code"), decode("MAKE", F.col("Y"), codes.MAKE).alias("label"))


def lookup_with_default_state(spark: SparkSession, root: str) -> DataFrame:
    """Crash state codes through a plain dictionary lookup with a default."""
    c = tables.crash(spark, root)
    return c.select("ST_CASE", "STATE", lookup_with_default("STATE", codes.STATE_NAMES, "Unknown").alias("label"))


def ordered_report(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year and state sorted by year, then state."""
    return reports.ordered_report(reports.fatalities_by_state_year(tables.crash(spark, root)), ["Year", "State"])
