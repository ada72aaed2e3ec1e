"""Decoded crash, person and vehicle views.

These are the cleaned, still textual forms of the three stacked entity tables:
header rows removed, years expanded, case keys built and every coded column
labelled by the codebook of its era.  They are plain projections and filters,
so Catalyst prunes whatever a downstream query does not use and pushes the
header-row filters into the Parquet scan.

The default behaviour reproduces the published crash marts, defects included;
``repair=True`` applies the corrections listed in the README.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import clean
from roadlens.functions import codes
from roadlens.functions.codebook import decode

# Columns of each entity table that reach any output.
ACCIDENT_COLUMNS = [
    "ST_CASE", "YEAR", "MONTH", "DAY", "DAY_WEEK", "HOUR", "MINUTE", "NOT_HOUR", "NOT_MIN",
    "ARR_HOUR", "ARR_MIN", "HOSP_HR", "HOSP_MN", "STATE", "CITY", "COUNTY", "LATITUDE",
    "LONGITUD", "PERSONS", "FATALS", "DRUNK_DR", "VE_FORMS", "VE_TOTAL", "PERMVIT",
    "PERNOTMVIT", "PEDS", "PVH_INVL", "LGT_COND", "WEATHER", "MAN_COLL", "TYP_INT",
    "REL_ROAD", "ROUTE", "CL_TWAY", "REL_JUNC", "RELJCT2", "LAND_USE", "ROAD_FNC",
    "RUR_URB", "NHS", "SCH_BUS", "HARM_EV",
]
PERSON_COLUMNS = [
    "ST_CASE", "YEAR", "VEH_NO", "PER_NO", "AGE", "SEX", "RACE", "INJ_SEV", "MAKE",
    "MOD_YEAR", "DRINKING", "DRUGS",
]
VEHICLE_COLUMNS = [
    "ST_CASE", "YEAR", "VEH_NO", "MAKE", "MOD_YEAR", "L_STAT", "DR_HGT", "DR_WGT", "DEATHS",
    "TRAV_SP", "NUMOCCS", "REG_STAT", "DR_ZIP", "DR_DRINK",
]
ENTITY_COLUMNS = {"accident": ACCIDENT_COLUMNS, "person": PERSON_COLUMNS, "vehicle": VEHICLE_COLUMNS}

# Column whose value equals its own name on a repeated header row, per entity.
HEADER_GUARDS = {"accident": "STATE", "person": "AGE", "vehicle": "ST_CASE"}


def drop_header_rows(df: DataFrame, guard: str, repair: bool = False) -> DataFrame:
    """Remove repeated header rows (``guard`` equals its own name).

    By default rows whose guard is NULL go too, as a plain inequality drops
    them; with ``repair`` the comparison is NULL-safe and such rows stay.
    """
    if repair:
        return df.filter(~F.col(guard).eqNullSafe(F.lit(guard)))
    return df.filter(F.col(guard) != F.lit(guard))


def compiled_in_parts(column: Column) -> Column:
    """``column``, unchanged, in a form that Spark does not fuse with the operators around it.

    Fused, a wide projection becomes one method above the 8,000 bytes of
    bytecode that the JVM compiles, and runs interpreted, many times slower.
    Next to such a column every expression gets a method of its own.
    """
    return F.get(F.transform(F.array(column), lambda x: x), F.lit(0))


def _book(book, repair: bool):
    return book.relabel(codes.REPAIRED_LABELS) if repair else book


def clean_crashes(crash: DataFrame, repair: bool = False) -> DataFrame:
    """Crash rows without header rows, with the derived year columns.

    Adds ``YEAR_TEXT`` (expanded year text), ``Y`` (integer year, the era of every
    code) and ``UNIQ_ID`` (case key).  Duplicates and revisions are all kept.
    """
    df = drop_header_rows(crash, "STATE", repair)
    year_text = clean.expand_year("YEAR")
    return df.withColumns(
        {
            "YEAR_TEXT": year_text,
            "Y": clean.year_number(year_text),
            "UNIQ_ID": clean.case_key("ST_CASE", year_text),
        }
    )


def crash_facts(crash: DataFrame) -> DataFrame:
    """Clean crash rows with the common report columns: Year, State label and Deaths.

    Column names resolve case-insensitively, so the raw ``STATE`` and ``YEAR``
    columns are kept as ``STATE_CODE`` and ``YEAR_RAW`` next to the derived
    ``State`` and ``Year``.
    """
    df = clean_crashes(crash).withColumnsRenamed({"STATE": "STATE_CODE", "YEAR": "YEAR_RAW"})
    return df.withColumns(
        {
            "Year": F.col("Y"),
            "State": decode("STATE_CODE", None, codes.STATE),
            "Deaths": clean.cast_count("FATALS"),
        }
    )


def _accident_labels(df: DataFrame, repair: bool) -> dict:
    y = F.col("Y")
    rural_urban_code = clean.merge_gated_columns(
        y, [(F.col("LAND_USE"), None, None), (F.col("ROAD_FNC"), 1987, None), (F.col("RUR_URB"), None, None)], repair
    )
    rural_book = codes.RURAL_URBAN_REPAIRED if repair else codes.RURAL_URBAN
    return {
        "STATE_LABEL": decode("STATE", None, _book(codes.STATE, repair)),
        "DAY_WEEK_LABEL": decode("DAY_WEEK", None, codes.DAY_OF_WEEK),
        "LGT_COND_LABEL": decode("LGT_COND", y, codes.LIGHT),
        "WEATHER_LABEL": decode("WEATHER", y, codes.WEATHER),
        "RUR_URB_LABEL": decode(rural_urban_code, y, rural_book),
        "TYP_INT_LABEL": decode("TYP_INT", None, codes.INTERSECTION),
        "MAN_COLL_LABEL": decode("MAN_COLL", y, _book(codes.COLLISION, repair)),
        "ROUTE_LABEL": decode(clean.merge_era_columns("ROUTE", "CL_TWAY", repair=repair), y, codes.ROUTE),
        "REL_JUNC_LABEL": decode(clean.merge_era_columns("REL_JUNC", "RELJCT2", repair=repair), y, codes.JUNCTION),
        "REL_ROAD_LABEL": decode("REL_ROAD", None, codes.TRAFFICWAY),
    }


def decoded_accidents(crash: DataFrame, repair: bool = False) -> DataFrame:
    """Decoded crash view: one row per clean crash row, codes labelled by era, still text."""
    df = clean_crashes(crash, repair)
    labels = _accident_labels(df, repair)
    return df.select(
        F.col("UNIQ_ID"),
        F.col("YEAR_TEXT").alias("YEAR"),
        clean.date_from_parts("YEAR_TEXT", "MONTH", "DAY", repair).alias("DATE"),
        labels["STATE_LABEL"].alias("STATE"),
        labels["DAY_WEEK_LABEL"].alias("DAY_WEEK"),
        labels["LGT_COND_LABEL"].alias("LGT_COND"),
        labels["WEATHER_LABEL"].alias("WEATHER"),
        labels["RUR_URB_LABEL"].alias("RUR_URB"),
        labels["TYP_INT_LABEL"].alias("TYP_INT"),
        labels["MAN_COLL_LABEL"].alias("MAN_COLL"),
        labels["ROUTE_LABEL"].alias("ROUTE"),
        labels["REL_JUNC_LABEL"].alias("REL_JUNC"),
        labels["REL_ROAD_LABEL"].alias("REL_ROAD"),
    )


def accident_mart(crash: DataFrame, repair: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """The 32-column typed accident mart, one row per clean crash row; ``extra`` columns of the crash table follow."""
    df = clean_crashes(crash, repair)
    labels = _accident_labels(df, repair)
    hospital_pattern = "hh:mm a" if repair else "hh:mm:a"
    lat_bound, lon_bound = (90, 180) if repair else (None, None)
    return df.select(
        F.col("UNIQ_ID").alias("Case_Number"),
        F.col("Y").alias("Year"),
        compiled_in_parts(clean.date_from_parts("YEAR_TEXT", "MONTH", "DAY", repair)).alias("Date"),
        labels["DAY_WEEK_LABEL"].alias("Day_Of_Week"),
        labels["STATE_LABEL"].alias("State"),
        F.col("CITY").alias("City"),
        F.col("COUNTY").alias("County"),
        clean.clock_time("HOUR", "MINUTE").alias("Time_of_Accident"),
        clean.clock_time("NOT_HOUR", "NOT_MIN").alias("Notification_Time"),
        clean.clock_time("ARR_HOUR", "ARR_MIN").alias("EMS_Arrival_Time"),
        clean.clock_time("HOSP_HR", "HOSP_MN", hospital_pattern).alias("Hospital_Arrival_Time"),
        clean.lenient_count("PERSONS").alias("Num_Per_Inv"),
        clean.lenient_count("FATALS").alias("Fatals"),
        clean.lenient_count("DRUNK_DR").alias("Num_Drunk_Dr"),
        clean.lenient_count("VE_FORMS").alias("Num_Veh_Trans"),
        clean.lenient_count("VE_TOTAL").alias("Num_All_Veh"),
        clean.lenient_count("PERMVIT").alias("Num_Per_in_Veh"),
        clean.lenient_count("PERNOTMVIT").alias("Num_Per_Not_in_Veh"),
        clean.lenient_count("PEDS").alias("Num_Forms_Sub_Not_in_Veh"),
        clean.lenient_count("PVH_INVL").alias("Num_Parked_Veh"),
        labels["LGT_COND_LABEL"].alias("Light_Conditions"),
        labels["WEATHER_LABEL"].alias("Weather_Conditions"),
        clean.cast_flag("NHS").alias("On_Nat_Highway_Sys"),
        labels["RUR_URB_LABEL"].alias("Rural_Or_Urban"),
        labels["ROUTE_LABEL"].alias("Route_Trafficway"),
        labels["REL_JUNC_LABEL"].alias("Relation_Junction"),
        labels["REL_ROAD_LABEL"].alias("Relation_Trafficway"),
        labels["TYP_INT_LABEL"].alias("Type_of_Intersection"),
        labels["MAN_COLL_LABEL"].alias("Manner_of_Collision"),
        clean.cast_flag("SCH_BUS").alias("Sch_Bus_Involved"),
        clean.cast_coordinate("LATITUDE", 7, 5, lat_bound).alias("Latitude"),
        clean.cast_coordinate("LONGITUD", 7, 4, lon_bound).alias("Longitude"),
        *extra,
    )


def _entity_year_text(repair: bool):
    """Year text of a person or vehicle row.

    A NULL YEAR takes the year in the row's file name.  The key uses the stored
    text as is (a two-digit year adds nothing to the key) unless ``repair``
    expands it first.
    """
    filled = F.coalesce(F.col("YEAR"), clean.file_year("SOURCE_FILE").cast("string"))
    return clean.expand_year(filled) if repair else filled


def clean_persons(person: DataFrame, repair: bool = False) -> DataFrame:
    """Person rows without header rows, with YEAR_TEXT, Y and UNIQ_ID added."""
    df = drop_header_rows(person, "AGE", repair)
    df = df.withColumn("YEAR_TEXT", _entity_year_text(repair))
    return df.withColumns({"Y": clean.year_number("YEAR_TEXT"), "UNIQ_ID": clean.case_key("ST_CASE", "YEAR_TEXT")})


def decoded_persons(person: DataFrame, repair: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Decoded person view: cleaned age and model year, labelled sex, race and make; ``extra`` columns follow."""
    df = clean_persons(person, repair)
    return df.select(
        "UNIQ_ID",
        F.col("YEAR_TEXT").alias("YEAR"),
        "VEH_NO",
        "PER_NO",
        clean.clean_age("AGE", F.col("Y"), repair).alias("AGE"),
        decode("SEX", None, codes.SEX).alias("SEX"),
        decode("RACE", None, _book(codes.RACE, repair)).alias("RACE"),
        clean.fatal_flag("INJ_SEV").alias("FATAL"),
        decode("MAKE", F.col("Y"), _book(codes.MAKE, repair)).alias("MAKE"),
        clean.model_year("MOD_YEAR", repair).alias("MOD_YEAR"),
        *extra,
    )


def clean_vehicles(vehicle: DataFrame, repair: bool = False) -> DataFrame:
    """Vehicle rows without header rows, with YEAR_TEXT, Y and UNIQ_ID added."""
    df = drop_header_rows(vehicle, "ST_CASE", repair)
    df = df.withColumn("YEAR_TEXT", _entity_year_text(repair))
    return df.withColumns({"Y": clean.year_number("YEAR_TEXT"), "UNIQ_ID": clean.case_key("ST_CASE", "YEAR_TEXT")})


def decoded_vehicles(vehicle: DataFrame, repair: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Decoded vehicle view: labelled speed, licence state and make; sentinels nulled; ``extra`` columns follow."""
    df = clean_vehicles(vehicle, repair)
    return df.select(
        "UNIQ_ID",
        F.col("YEAR_TEXT").alias("YEAR"),
        "VEH_NO",
        decode("MAKE", F.col("Y"), _book(codes.MAKE, repair)).alias("MAKE"),
        clean.model_year("MOD_YEAR", repair).alias("MOD_YEAR"),
        decode("L_STAT", None, _book(codes.STATE, repair)).alias("L_STAT"),
        decode("TRAV_SP", F.col("Y"), codes.TRAVEL_SPEED).alias("TRAV_SP"),
        clean.driver_height("DR_HGT").alias("DR_HGT"),
        clean.driver_weight("DR_WGT", "DR_HGT", repair).alias("DR_WGT"),
        clean.cast_count("DEATHS").alias("DEATHS"),
        *extra,
    )
