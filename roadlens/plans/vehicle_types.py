"""Vehicle types: which kinds of vehicles crash, and what happens when two of them meet.

A vehicle's body code comes from a table of its own, and a second, short table
tells what a code means in which years.  Vehicles are counted or reduced to one
row per key before they are joined, so copies of a row never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import clean
from roadlens.plans.versions import vehicle_rows


def _with_body(vehicles: DataFrame, body: DataFrame) -> DataFrame:
    """``vehicles`` (ST_CASE, Year, VEH_NO as text) with ``BODY_TYP``; NULL without a body row."""
    bodies = body.groupBy(F.col("ST_CASE").alias("_case"), F.col("CASE_YEAR").alias("_year"), F.col("VEH_NO").alias("_vehicle")).agg(F.max("BODY_TYP").alias("BODY_TYP"))
    same = (F.col("ST_CASE").try_cast("bigint") == F.col("_case")) & (F.col("Year") == F.col("_year")) & (F.col("VEH_NO").try_cast("bigint") == F.col("_vehicle"))
    return vehicles.join(bodies, same, "left").drop("_case", "_year", "_vehicle")


def _with_type(rows: DataFrame, types: DataFrame) -> DataFrame:
    """``rows`` (BODY_TYP, Year) with ``Vehicle_Type``, the code's meaning in that year or ``Unknown``."""
    codes = types.select(F.col("BODY_TYP").alias("_code"), "FIRST_YEAR", "LAST_YEAR", "VEHICLE_TYPE")
    meant = (F.col("BODY_TYP") == F.col("_code")) & F.col("Year").between(F.col("FIRST_YEAR"), F.col("LAST_YEAR"))
    named = rows.join(codes, meant, "left").withColumn("_type", F.coalesce("VEHICLE_TYPE", F.lit("Unknown")))
    return named.drop("_code", "FIRST_YEAR", "LAST_YEAR", "VEHICLE_TYPE").withColumnRenamed("_type", "Vehicle_Type")


def _deaths() -> Column:
    return F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths")


def vehicle_type_fatalities(vehicle: DataFrame, body: DataFrame, types: DataFrame) -> DataFrame:
    """Vehicles and the deaths in them per year and vehicle type; all types add up to all vehicle rows."""
    rows = vehicle_rows(vehicle).select("ST_CASE", F.col("row_year").alias("Year"), "VEH_NO", clean.cast_count("DEATHS").alias("deaths"))
    per_vehicle = rows.groupBy("ST_CASE", "Year", "VEH_NO").agg(F.count(F.lit(1)).alias("vehicles"), F.sum("deaths").alias("deaths"))
    # Some hundred codes per year are left when their meaning is looked up.
    per_code = _with_body(per_vehicle, body).groupBy("Year", "BODY_TYP").agg(F.sum("vehicles").alias("vehicles"), F.sum("deaths").alias("deaths"))
    return _with_type(per_code, types).groupBy("Year", "Vehicle_Type").agg(F.sum("vehicles").alias("vehicles"), _deaths())


def vehicle_type_collisions(vehicle: DataFrame, body: DataFrame, types: DataFrame) -> DataFrame:
    """Vehicles and deaths per vehicle type and the type of the other vehicle, in crashes of two vehicles.

    Each crash is reduced to its number of vehicles and its least and greatest
    one.  With two vehicles these are the pair, so no vehicle is joined to
    another and a crash of thousands takes no more room than one of two.
    """
    rows = vehicle_rows(vehicle, distinct=True).select("ST_CASE", F.col("row_year").alias("Year"), "VEH_NO", clean.cast_count("DEATHS").alias("deaths"))
    typed = _with_type(_with_body(rows, body), types)
    one = F.struct("Vehicle_Type", "deaths")
    pairs = typed.groupBy("ST_CASE", "Year").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("a"), F.max(one).alias("b")).filter("n = 2")
    met = pairs.select("a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other")))
    out = met.select("n", F.inline(sides)).select("n", "own.Vehicle_Type", F.col("other.Vehicle_Type").alias("Other_Type"), (F.col("own.deaths") * F.col("n")).alias("deaths"))
    return out.groupBy("Vehicle_Type", "Other_Type").agg(F.sum("n").alias("vehicles"), _deaths())
