"""Report jobs over the crash lake tables (see ``roadlens.plans.reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import reports, vehicle_types
from roadlens.sources import tables


def fatalities_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year and state."""
    return reports.fatalities_by_state_year(tables.crash(spark, root))


def state_year_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of deaths per year and state, ordered by year then state."""
    return reports.state_year_preview(tables.crash(spark, root), n)


def state_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in deaths per state."""
    return reports.state_yoy_change(tables.crash(spark, root))


def rolling_3yr_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Three-year trailing sum and average of deaths per state."""
    return reports.rolling_3yr_fatalities(tables.crash(spark, root))


def state_share_of_nation(spark: SparkSession, root: str) -> DataFrame:
    """Each state's share of national deaths per year and its rank."""
    return reports.state_share_of_nation(tables.crash(spark, root))


def state_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per year, one column of deaths per state."""
    return reports.state_year_pivot(tables.crash(spark, root))


def top_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the most deaths over all years."""
    return reports.top_states(tables.crash(spark, root), k)


def distinct_states(spark: SparkSession, root: str) -> DataFrame:
    """Distinct decoded state names in the crash data."""
    return reports.distinct_states(tables.crash(spark, root))


def accidents_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Crash count and deaths per decoded weather condition."""
    return reports.accidents_by_weather(tables.crash(spark, root))


def weather_light_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Crashes and deaths by decade, weather and light condition."""
    return reports.weather_light_by_era(tables.crash(spark, root))


def collision_manner_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per year and manner of collision, showing the 2002 recode."""
    return reports.collision_manner_by_era(tables.crash(spark, root))


def crash_hour_weekday_grid(spark: SparkSession, root: str) -> DataFrame:
    """Crash and death counts by hour and stored day of week."""
    return reports.crash_hour_weekday_grid(tables.crash(spark, root))


def drunk_driver_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of crashes with a drinking driver per year."""
    return reports.drunk_driver_trend(tables.crash(spark, root))


def school_bus_crashes(spark: SparkSession, root: str) -> DataFrame:
    """School-bus crashes and deaths per state and year."""
    return reports.school_bus_crashes(tables.crash(spark, root))


def rural_urban_fatality_share(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per year and rural/urban class with the class's share."""
    return reports.rural_urban_fatality_share(tables.crash(spark, root))


def severity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Crashes by number of deaths per decade."""
    return reports.severity_histogram(tables.crash(spark, root))


def county_hotspots(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` counties by deaths within each state."""
    return reports.county_hotspots(tables.crash(spark, root), k)


def city_fatalities_named(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per city, named from the city list."""
    return reports.city_fatalities_named(tables.crash(spark, root), tables.cities(spark, root))


def ems_response_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Notification-to-EMS-arrival minutes per state and year: count, mean, median."""
    return reports.ems_response_minutes(tables.crash(spark, root))


def approx_response_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of EMS response minutes per state."""
    return reports.approx_response_quantiles(tables.crash(spark, root))


def hospital_transfer_minutes(spark: SparkSession, root: str) -> DataFrame:
    """EMS-to-hospital minutes per decade and rural/urban class."""
    return reports.hospital_transfer_minutes(tables.crash(spark, root))


def coordinate_validity_report(spark: SparkSession, root: str) -> DataFrame:
    """Crash coordinates classified per year."""
    return reports.coordinate_validity_report(tables.crash(spark, root))


def invalid_date_report(spark: SparkSession, root: str) -> DataFrame:
    """Crashes whose month and day form no real date, by year and reason."""
    return reports.invalid_date_report(tables.crash(spark, root))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows filed in a later year's file, per file."""
    return reports.late_record_report(tables.crash(spark, root))


def approx_distinct_cases_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct crashes per state."""
    return reports.approx_distinct_cases_by_state(tables.crash(spark, root))


def age_sex_fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fatality rate by age band and sex."""
    return reports.age_sex_fatality_rate(tables.persons(spark, root))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile per sex."""
    return reports.approx_age_quantiles(tables.persons(spark, root))


def model_year_occupant_fatality(spark: SparkSession, root: str) -> DataFrame:
    """Share of occupants killed by model-year decade."""
    return reports.model_year_occupant_fatality(tables.persons(spark, root))


def vehicle_age_at_crash(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle age at crash per make."""
    return reports.vehicle_age_at_crash(tables.vehicles(spark, root))


def make_rank_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked by vehicles within each decade."""
    return reports.make_rank_by_decade(tables.vehicles(spark, root))


def approx_make_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Makes with at least 1% of all vehicles."""
    return reports.approx_make_heavy_hitters(tables.vehicles(spark, root))


def driver_size_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Average driver height and weight by decade."""
    return reports.driver_size_by_decade(tables.vehicles(spark, root))


def speed_band_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and deaths by travel-speed band and year."""
    return reports.speed_band_fatalities(tables.vehicles(spark, root))


def make_fatalities_by_state(spark: SparkSession, root: str, make: str = "Ford") -> DataFrame:
    """Deaths per state in crashes involving a vehicle of ``make``."""
    return reports.make_fatalities_by_state(tables.crash(spark, root), tables.vehicles(spark, root), make)


def yearly_trend(spark: SparkSession, root: str, make: str | None = None) -> DataFrame:
    """Crashes and deaths per year, optionally for crashes involving ``make``."""
    vehicles = tables.vehicles(spark, root) if make is not None else None
    return reports.yearly_trend(tables.crash(spark, root), vehicles, make)


def license_state_flow(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle counts per (licence state, crash state) pair."""
    return reports.license_state_flow(tables.crash(spark, root), tables.vehicles(spark, root))


def out_of_state_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Share of vehicles with an out-of-state driver, per crash state."""
    return reports.out_of_state_drivers(tables.crash(spark, root), tables.vehicles(spark, root))


def big_crash_join_balance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """People per crash for the crashes with most accident-person mart rows."""
    return reports.big_crash_join_balance(tables.crash(spark, root), tables.persons(spark, root), k)


def make_share_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of vehicles per make within each crash state and year."""
    return reports.make_share_by_state_year(tables.crash(spark, root), tables.vehicles(spark, root))


def state_rank_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each state's deaths rank between consecutive years."""
    return reports.state_rank_change(tables.crash(spark, root))


def location_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Crashes and deaths per 0.1-degree cell and year."""
    return reports.location_hotspots(tables.crash(spark, root))


def night_crash_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of crashes in dark conditions per state and decade."""
    return reports.night_crash_share(tables.crash(spark, root))


def ems_response_by_rural_urban(spark: SparkSession, root: str) -> DataFrame:
    """EMS response minutes per year and rural/urban class."""
    return reports.ems_response_by_rural_urban(tables.crash(spark, root))


def dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    """Crashes and deaths for every choice of state, year and vehicle make."""
    return reports.dashboard_extract(tables.crash(spark, root), tables.vehicles(spark, root))


def vehicle_type_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and deaths in them per year and vehicle type."""
    return vehicle_types.vehicle_type_fatalities(tables.vehicles(spark, root), tables.bodies(spark, root), tables.body_types(spark, root))


def vehicle_type_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and deaths on each side of two-vehicle crashes, per pair of vehicle types."""
    return vehicle_types.vehicle_type_collisions(tables.vehicles(spark, root), tables.bodies(spark, root), tables.body_types(spark, root))
