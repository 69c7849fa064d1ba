"""Spatial analysis jobs over a data folder. If `output` is omitted, a job writes to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.places import addresses, districts, hotspots, near_repeats, sketches
from beatbook.sources.outputs import publish_table
from beatbook.sources.tables import read_incidents, read_table
from beatbook.sources.workspace import new_folder


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with repeat incidents and their share of all crime."""
    return addresses.repeat_addresses(read_incidents(spark, data_dir))


def crime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top addresses that account for half of each area's yearly crime, to guide place-based targeting."""
    return addresses.crime_concentration(read_incidents(spark, data_dir))


def repeat_incident_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeat victimisation: the previous report and trailing-year history at each report's address."""
    return addresses.repeat_incident_gaps(read_incidents(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from other reports at the same address."""
    return addresses.fill_missing_coordinates(read_incidents(spark, data_dir))


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per area and month, then estimate distinct address counts from the sketches."""
    monthly_sketches = sketches.monthly_address_sketches(
        read_incidents(spark, data_dir)
    )
    return sketches.distinct_addresses(
        publish_table(monthly_sketches, output or new_folder(spark, "address-sketches"))
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for at least 0.1% of incidents."""
    return sketches.frequent_addresses(read_incidents(spark, data_dir))


def assign_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the district containing each report's location with its recorded district."""
    return districts.assign_districts(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score crime concentration around each grid cell for a hotspot map."""
    return hotspots.hotspot_scores(read_incidents(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-crime cells into zones."""
    return hotspots.hotspot_zones(read_incidents(spark, data_dir))


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count later occurrences of the same offence within 200 metres and two weeks of each incident."""
    return near_repeats.near_repeat_counts(read_incidents(spark, data_dir))
