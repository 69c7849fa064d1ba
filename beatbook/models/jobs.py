"""Job entry points that run the models on a data folder. `output` defaults to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.models import (
    clearance,
    daily_forecast,
    hot_cells,
    hourly_load,
    offence_code,
    patrol,
    peer_groups,
    themes,
    unusual,
    victim_age,
)
from beatbook.sources.tables import read_incidents, read_table
from beatbook.sources.workspace import new_folder


def predict_clearance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a clearance classifier on cases before 2023 and score the later ones."""
    return clearance.predict_clearance(
        read_incidents(spark, data_dir), output or new_folder(spark, "clearance")
    )


def suggest_crime_code(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest an offence code for each report since 2023 from its circumstances."""
    return offence_code.suggest_crime_code(
        read_incidents(spark, data_dir), output or new_folder(spark, "offence-code")
    )


def impute_victim_age(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing victim ages."""
    return victim_age.impute_victim_age(
        read_incidents(spark, data_dir), output or new_folder(spark, "victim-age")
    )


def forecast_daily_area_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each area's daily counts for the latest four weeks from earlier data."""
    folder = output or new_folder(spark, "daily-forecast")
    return daily_forecast.forecast_daily_area_counts(
        read_incidents(spark, data_dir), folder
    )


def forecast_hot_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the grid cells with the most incidents in the latest 90 days from earlier data."""
    return hot_cells.forecast_hot_cells(
        read_incidents(spark, data_dir), output or new_folder(spark, "hot-cells")
    )


def cluster_district_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the reporting districts into five groups with similar offence distributions."""
    incidents = read_incidents(spark, data_dir)
    crime_codes = read_table(spark, data_dir, "crime_codes")
    return peer_groups.cluster_district_profiles(
        incidents, crime_codes, output or new_folder(spark, "peer-groups")
    )


def patrol_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place one patrol base per area by clustering incident locations."""
    return patrol.patrol_centres(read_incidents(spark, data_dir))


def expected_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed staffing load per district, weekday and hour."""
    return hourly_load.expected_hourly_load(read_incidents(spark, data_dir))


def mo_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit twelve themes to the modus operandi codes and infer each report's theme mixture."""
    incidents = read_incidents(spark, data_dir)
    mo_codes = read_table(spark, data_dir, "mo_codes")
    return themes.assign_mo_themes(
        incidents, mo_codes, output or new_folder(spark, "themes")
    )


def unusual_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how anomalous each report's time, premises, weapon, victim and method are for its offence."""
    return unusual.detect_unusual_reports(
        read_incidents(spark, data_dir), output or new_folder(spark, "surprises")
    )
