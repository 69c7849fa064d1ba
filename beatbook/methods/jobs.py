"""Jobs that run the MO analyses on a data folder. If `output` is omitted, a job writes to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.methods import combinations, linking, usage
from beatbook.sources.outputs import publish_table
from beatbook.sources.tables import read_incidents, read_table
from beatbook.sources.workspace import new_folder


def incident_mo_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a table with one row per report and MO code."""
    codes = usage.incident_mo_codes(read_incidents(spark, data_dir))
    return publish_table(codes, output or new_folder(spark, "incident-codes"))


def mo_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the MO codes in the stored reports by occurrence count."""
    return usage.mo_code_counts(read_incidents(spark, data_dir))


def mo_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join code counts to the MO code lookup table to identify unlisted and unused codes."""
    return usage.mo_code_usage(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "mo_codes")
    )


def mo_signatures_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five codes most specific to each crime type."""
    return usage.mo_signatures_by_type(read_incidents(spark, data_dir))


def mo_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count, confidence and lift for each pair of codes."""
    return combinations.mo_code_pairs(read_incidents(spark, data_dir))


def frequent_mo_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five codes."""
    return combinations.frequent_mo_sets(read_incidents(spark, data_dir))


def link_crime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports with the same offence and district, nearby dates and similar MOs into series."""
    return linking.link_crime_series(read_incidents(spark, data_dir))


def approx_similar_mo_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one close match, where one exists, for each MO pattern with at least five codes."""
    return linking.similar_mo_patterns(read_incidents(spark, data_dir))
