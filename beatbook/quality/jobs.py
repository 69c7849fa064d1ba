"""Data quality jobs that read from a data directory. `output` defaults to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.quality import (
    anonymity,
    audit,
    curation,
    duplicates,
    labels,
    profile,
    validation,
)
from beatbook.sources.tables import read_incidents, read_table, read_updates
from beatbook.sources.workspace import new_folder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 28 report columns for nulls, blanks, distinct values and ranges."""
    return profile.column_profile(read_incidents(spark, data_dir))


def validate_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all value and referential integrity violations, with totals per rule."""
    violations = validation.find_violations(
        read_incidents(spark, data_dir),
        read_table(spark, data_dir, "crime_codes"),
        read_table(spark, data_dir, "districts"),
    )
    return validation.publish_violations(
        violations, output or new_folder(spark, "violations")
    )


def code_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from their code's most frequent label."""
    return labels.code_label_conflicts(read_incidents(spark, data_dir))


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with one label per code, so that spelling variants do not split ranking counts."""
    return labels.standardize_labels(read_incidents(spark, data_dir))


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently reported row for each report number."""
    return duplicates.deduplicate_reports(read_incidents(spark, data_dir))


def probable_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that were probably filed under multiple report numbers."""
    return duplicates.probable_duplicate_reports(read_incidents(spark, data_dir))


def audit_sample_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of reports, stratified by area."""
    return audit.audit_sample_by_area(read_incidents(spark, data_dir))


def curate_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one cleaned, enriched row per current report, with counts of dropped rows and nulled values."""
    lookup_tables = (
        read_table(spark, data_dir, name) for name in ("crime_codes", "districts")
    )
    folder = output or new_folder(spark, "curated")
    return curation.curate(
        read_incidents(spark, data_dir),
        read_updates(spark, data_dir),
        *lookup_tables,
        folder
    )


def publish_anonymous_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all incidents, suppressing location, month and victim attributes for k-anonymity (k = 5)."""
    release = anonymity.anonymize(read_incidents(spark, data_dir))
    return anonymity.publish_release(release, output or new_folder(spark, "release"))
