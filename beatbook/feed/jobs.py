"""Change feed job entry points. If `output` is omitted, jobs that write data use a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.feed import backlog, counts, history, lateness, revisions, store
from beatbook.sources.outputs import publish_table
from beatbook.sources.tables import read_incidents, read_updates
from beatbook.sources.workspace import new_folder


def upsert_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the incident table."""
    target = store.IncidentStore(spark, output or new_folder(spark, "incidents"))
    target.start_from(read_incidents(spark, data_dir))
    target.apply(read_updates(spark, data_dir))
    return target.reports()


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly counts per crime type from the change feed."""
    monthly_counts = counts.monthly_type_counts(
        read_incidents(spark, data_dir), output or new_folder(spark, "monthly-counts")
    )
    monthly_counts.apply(read_updates(spark, data_dir))
    return monthly_counts.counts()


def status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each report's status history with validity periods (SCD Type 2)."""
    periods = history.status_history(read_updates(spark, data_dir))
    return publish_table(periods, output or new_folder(spark, "status-history"))


def revision_audit_trail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit trail with the old and new value of every changed field."""
    audit_trail = revisions.audit_trail(
        read_incidents(spark, data_dir), read_updates(spark, data_dir)
    )
    return publish_table(audit_trail, output or new_folder(spark, "audit-trail"))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day open case count, inflow and outflow for each area and day of the feed."""
    return backlog.open_case_backlog(
        read_incidents(spark, data_dir), read_updates(spark, data_dir)
    )


def time_to_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to clearance per area, treating uncleared cases as right-censored."""
    return history.time_to_clearance(read_updates(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate deliveries per day, to gauge how long streaming aggregates keep changing."""
    return lateness.feed_lateness(read_updates(spark, data_dir))
