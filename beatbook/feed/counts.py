"""Materialised counts, maintained incrementally from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from beatbook.feed.versions import IS_WITHDRAWAL, filter_newer_updates
from beatbook.functions.dates import parse_day
from beatbook.operators.counting import count_by_keys, count_by_non_null_keys
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.workspace import checkpoint


class RestatedCounts:
    """Report counts per group, at initial load (``n_before``) and after all applied updates (``n_after``).

    A ledger table, clustered by report number, stores each report's grouping keys. Each batch looks up
    the affected reports, retracts their old contributions and adds the new ones. The ledger and counts
    are committed atomically, so a replayed or superseded batch is a no-op.

    `incidents` is the initial snapshot and is read only at initialisation. `groups` are grouping
    expressions over the report columns; reports with a null grouping key are not counted.
    """

    def __init__(self, incidents: DataFrame, root: str, **groups: Column):
        self.spark = incidents.sparkSession
        self.groups = list(groups)
        self._group_values = [expr.alias(name) for name, expr in groups.items()]
        self._originals = incidents.select("dr_no", *self._group_values)
        group_schema = self._originals.drop("dr_no").schema.toDDL()
        self._layout = f"{group_schema}, n_before bigint, n_after bigint"
        ledger_schema = f"dr_no string, update_id bigint, changed_at timestamp_ntz, counted boolean, {group_schema}"
        self._ledger = KeyedTable(self.spark, root, ledger_schema, ["dr_no"])

    def counts(self) -> DataFrame:
        """Return the stored counts, initialising them from the incidents on first use."""
        if not self._ledger.exists():
            self._start()
        return self.spark.read.schema(self._layout).parquet(
            f"{self._ledger.output.current().path}/counts"
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the ledger and the counts."""
        counts = self.counts()
        entries = updates.select(
            "dr_no",
            "update_id",
            "changed_at",
            F.expr(f"NOT {IS_WITHDRAWAL} AS counted"),
            *self._group_values,
        )
        stored_entries = count_by_keys(
            self._ledger.read(matching=entries.select("dr_no")), *entries.columns
        )
        newer_entries = checkpoint(filter_newer_updates(entries, stored_entries))
        upserts = newer_entries.drop("replaced").distinct()
        updated_counts = (
            counts.union(self._adding(upserts.where("counted"), "1L"))
            .union(
                self._adding(
                    newer_entries.where("replaced.counted").select("replaced.*"), "-n"
                )
            )
            .groupBy(*self.groups)
            .agg(F.expr("sum(n_before) AS n_before"), F.expr("sum(n_after) AS n_after"))
            .where("n_before > 0 OR n_after > 0")
            .dropna()
        )
        with self._ledger.upserting(upserts) as version_dir:
            updated_counts.write.parquet(f"{version_dir}/counts")

    def _start(self) -> None:
        default_metadata = (
            "bigint(NULL) AS update_id",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "true AS counted",
        )
        counts = count_by_non_null_keys(self._originals, *self.groups).selectExpr(
            *self.groups, "n AS n_before", "n AS n_after"
        )
        with self._ledger.replacing(
            self._originals.selectExpr("*", *default_metadata)
        ) as version_dir:
            counts.write.parquet(f"{version_dir}/counts")

    def _adding(self, reports: DataFrame, delta_sql: str) -> DataFrame:
        return reports.selectExpr(
            *self.groups, "0L AS n_before", f"{delta_sql} AS n_after"
        )


def monthly_type_counts(incidents: DataFrame, root: str) -> RestatedCounts:
    """Return counts by occurrence month and crime type. Reclassifications and withdrawals apply retroactively."""
    year_month = substring(parse_day().cast("string"), 1, 7)
    return RestatedCounts(
        incidents, root, year_month=year_month, crime_type=col("crm_cd_desc")
    )
