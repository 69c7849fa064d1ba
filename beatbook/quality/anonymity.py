"""K-anonymization of incidents over the location, month and victim quasi-identifiers."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, substring, when

from beatbook.functions.cases import age_band, has_known_sex
from beatbook.functions.dates import parse_day
from beatbook.operators.skew import Lookup
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import checkpoint, with_observation

# Maps each quasi-identifier to the lowest level at which it is suppressed.
SUPPRESSION_LEVELS = {
    "year_month": 3,
    "area": 3,
    "rpt_dist_no": 1,
    "sex": 2,
    "age_band": 2,
}
_MAX_LEVEL = max(SUPPRESSION_LEVELS.values())


def anonymize(incidents: DataFrame, k: int = 5) -> DataFrame:
    """Return each row's crime type, suppression ``level`` and the quasi-identifiers retained at that level.

    A row gets the lowest level at which at least k distinct report numbers share its quasi-identifiers.
    Rows released at a lower level do not count towards k. The last level suppresses every
    quasi-identifier and applies to all remaining rows.
    """
    quasi_identifiers = struct(
        substring(parse_day().cast("string"), 1, 7).alias("year_month"),
        "area",
        "rpt_dist_no",
        when(has_known_sex(), col("vict_sex")).alias("sex"),
        age_band().alias("age_band"),
    )
    records = incidents.select(
        "dr_no",
        quasi_identifiers.alias("traits"),
        col("crm_cd_desc").alias("crime_type"),
    )
    pending, suppressed_by_level = records, []
    for level in range(_MAX_LEVEL):
        group_key = struct(
            *(
                f"traits.{name}"
                for name, min_level in SUPPRESSION_LEVELS.items()
                if level < min_level
            )
        )
        pending = pending.select("dr_no", "traits", group_key.alias("shown"))
        group_sizes = pending.groupBy("shown").agg(expr("count(DISTINCT dr_no) AS n"))
        small_groups = Lookup(group_sizes.where(f"n < {k}").drop("n"), ["shown"])
        pending = checkpoint(
            small_groups.join(pending, "left_semi").drop("shown").distinct()
        )
        suppressed_by_level.append(
            pending.selectExpr("traits", f"{level + 1} AS level")
        )

    levels = (
        functools.reduce(DataFrame.union, suppressed_by_level)
        .groupBy("traits")
        .agg(expr("max(level) AS level"))
    )
    mask_exprs = (
        f"IF(level < {min_level}, traits.{name}, NULL) AS {name}"
        for name, min_level in SUPPRESSION_LEVELS.items()
    )
    return (
        Lookup(levels, ["traits"])
        .join(records)
        .fillna(0, "level")
        .selectExpr("level", *mask_exprs, "crime_type")
    )


def publish_release(release: DataFrame, output: str) -> DataFrame:
    """Publish the result of `anonymize`, replacing any previous version, with row counts per level in ``_levels.json``."""
    level_metrics = {
        f"level_{level}": f"count_if(level = {level})"
        for level in range(_MAX_LEVEL + 1)
    }
    # Reorder the rows, since report number order would leak the suppressed months.
    observed_df, observation = with_observation(
        release.hint("rebalance").sortWithinPartitions(*release.columns),
        **level_metrics,
    )
    with VersionedOutput(release.sparkSession, output).publish() as folder:
        stored = write_table(observed_df, folder)
        write_metrics(release.sparkSession, f"{folder}/_levels.json", observation.get)
    return stored
