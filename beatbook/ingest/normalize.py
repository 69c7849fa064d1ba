"""Build the normalized nine-column table shared by the trend analyses."""

from pyspark.sql import DataFrame

from beatbook.functions.cases import NO_WEAPON, UNKNOWN_SEX
from beatbook.functions.dates import hour_of, parse_day
from beatbook.sources.outputs import publish_table

# The raw columns that `normalize` reads.
SOURCE_COLUMNS = (
    "dr_no",
    "date_occ",
    "time_occ",
    "crm_cd_desc",
    "vict_age",
    "vict_sex",
    "weapon_desc",
)


def normalize(incidents_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, then ``id, year, month, day, hour, crime_type, age, sex, weapon``, per incident.

    Date parts come from the occurrence date. An invalid date or a missing time yields nulls and never drops
    the row; a missing sex defaults to ``X`` and a missing weapon to ``None``. An existing ``day`` column,
    such as the one added by `filter_with_day`, is reused instead of parsing the date again.
    """
    with_day_df = (
        incidents_df
        if "day" in incidents_df.columns
        else incidents_df.withColumn("day", parse_day())
    )
    hour = hour_of(
        kind="int" if dict(incidents_df.dtypes)["time_occ"] == "int" else "bigint"
    )
    return with_day_df.withColumn("hour", hour).selectExpr(
        *passthrough_columns,
        "dr_no AS id",
        "year(day) AS year",
        "month(day) AS month",
        "dayofmonth(day) AS day",
        "hour",
        "crm_cd_desc AS crime_type",
        "vict_age AS age",
        f"coalesce(vict_sex, '{UNKNOWN_SEX}') AS sex",
        f"coalesce(weapon_desc, '{NO_WEAPON}') AS weapon",
    )


def store_normalized(incidents_df: DataFrame, output: str) -> DataFrame:
    """Publish the normalized table, partitioned by year, replacing any previous version."""
    return publish_table(normalize(incidents_df), output, partition_by=["year"])
