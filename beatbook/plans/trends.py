"""Counts by hour, weekday and month over the normalised table, sorted for charting. Empty periods are omitted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_date

from beatbook.functions.cases import age_band, has_known_sex, is_armed
from beatbook.functions.dates import iso_weekday, legacy_weekday, month_label
from beatbook.operators.counting import (
    roll_up_counts,
    count_by_keys,
    count_by_non_null_keys,
    filter_top_k,
    top_k,
)

# Default exclusive upper bound for monthly series. There is no lower bound.
BEFORE_YEAR = 2022


def incidents_by_hour(normalized: DataFrame) -> DataFrame:
    """Count incidents per hour of day."""
    return count_by_non_null_keys(normalized, "hour").orderBy("hour")


def incidents_by_weekday(normalized: DataFrame, legacy: bool = False) -> DataFrame:
    """Count incidents per weekday (Monday is 1), sorted by ascending count.

    `legacy` reproduces older charts, which shift every date one month forward and start the week on Sunday.
    """
    weekday = legacy_weekday("date") if legacy else iso_weekday("date")
    dates = normalized.select(make_date("year", "month", "day").alias("date"))
    return top_k(
        count_by_non_null_keys(dates, weekday.alias("weekday")),
        "weekday",
        k=7,
        fewest=True,
    )


def incidents_by_month(
    normalized: DataFrame, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Count incidents per month of occurrence."""
    return _format_monthly(
        count_by_keys(_filter_before_year(normalized, before_year), "year", "month")
    )


def top_crime_types_by_hour(normalized: DataFrame, k: int = 10) -> DataFrame:
    """Return hourly counts for the top k crime types, ranked overall rather than per hour."""
    return _format_hourly(
        _top_series_counts(normalized, "crime_type", k, "hour"), "crime_type"
    )


def top_crime_types_by_month(
    normalized: DataFrame, k: int = 10, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Return monthly counts for the top k crime types, ranked across all years, including those filtered out."""
    counts = _top_series_counts(normalized, "crime_type", k, "year", "month")
    return _format_monthly(_filter_before_year(counts, before_year), "crime_type")


def top_weapons_by_hour(normalized: DataFrame, k: int = 10) -> DataFrame:
    """Return hourly counts for the top k weapons, ranked overall rather than per hour."""
    return _format_hourly(
        _top_series_counts(normalized.where(is_armed("weapon")), "weapon", k, "hour"),
        "weapon",
    )


def top_weapons_by_month(
    normalized: DataFrame, k: int = 10, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Return monthly counts for the top k weapons, ranked across all years, including those filtered out."""
    counts = _top_series_counts(
        normalized.where(is_armed("weapon")), "weapon", k, "year", "month"
    )
    return _format_monthly(_filter_before_year(counts, before_year), "weapon")


def age_bands_by_month(
    normalized: DataFrame, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Count victims per month and age band, for ages above 0."""
    victims = _filter_before_year(normalized, before_year).where("age > 0")
    return _format_monthly(
        count_by_keys(victims, "year", "month", age_band("age").alias("age_band")),
        "age_band",
    )


def victim_sex_by_month(
    normalized: DataFrame, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Count female and male victims per month."""
    victims = _filter_before_year(normalized, before_year).where(has_known_sex("sex"))
    return _format_monthly(count_by_keys(victims, "year", "month", "sex"), "sex")


def _top_series_counts(
    df: DataFrame, series_col: str, k: int, *period_cols: str
) -> DataFrame:
    """Count rows per period for the top k series. The ranking reuses these counts, so the input is scanned once."""
    counts = count_by_keys(
        df.where(f"{series_col} IS NOT NULL"), *period_cols, series_col
    )
    return filter_top_k(counts, roll_up_counts(counts, series_col), series_col, k)


def _format_hourly(counts: DataFrame, series_col: str) -> DataFrame:
    return counts.where("hour IS NOT NULL").orderBy("hour", series_col)


def _filter_before_year(df: DataFrame, year: int) -> DataFrame:
    return df.where(f"year < {year}")


def _format_monthly(counts: DataFrame, *series_cols: str) -> DataFrame:
    return counts.select(month_label().alias("year_month"), *series_cols, "n").orderBy(
        "year_month", *series_cols
    )
