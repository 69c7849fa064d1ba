"""Descriptive analysis jobs over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.ingest.normalize import normalize
from beatbook.operators.once import filter_with_day
from beatbook.plans import (
    areas,
    daily,
    delays,
    monthly,
    offences,
    rankings,
    trends,
    victims,
)
from beatbook.sources.tables import read_incidents, read_table


def _read_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(read_incidents(spark, data_dir))


def _read_normalized_with_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(filter_with_day(read_incidents(spark, data_dir)))


def top_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent crime types."""
    return rankings.top_crime_types(_read_normalized(spark, data_dir))


def top_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently used weapons."""
    return rankings.top_weapons(_read_normalized(spark, data_dir))


def weapon_description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent raw weapon descriptions, including the literal string "None"."""
    return rankings.top_values(read_incidents(spark, data_dir), "weapon_desc")


def weapon_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent weapon codes, which are unaffected by spelling variants."""
    return rankings.top_values(read_incidents(spark, data_dir), "weapon_used_cd")


def safest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten area codes with the fewest stored incidents."""
    return rankings.safest_areas(read_incidents(spark, data_dir))


def busiest_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten report dates by incident count and the top ten by armed incident count."""
    return rankings.busiest_report_dates(read_incidents(spark, data_dir))


def incidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour of day."""
    return trends.incidents_by_hour(_read_normalized(spark, data_dir))


def incidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per weekday, sorted by ascending count."""
    return trends.incidents_by_weekday(_read_normalized(spark, data_dir))


def incidents_by_weekday_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per weekday with dates shifted one month forward, to reconcile with legacy charts."""
    return trends.incidents_by_weekday(_read_normalized(spark, data_dir), legacy=True)


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per month before 2022."""
    return trends.incidents_by_month(_read_normalized_with_valid_date(spark, data_dir))


def top_crime_types_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour of day for the top ten crime types."""
    return trends.top_crime_types_by_hour(_read_normalized(spark, data_dir))


def top_crime_types_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per month before 2022 for the top ten crime types."""
    return trends.top_crime_types_by_month(_read_normalized(spark, data_dir))


def top_weapons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour of day for the top ten weapons."""
    return trends.top_weapons_by_hour(_read_normalized(spark, data_dir))


def top_weapons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per month before 2022 for the top ten weapons."""
    return trends.top_weapons_by_month(_read_normalized(spark, data_dir))


def age_bands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims per age band and month before 2022."""
    return trends.age_bands_by_month(_read_normalized_with_valid_date(spark, data_dir))


def victim_sex_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count female and male victims per month before 2022."""
    return trends.victim_sex_by_month(_read_normalized_with_valid_date(spark, data_dir))


def victim_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise victim counts, shares and mean ages in one row."""
    return victims.victim_statistics(read_incidents(spark, data_dir))


def victim_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crime type's victim sex and age distribution with the overall distribution."""
    return victims.victim_profile_by_type(read_incidents(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute victim age percentiles per crime type and sex."""
    return victims.age_quantiles(read_incidents(spark, data_dir))


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all areas by incident count, with their names and shares."""
    return areas.area_ranking(read_incidents(spark, data_dir))


def area_rates_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly incidents per 1,000 residents, so that large and small areas can be compared."""
    return areas.area_rates_per_resident(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def leading_types_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five crime types per area with their location quotients."""
    return areas.leading_types_per_area(read_incidents(spark, data_dir))


def clearance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cases cleared per area and offence category."""
    return areas.clearance_rates(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "crime_codes")
    )


def hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense hour-by-weekday count matrix per area, for shift planning."""
    return areas.hour_weekday_matrix(read_incidents(spark, data_dir))


def area_type_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area, crime type and year with all subtotals, for drill-down analysis."""
    return areas.area_type_year_totals(read_incidents(spark, data_dir))


def year_over_year_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and year-to-date counts per crime type with the prior year."""
    return monthly.year_over_year_by_type(read_incidents(spark, data_dir))


def seasonal_index_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detrended seasonal index per crime type and calendar month."""
    return monthly.seasonal_index_by_type(read_incidents(spark, data_dir))


def district_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trend in monthly incident counts for each reporting district."""
    return monthly.district_trends(read_incidents(spark, data_dir))


def rolling_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per area, with rolling 7-day and 28-day sums."""
    return daily.rolling_daily_counts(read_incidents(spark, data_dir))


def daily_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an area's count spikes above its baseline from the previous 28 days."""
    return daily.daily_spike_alerts(read_incidents(spark, data_dir))


def reporting_delay_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reporting delay in days per crime type."""
    return delays.reporting_delay_by_type(read_incidents(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each month's cumulative count as late reports arrive."""
    return delays.reporting_completeness(read_incidents(spark, data_dir))


def offence_counts_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offences across both the primary and secondary codes of each report."""
    crime_codes = read_table(spark, data_dir, "crime_codes")
    return offences.offence_counts_all_codes(
        read_incidents(spark, data_dir), crime_codes
    )


def armed_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of armed incidents and the most frequent weapon, per area and month."""
    return offences.armed_share_by_month(read_incidents(spark, data_dir))


def weapon_premise_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association (lift) between weapons and premise types."""
    return offences.weapon_premise_association(read_incidents(spark, data_dir))
