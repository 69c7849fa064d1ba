"""Date and time expressions that are independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}(?: |\z)"


def date_token(column: str) -> Column:
    """Return the text before the first space. The time portion after it carries no information."""
    return substring_index(column, " ", 1)


def parse_day(column: str = "date_occ") -> Column:
    """Parse the leading ``M/d/yyyy`` date of a string; null if it is not a valid date."""
    year_sql = f"right(substring_index({column}, ' ', 1), 4)"
    month_day_sql = f"replace(substring_index({column}, '/', 2), '/', '-')"
    date_sql = f"TRY_CAST(concat_ws('-', {year_sql}, {month_day_sql}) AS DATE)"
    return expr(f"IF({column} RLIKE r'{_MONTH_DAY_YEAR}', {date_sql}, NULL)")


def hour_of(column: str = "time_occ", kind: str = "int") -> Column:
    """Extract the hour from an HHMM integer without validation: 5 is hour 0 and 2400 is hour 24."""
    return expr(f"CAST({column} DIV 100 AS {kind})")


def has_valid_hour(column: str = "time_occ") -> Column:
    """Return whether an HHMM integer has an hour from 0 to 23."""
    return expr(f"{column} BETWEEN 0 AND 2399")


def is_valid_hhmm(column: str = "time_occ") -> Column:
    """Return whether an HHMM integer has an hour from 0 to 23 and a minute from 0 to 59. Never null."""
    return expr(f"({column} BETWEEN 0 AND 2359 AND {column} % 100 < 60) IS TRUE")


def iso_weekday(column: str = "day") -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return expr(f"weekday({column}) + 1")


def legacy_weekday(column: str = "day") -> Column:
    """Return the weekday shown in legacy charts: that of the same day in the following month (Sunday = 1).

    Days past the end of that month roll over, so 31 January 2021 is treated as 3 March.
    """
    return expr(f"dayofweek(date_add(last_day({column}), dayofmonth({column})))")


def month_number(column: str = "day") -> Column:
    """Return the number of months since January of year 0, to allow integer arithmetic on months."""
    return expr(f"year({column}) * 12 + month({column}) - 1")


def month_label(year: str = "year", month: str = "month") -> Column:
    """Format a year and month as ``yyyy-MM``; null if either is null."""
    return expr(
        f"concat(lpad(CAST({year} AS STRING), 4, '0'), '-', lpad(CAST({month} AS STRING), 2, '0'))"
    )


def month_number_label(column: str = "month") -> Column:
    """Format a column of `month_number` values as ``yyyy-MM``."""
    return month_label(f"{column} DIV 12", f"{column} % 12 + 1")
