"""Forecast daily incident counts per area.

Calendar effects are shared by all areas, so the pattern is fitted to citywide totals with Poisson
regression. An area's forecast is that pattern times the area's recent share of it. The full history
is used, with older days and outliers downweighted.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit

from beatbook.operators.counting import roll_up_counts, scalar_aggregate
from beatbook.operators.skew import Lookup
from beatbook.plans.daily import daily_area_counts
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import (
    checkpoint,
    checkpoint_and_measure,
    with_observation,
)

_DAYS_PER_YEAR = 365.25
_PATTERN_HALF_LIFE_DAYS = 730
_SHARE_HALF_LIFE_DAYS = 120
# Downweight days beyond this multiple of the typical count, so a one-off riot does not inflate the forecast.
_OUTLIER_FACTOR = 3
# Strength of the prior that shrinks each calendar effect towards zero, as a pseudo-count of reports.
_PRIOR_REPORTS = 25


def forecast_daily_area_counts(
    incidents: DataFrame, output: str, horizon: int = 28
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts for the last `horizon` days, for each area seen before them.

    Trains only on the earlier days. Publishes ``forecasts`` and ``error.json``, which compares the mean
    absolute error with that of a seasonal naive baseline that repeats the last training week.
    """
    spark = incidents.sparkSession
    counts, last_day = checkpoint_and_measure(
        daily_area_counts(incidents), "coalesce(max(day_no), 0)"
    )
    cutoff_day = last_day - horizon
    forecasts = _forecast(counts.where(f"day_no <= {cutoff_day}"), cutoff_day, horizon)

    last_week = counts.where(f"day_no BETWEEN {cutoff_day - 6} AND {cutoff_day}")
    evaluation_df, error_metrics = with_observation(
        forecasts.join(
            counts.withColumnRenamed("n", "actual"), ["area", "day_no"], "left"
        )
        .withColumn("weekday", expr("pmod(day_no, 7)"))
        .join(
            last_week.selectExpr("area", "pmod(day_no, 7) AS weekday", "n AS repeated"),
            ["area", "weekday"],
            "left",
        )
        .fillna(0, ["actual", "repeated"]),
        mean_absolute_error="avg(abs(forecast - actual))",
        mean_absolute_error_of_repeated_week="avg(abs(repeated - actual))",
    )
    with VersionedOutput(spark, output).publish() as folder:
        result = evaluation_df.selectExpr(
            "area", "date_from_unix_date(day_no) AS day", "actual", "forecast"
        )
        saved_forecasts = write_table(result, f"{folder}/forecasts")
        write_metrics(spark, f"{folder}/error.json", error_metrics.get)
    return saved_forecasts


def _forecast(history: DataFrame, cutoff_day: int, horizon: int) -> DataFrame:
    totals = roll_up_counts(history, "day_no").withColumn(
        "recency", expr(_recency_weight(cutoff_day, _PATTERN_HALF_LIFE_DAYS))
    )
    start_day, median_count = totals.selectExpr(
        "min(day_no)", "percentile(n, 0.5, bigint(1000 * recency) + 1)"
    ).first()
    if start_day is None:
        return literal_table(
            history.sparkSession, [], "area string, day_no int, forecast double"
        )
    city_pattern = Lookup(
        _fit_city_pattern(totals, median_count, start_day, cutoff_day, horizon),
        ["day_no"],
    )
    forecast_days_expr = (
        f"explode(sequence({cutoff_day + 1}, {cutoff_day + horizon})) AS day_no"
    )
    future_df = _area_shares(history, city_pattern, cutoff_day).selectExpr(
        "*", forecast_days_expr
    )
    return city_pattern.join(future_df, "inner").selectExpr(
        "area", "day_no", "share * expected AS forecast"
    )


def _recency_weight(cutoff_day: int, half_life: int) -> str:
    return f"pow(2, (day_no - {cutoff_day}) / {half_life})"


def _outlier_weight(ratio_expr: str) -> str:
    return f"least(1, pow({_OUTLIER_FACTOR} / ({ratio_expr}), 2))"


def _area_shares(
    history: DataFrame, city_pattern: Lookup, cutoff_day: int
) -> DataFrame:
    """Estimate each area's recency-weighted ``share`` of the pattern, using an initial estimate to detect outliers."""
    recency = _recency_weight(cutoff_day, _SHARE_HALF_LIFE_DAYS)
    city_total = scalar_aggregate(
        city_pattern.table.where(f"day_no <= {cutoff_day}"),
        f"sum({recency} * expected)",
    )
    return (
        city_pattern.join(history, "inner")
        .withColumn(
            "rough",
            expr(f"sum({recency} * n)").over(Window.partitionBy("area")) / city_total,
        )
        .withColumn("trust", expr(_outlier_weight("n / (rough * expected + 1)")))
        .groupBy("area")
        .agg(
            expr(f"sum({recency} * trust * n) AS total"),
            expr(f"sum({recency} * (1 - trust) * expected) AS doubted"),
        )
        .select("area", (col("total") / (city_total - col("doubted"))).alias("share"))
    )


def _fit_city_pattern(
    totals: DataFrame,
    median_count: float,
    start_day: int,
    cutoff_day: int,
    horizon: int,
) -> DataFrame:
    """Fit on days with reports and predict ``expected`` daily totals, up to scale, from `start_day` to the horizon."""
    terms = [f"double(weekday(day) = {weekday})" for weekday in range(1, 7)]
    # Offences of unknown date tend to be recorded on the first days of a month.
    terms += ["double(dayofmonth(day) = 1)", "double(dayofmonth(day) = 2)"]
    terms += [
        f"{trig_fn}({2 * math.pi * harmonic / _DAYS_PER_YEAR} * day_no)"
        for trig_fn in ("sin", "cos")
        for harmonic in (1, 2)
    ]
    # The trend flattens in the distant past, so a very old outlier date has no leverage on the fit.
    terms += [f"{_recency_weight(cutoff_day, _PATTERN_HALF_LIFE_DAYS)} - 1"]

    def with_features(days: DataFrame) -> DataFrame:
        with_date = days.withColumn("day", expr("date_from_unix_date(day_no)"))
        return with_date.withColumn(
            "features", array_to_vector(expr(f"array({', '.join(terms)})"))
        )

    outlier_weight = _outlier_weight(
        f"greatest(n / {median_count}D, {median_count}D / n)"
    )
    train_df = with_features(totals).selectExpr(
        "features", "double(n) AS label", f"recency * {outlier_weight} AS weight"
    )
    # The prior adds two median-count pseudo-observations per term, at -1 and +1, to regularise short histories.
    prior_vectors = [
        [sign * float(term == other) for other in terms]
        for term in terms
        for sign in (-1, 1)
    ]
    prior = literal_table(
        totals.sparkSession,
        [{"nudge": vector} for vector in prior_vectors],
        "nudge array<double>",
    )
    prior = prior.coalesce(1).select(
        array_to_vector(col("nudge")),
        lit(median_count),
        lit(_PRIOR_REPORTS / 2 / median_count),
    )
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", predictionCol="expected", tol=1e-3
    )
    model = regression.fit(checkpoint(train_df.union(prior)))
    calendar = totals.sparkSession.range(
        start_day, cutoff_day + horizon + 1
    ).selectExpr("int(id) AS day_no")
    return model.transform(with_features(calendar)).select("day_no", "expected")
