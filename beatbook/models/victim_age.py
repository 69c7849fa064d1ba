"""Impute missing victim ages, which are recorded as zero and bias mean ages downwards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit

from beatbook.functions.cases import has_known_sex
from beatbook.functions.dates import parse_day
from beatbook.models.features import TEST_YEAR
from beatbook.operators.skew import Lookup
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import checkpoint_and_measure, with_observation

YOUNGEST, OLDEST = 1, 110

# Each effect is fitted to the residuals of the previous ones. Struct keys make the joins null-safe.
_EFFECTS = {
    "premises": "struct(premis_cd)",
    "offence": "struct(crm_cd)",
    "both": "struct(premis_cd, crm_cd, vict_sex)",
}
# An effect estimated from this many reports is shrunk by half.
_SHRINKAGE = 10


def impute_victim_age(
    incidents: DataFrame, output: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return an ``estimated_age`` for every female or male victim outside the training set.

    The model is trained on victims of known age before `test_year`. It predicts their mean age plus effects
    for the premises, the offence and the premises-offence-sex interaction. Later victims with a
    ``known_age`` form the test set, whose error is published as ``error.json`` alongside the ``estimates``.
    Without training rows the estimates are null.
    """
    victims = (
        incidents.where(has_known_sex())
        .withColumn("day", parse_day())
        .selectExpr(
            "dr_no",
            f"IF(vict_age BETWEEN {YOUNGEST} AND {OLDEST}, vict_age, NULL) AS known_age",
            f"(known_age IS NOT NULL AND year(day) < {test_year}) IS TRUE AS trains",
            *(f"{key_expr} AS {name}_key" for name, key_expr in _EFFECTS.items()),
        )
    )
    mean_age, effect_lookups = _fit(victims.where("trains"))
    to_score = victims.where("NOT trains").withColumn(
        "mean_age", lit(mean_age).cast("double")
    )
    for lookup in effect_lookups:
        to_score = lookup.join(to_score)
    prediction_expr = " + ".join(
        ["mean_age", *(f"coalesce({name}_effect, 0)" for name in _EFFECTS)]
    )
    clamped_expr = f"least(greatest({prediction_expr}, {YOUNGEST}), {OLDEST})"
    estimates, observation = with_observation(
        to_score.withColumn(
            "estimated_age", expr(f"IF(mean_age IS NULL, NULL, {clamped_expr})")
        ),
        n_known="count(known_age)",
        mean_absolute_error="avg(abs(estimated_age - known_age))",
        mean_absolute_error_of_mean_age="avg(abs(mean_age - known_age))",
    )
    with VersionedOutput(incidents.sparkSession, output).publish() as folder:
        published = write_table(
            estimates.select("dr_no", "known_age", "estimated_age"),
            f"{folder}/estimates",
        )
        write_metrics(incidents.sparkSession, f"{folder}/error.json", observation.get)
    return published


def _fit(victims: DataFrame) -> tuple[float | None, list[Lookup]]:
    """Return the mean age and one lookup per effect, from a single pass that aggregates ages by the effect keys."""
    groups = victims.groupBy(*(f"{name}_key" for name in _EFFECTS))
    stats, mean_age = checkpoint_and_measure(
        groups.agg(expr("count(*) AS n"), expr("sum(known_age) AS ages")),
        "sum(ages) / sum(n)",
    )
    stats = stats.withColumn("unexplained", expr(f"ages - n * {mean_age or 0}D"))
    effect_lookups = []
    for name in _EFFECTS:
        key, effect = f"{name}_key", f"{name}_effect"
        window = Window.partitionBy(key)
        stats = stats.withColumn(
            effect,
            F.sum("unexplained").over(window) / (F.sum("n").over(window) + _SHRINKAGE),
        )
        effect_lookups.append(
            Lookup(stats.groupBy(key).agg(first(effect).alias(effect)), [key])
        )
        stats = stats.withColumn("unexplained", expr(f"unexplained - n * {effect}"))
    return mean_age, effect_lookups
