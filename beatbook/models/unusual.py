"""Detect reports that are anomalous for their offence code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, expr, posexplode

from beatbook.functions.cases import age_band
from beatbook.functions.codes import code_set
from beatbook.operators.counting import count_by_keys, total_over_keys
from beatbook.operators.skew import Lookup
from beatbook.sources.outputs import publish_table

# Only the last aspect can have multiple values per report.
ASPECTS = ("offence", "time", "premises", "weapon", "victim", "method")

# Pseudo-count, in reports, that shrinks an offence's distribution towards the global distribution.
_PRIOR_WEIGHT = 20


def detect_unusual_reports(incidents: DataFrame, output: str) -> DataFrame:
    """Fit and publish the surprisal model, then score every report against it."""
    return score_reports(
        incidents, publish_table(fit_surprisal_model(incidents), output)
    )


def fit_surprisal_model(incidents: DataFrame) -> DataFrame:
    """Compute ``surprise`` per offence code, aspect and value: its surprisal in bits minus the offence's mean.

    Probabilities are leave-one-out estimates, so an outlier does not inflate its own probability. They
    are smoothed towards the global distribution to handle offences with few reports.
    """
    counts = count_by_keys(_explode_aspects(incidents), "given", "aspect", "value")
    window = Window.partitionBy("given", "aspect")
    prior = total_over_keys("aspect", "value") / total_over_keys("aspect")
    return (
        counts.withColumns({"in_general": prior, "n_alike": F.sum("n").over(window)})
        .withColumn(
            "bits",
            expr(
                f"-log2((n - 1 + {_PRIOR_WEIGHT} * in_general) / (n_alike - 1 + {_PRIOR_WEIGHT}))"
            ),
        )
        .withColumn("usual_bits", expr("sum(bits * n / n_alike)").over(window))
        .selectExpr(*counts.columns, "bits - usual_bits AS surprise")
    )


def score_reports(incidents: DataFrame, model: DataFrame) -> DataFrame:
    """Return the mean surprisal of each aspect, their sum as ``score`` and the ``oddest_aspect`` per report number.

    A typical report scores about 0, and each additional bit means the report is half as likely.
    """
    joined = Lookup(model.drop("n"), ["given", "aspect", "value"]).join(
        _explode_aspects(incidents)
    )
    aspect_exprs = (
        f"coalesce(avg(IF(aspect = {index}, surprise, NULL)), 0) AS {name}"
        for index, name in enumerate(ASPECTS)
    )
    structs = ", ".join(
        f"named_struct('bits', {name}, 'aspect', '{name}')" for name in ASPECTS
    )
    return (
        joined.groupBy("dr_no")
        .agg(*map(expr, aspect_exprs))
        .selectExpr(
            "dr_no",
            f"{' + '.join(ASPECTS)} AS score",
            f"greatest({structs}).aspect AS oddest_aspect",
            *ASPECTS,
        )
    )


def _explode_aspects(incidents: DataFrame) -> DataFrame:
    """Explode to one row per report and value, with the aspect index and the conditioning offence code (``given``)."""
    single_values = array(
        "crm_cd",
        expr("string(time_occ DIV 300)"),
        "premis_cd",
        "weapon_used_cd",
        concat_ws(" ", "vict_sex", age_band()),
    )
    values = posexplode(concat(single_values, code_set())).alias("place", "value")
    return incidents.select("dr_no", "crm_cd", values).selectExpr(
        "dr_no",
        "IF(place = 0, '', coalesce(crm_cd, '')) AS given",
        f"least(place, {len(ASPECTS) - 1}) AS aspect",
        "coalesce(value, '') AS value",
    )
