"""Predict case clearance probability with logistic regression on features known at report time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, floor, greatest, lit, log2

from beatbook.functions.cases import age_band, is_cleared
from beatbook.functions.codes import code_set
from beatbook.functions.dates import parse_day
from beatbook.models.features import (
    TEST_YEAR,
    class_probabilities,
    build_feature_hasher,
    save_and_load,
    split_by_year,
    feature_tokens,
)
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import checkpoint_and_measure

_INPUTS = (
    "date_rptd",
    "mocodes",
    "crm_cd",
    "area",
    "premis_cd",
    "weapon_used_cd",
    "vict_age",
)
_FEATURE_BITS = 14
# L2 penalty in units of reports: a value seen about this many times has its coefficient shrunk by half.
_L2_PENALTY = 5
# Number of probability bins used to compute the ROC curve.
_ROC_STEPS = 10_000


def predict_clearance(
    incidents: DataFrame, output: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train on cases dated before `test_year` and predict each later case's ``probability`` of being ``cleared``.

    Publishes ``model``, ``scores`` and ``quality.json``. Victim descent is deliberately excluded from
    the features. If the training set is empty, no model is saved and every probability is 0.5.
    """
    train_df, test_df = map(
        _tokenize_cases, split_by_year(incidents, test_year, "status", _INPUTS)
    )
    hasher = build_feature_hasher(_FEATURE_BITS)
    examples = hasher.transform(train_df).selectExpr(
        "features", "double(cleared) AS label"
    )
    examples, n_training = checkpoint_and_measure(examples, "count(*)")
    with VersionedOutput(incidents.sparkSession, output).publish() as folder:
        if n_training:
            model = save_and_load(
                [hasher, _fit(examples, n_training)], f"{folder}/model"
            )
            predictions = model.transform(test_df).withColumn(
                "probability", class_probabilities()[1]
            )
        else:
            predictions = test_df.withColumn("probability", lit(0.5))
        scores = write_table(
            predictions.select("dr_no", "cleared", "probability"), f"{folder}/scores"
        )
        write_metrics(
            scores.sparkSession,
            f"{folder}/quality.json",
            {"n_training": n_training, **_evaluation_metrics(scores)},
        )
    return scores


def _tokenize_cases(cases: DataFrame) -> DataFrame:
    delay_days = greatest(datediff(parse_day("date_rptd"), "day"), lit(0))
    tokens = feature_tokens(
        code_set(),
        offence="crm_cd",
        area="area",
        premises="premis_cd",
        weapon="weapon_used_cd",
        age=age_band(),
        delay=floor(log2(delay_days + 1)),
    )
    return cases.select("dr_no", is_cleared().alias("cleared"), tokens.alias("tokens"))


def _fit(examples: DataFrame, n_examples: int) -> LogisticRegressionModel:
    return LogisticRegression(
        family="binomial",
        regParam=_L2_PENALTY / n_examples,
        standardization=False,
        maxIter=20,
        rawPredictionCol="",
    ).fit(examples)


def _evaluation_metrics(scores: DataFrame) -> dict:
    """Compute ROC AUC and the Brier score from a histogram of the predicted probabilities."""
    histogram = scores.groupBy(expr(f"floor(probability * {_ROC_STEPS}) AS step")).agg(
        expr("count_if(cleared) AS cleared"),
        expr("count_if(NOT cleared) AS open"),
        expr("sum(pow(probability - int(cleared), 2)) AS squared_error"),
    )
    return (
        histogram.withColumn("open_so_far", F.sum("open").over(Window.orderBy("step")))
        .selectExpr(
            "coalesce(sum(cleared + open), 0) AS n_scored",
            "try_divide(sum(cleared * (open_so_far - open / 2)), double(sum(cleared)) * sum(open)) AS area_under_roc",
            "sum(squared_error) / sum(cleared + open) AS brier_score",
        )
        .first()
        .asDict()
    )
