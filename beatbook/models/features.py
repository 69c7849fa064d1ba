"""Shared model utilities: time-based train/test split and categorical feature encoding."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, concat_ws, lit, unwrap_udt

from beatbook.operators.once import filter_with_day
from beatbook.operators.skew import ensure_parallelism

# Incidents that occurred before this year form the training set; those from this year on form the test set.
TEST_YEAR = 2023


def split_by_year(
    incidents: DataFrame, test_year: int, target_col: str, input_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split dated reports with a non-null target into train (before `test_year`) and test sets.

    Only ``dr_no``, ``day``, `target_col` and `input_cols` are kept.
    """
    reports = filter_with_day(incidents.where(f"{target_col} IS NOT NULL")).select(
        "dr_no", "day", target_col, *input_cols
    )
    train_df = reports.where(f"year(day) < {test_year}")
    test_df = reports.where(f"year(day) >= {test_year}")
    # Reports are usually stored chronologically, which concentrates the test set in a few partitions.
    return ensure_parallelism(train_df), ensure_parallelism(test_df, per_core=4)


def feature_tokens(*token_arrays: Column, **categories: Column | str) -> Column:
    """Build an array of ``name=value`` tokens, one per category, followed by `token_arrays`. Null counts as a value."""
    return concat(
        array(
            *(concat_ws("=", lit(name), value) for name, value in categories.items())
        ),
        *token_arrays,
    )


def build_feature_hasher(bits: int) -> HashingTF:
    """Build a hasher from ``tokens`` to ``features``. Hashing keeps the model size fixed and handles unseen values."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=2**bits, binary=True
    )


def class_probabilities() -> Column:
    """Return a classifier's dense ``probability`` vector as an array, avoiding a per-row conversion."""
    return unwrap_udt("probability")["values"]


def save_and_load(stages: list[Transformer], path: str) -> PipelineModel:
    """Save and reload the pipeline, so this run scores with the same model that later runs will load."""
    PipelineModel(stages).save(path)
    return PipelineModel.load(path)
