"""Predict offence codes from report features with naive Bayes, to detect misclassified reports.

The model is a table of counts per code and hashed feature, so it scales to any number of codes. Codes
are scored one block at a time, keeping a running best prediction and total evidence across blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    explode,
    expr,
    pmod,
    transform,
)

from beatbook.functions.cases import age_band
from beatbook.functions.codes import code_set
from beatbook.functions.dates import hour_of
from beatbook.models.features import TEST_YEAR, split_by_year, feature_tokens
from beatbook.operators.counting import count_by_keys
from beatbook.sources.outputs import VersionedOutput, write_table
from beatbook.sources.workspace import checkpoint, with_observation

_INPUTS = ("mocodes", "weapon_used_cd", "premis_cd", "time_occ", "vict_age", "vict_sex")
_N_FEATURES = 4096
# Every report has this extra feature, so its count equals the number of reports per code.
_BIAS_FEATURE = _N_FEATURES
_SMOOTHING = 0.02

# Each block's weight matrix takes 16 MB.
_CODES_PER_BLOCK = 512
_ROWS_PER_BATCH = 512


def suggest_crime_code(
    incidents: DataFrame, output: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train on dated reports before `test_year` and predict a ``suggested_cd`` and ``confidence`` for later ones.

    The only features are the method, weapon, premises, time and the victim's age and sex. Publishes the
    ``model``, the ``suggestions`` and their ``accuracy`` per recorded code. Without training data
    the model is empty and the suggestions are null.
    """
    train, test = split_by_year(incidents, test_year, "crm_cd", _INPUTS)
    counts = count_by_keys(
        train.select("crm_cd", explode(_hashed_features()).alias("feature")),
        "crm_cd",
        "feature",
    )
    counts, observation = with_observation(
        counts, n_codes=f"count_if(feature = {_BIAS_FEATURE})"
    )
    scored = test.select(
        "dr_no", "crm_cd", _hashed_features().alias("features")
    ).selectExpr(
        "*",
        "string(NULL) AS suggested_cd",
        "double('-inf') AS best",
        "double('-inf') AS total",
    )
    with VersionedOutput(incidents.sparkSession, output).publish() as folder:
        model = write_table(counts, f"{folder}/model")
        n_blocks = math.ceil(observation.get["n_codes"] / _CODES_PER_BLOCK)
        for block in range(n_blocks):
            counts = model.where(f"pmod(xxhash64(crm_cd), {n_blocks}) = {block}")
            scored = _score_code_block(checkpoint(scored) if block else scored, counts)
        confidence_expr = (
            "IF(suggested_cd IS NULL, NULL, least(exp(best - total), 1)) AS confidence"
        )
        scored = scored.selectExpr("dr_no", "crm_cd", "suggested_cd", confidence_expr)
        suggestions = write_table(scored, f"{folder}/suggestions")
        suggestions.groupBy("crm_cd").agg(
            expr("count(*) AS n"), expr("avg(int(suggested_cd <=> crm_cd)) AS accuracy")
        ).write.parquet(f"{folder}/accuracy")
    return suggestions


def _hashed_features() -> Column:
    tokens = feature_tokens(
        code_set(),
        weapon="weapon_used_cd",
        premises="premis_cd",
        hour=hour_of(),
        age=age_band(),
        sex="vict_sex",
    )
    return array_append(
        array_distinct(
            transform(tokens, lambda token: pmod(F.hash(token), _N_FEATURES))
        ),
        _BIAS_FEATURE,
    )


def _score_code_block(reports: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Update each report's ``suggested_cd``, its log-probability ``best`` and the running log-sum-exp ``total``."""
    table = block_counts.toArrow()
    codes = pc.unique(table["crm_cd"]).sort()
    counts = np.full((_N_FEATURES + 1, len(codes)), _SMOOTHING)
    counts[
        table["feature"].to_numpy(), pc.index_in(table["crm_cd"], codes).to_numpy()
    ] += table["n"].to_numpy()
    counts[:_BIAS_FEATURE] /= counts[:_BIAS_FEATURE].sum(axis=0)
    weights = reports.sparkSession.sparkContext.broadcast(np.log(counts))

    # Nested so that it is pickled by value and executors need not have this package installed.
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in (
                input_batch.slice(i, _ROWS_PER_BATCH)
                for i in range(0, len(input_batch), _ROWS_PER_BATCH)
            ):
                offsets = batch["features"].offsets.to_numpy()[:-1]
                scores = np.add.reduceat(
                    weights.value[batch["features"].flatten().to_numpy()],
                    offsets - offsets[0],
                )
                block_max = scores.max(axis=1)
                running_max = batch["best"].to_numpy()
                suggested = pc.if_else(
                    block_max > running_max,
                    codes.take(scores.argmax(axis=1)),
                    batch["suggested_cd"],
                )
                total = np.logaddexp(
                    batch["total"].to_numpy(),
                    block_max + np.log(np.exp(scores - block_max[:, None]).sum(axis=1)),
                )
                updated_columns = [
                    *batch.columns[:-3],
                    suggested,
                    np.maximum(block_max, running_max),
                    total,
                ]
                yield pa.record_batch(updated_columns, batch.schema.names)

    return reports.mapInArrow(score_partition, reports.schema)
