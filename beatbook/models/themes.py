"""Find recurring themes in modus operandi codes using a topic model.

A report has too few codes to estimate its theme mixture and the themes jointly, so the themes are
learnt from code co-occurrence counts, as in the biterm topic model (Yan, Guo, Lan and Cheng, 2013).
One pass counts the pairs, and each training round is a pass over those counts. All observed codes are
used, even those missing from the lookup table. Codes are hashed to buckets (slots) to bound the model size.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    pmod,
    row_number,
    transform,
)

from beatbook.functions.codes import code_set
from beatbook.methods.combinations import pair_counts
from beatbook.operators.counting import total_over_keys
from beatbook.operators.skew import ensure_parallelism
from beatbook.sources.outputs import publish_table
from beatbook.sources.workspace import checkpoint

_NUM_HASH_BUCKETS = 1 << 18
_MAX_ROUNDS = 60
_STEPS_PER_ROUND = 30
_BATCHES_PER_CHUNK = 25
# Training has converged once a round moves less than this fraction of the total weight between themes.
_TOLERANCE = 0.01
# Gives every code a non-zero probability in every theme.
_SMOOTHING = 1e-3
_INFERENCE_STEPS = 5
# Pseudo-count, in codes, that shrinks a report's mixture towards the global mixture.
_PRIOR_WEIGHT = 0.5
_CODES_IN_LABEL = 3


@dataclass(frozen=True)
class ThemeModel:
    """The sorted hash buckets in use (``slots``) and a bucket-by-theme matrix of expected counts (``weights``)."""

    slots: np.ndarray
    weights: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each theme's share of the total weight, or uniform shares if the model is empty."""
        totals = (
            self.weights.sum(axis=0)
            if len(self.slots)
            else np.ones(self.weights.shape[1])
        )
        return totals / totals.sum()

    def probabilities(self) -> np.ndarray:
        """Return the probability of each slot given each theme."""
        return self.weights / self.weights.sum(axis=0)


def assign_mo_themes(
    incidents: DataFrame, mo_codes: DataFrame, output: str, k: int = 12, seed: int = 0
) -> DataFrame:
    """Return each report's mixture of k themes (``share_0`` and so on), its dominant ``theme`` and that theme's label.

    Themes are numbered by descending share and labelled with the descriptions of their top codes, falling
    back to the code itself if it has no description. A report without codes gets the global mixture and a
    null theme. Publishes each theme's code weights.
    """
    counts = checkpoint(
        pair_counts(incidents).select(
            "*", _hash_bucket("code_a").alias("a"), _hash_bucket("code_b").alias("b")
        )
    )
    codes = counts.where("code_a = code_b").selectExpr(
        "code_a AS mo_code", "a AS slot", "n"
    )
    slots = np.sort(codes.select("slot").distinct().toArrow()["slot"].to_numpy())
    model = fit_themes(
        counts.where("code_a < code_b").select("a", "b", "n"), slots, k, seed
    )

    code_weights = (
        codes.withColumn("share_of_slot", col("n") / total_over_keys("slot"))
        .join(_themes_to_dataframe(incidents.sparkSession, model), "slot")
        .join(mo_codes, "mo_code", "left")
        .selectExpr(
            "theme",
            "theme_share",
            "mo_code",
            "mo_desc",
            "probability * share_of_slot AS weight",
        )
    )
    share_exprs = (f"mix[{theme}] AS share_{theme}" for theme in range(k))
    return (
        infer_theme_mixtures(incidents, model)
        .withColumn(
            "theme",
            expr("IF(n_codes > 0, int(array_position(mix, array_max(mix))) - 1, NULL)"),
        )
        .join(
            broadcast(_build_theme_labels(publish_table(code_weights, output))),
            "theme",
            "left",
        )
        .selectExpr("dr_no", "n_codes", "theme", "theme_label", *share_exprs)
    )


def fit_themes(
    pairs: DataFrame, slots: np.ndarray, k: int, seed: int = 0
) -> ThemeModel:
    """Fit k themes to the co-occurrence counts ``n`` of slots ``a`` and ``b`` by expectation maximisation (EM)."""
    model = ThemeModel(
        slots, np.random.default_rng(seed).gamma(1, size=(len(slots), k))
    )
    for _ in range(_MAX_ROUNDS if len(slots) else 0):
        previous = model
        model = _run_em_round(model, pairs)
        if (
            np.abs(model.weights - previous.weights).sum()
            < 2 * _TOLERANCE * model.weights.sum()
        ):
            break
    return ThemeModel(slots, model.weights[:, np.argsort(-model.shares())])


def infer_theme_mixtures(incidents: DataFrame, model: ThemeModel) -> DataFrame:
    """Return each report's number of in-vocabulary codes and its inferred theme mixture (``mix``)."""
    slots = pa.array(model.slots, pa.int32())
    shares = model.shares()
    probabilities = model.probabilities()

    # Nested so that it is pickled by value and executors need not have this package installed.
    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_indices = pc.index_in(batch["slots"].flatten(), slots)
            report_indices = (
                pc.list_parent_indices(batch["slots"])
                .filter(slot_indices.is_valid())
                .to_numpy()
            )
            likelihoods = probabilities[slot_indices.drop_null().to_numpy()]
            n_codes = np.bincount(report_indices, minlength=len(batch))
            with_codes, offsets = np.unique(report_indices, return_index=True)
            mixtures = np.tile(shares, (len(batch), 1))
            for _ in range(_INFERENCE_STEPS):
                responsibilities = likelihoods * mixtures[report_indices]
                responsibilities = np.add.reduceat(
                    responsibilities / responsibilities.sum(axis=1, keepdims=True),
                    offsets,
                )
                mixtures[with_codes] = (responsibilities + _PRIOR_WEIGHT * shares) / (
                    n_codes[with_codes, None] + _PRIOR_WEIGHT
                )
            mixture_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(shares), mixtures.ravel()
            )
            yield pa.record_batch(
                {
                    "dr_no": batch["dr_no"],
                    "n_codes": n_codes.astype(np.int32),
                    "mix": mixture_lists,
                }
            )

    reports = ensure_parallelism(incidents.select("dr_no", "mocodes"))
    reports = reports.select(
        "dr_no", transform(code_set(), _hash_bucket).alias("slots")
    )
    return reports.mapInArrow(
        infer_partition, "dr_no string, n_codes int, mix array<double>"
    )


def _hash_bucket(code: Column | str) -> Column:
    return pmod(F.hash(code), _NUM_HASH_BUCKETS)


def _run_em_round(model: ThemeModel, pairs: DataFrame) -> ThemeModel:
    """Run one EM round: split each pair's count across themes by responsibility, then sum per slot.

    Each task iterates on its own pairs, holding fixed the other tasks' contribution to each slot's weights.
    """
    slots, weights = model.slots, model.weights
    columns = [f"theme_{theme}" for theme in range(weights.shape[1])]

    def run_local_em(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, itertools.batched(batches, _BATCHES_PER_CHUNK)
        ):
            a, b, n = (column.to_numpy() for column in chunk.columns)
            rows, (a, b) = np.unique(
                np.searchsorted(slots, [a, b]), return_inverse=True
            )
            local_weights = np.ascontiguousarray(weights[rows].T)
            local_share = (
                np.bincount(a, n, len(rows)) + np.bincount(b, n, len(rows))
            ) / local_weights.sum(axis=0)
            fixed_weights = local_weights * np.maximum(1 - local_share, 0) + _SMOOTHING
            other_slot_totals = weights.sum(axis=0) - local_weights.sum(axis=1)
            for _ in range(_STEPS_PER_ROUND):
                scaled = (
                    local_weights
                    / np.sqrt(local_weights.sum(axis=1) + other_slot_totals)[:, None]
                )
                responsibilities = scaled.take(a, axis=1) * scaled.take(b, axis=1)
                responsibilities *= n / responsibilities.sum(axis=0)
                local_counts = np.array(
                    [
                        np.bincount(a, r, len(rows)) + np.bincount(b, r, len(rows))
                        for r in responsibilities
                    ]
                )
                local_weights = fixed_weights + local_counts
            yield pa.record_batch([rows, *local_counts], ["row", *columns])

    partial_sums = pairs.mapInArrow(
        run_local_em, ", ".join(["row bigint", *(f"{name} double" for name in columns)])
    )
    rows, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("row").sum(*columns).toArrow().columns
    )
    updated_weights = np.full(weights.shape, _SMOOTHING)
    updated_weights[rows] += np.column_stack(sums)
    return ThemeModel(slots, updated_weights)


def _themes_to_dataframe(spark: SparkSession, model: ThemeModel) -> DataFrame:
    rows, theme_ids = np.indices(model.weights.shape, np.int32).reshape(2, -1)
    columns = {
        "slot": model.slots[rows],
        "theme": theme_ids,
        "theme_share": model.shares()[theme_ids],
    }
    return spark.createDataFrame(
        pa.table(columns | {"probability": model.probabilities().ravel()})
    )


def _build_theme_labels(code_weights: DataFrame) -> DataFrame:
    """Return one row per theme, with a label built from its highest-weighted codes."""
    rank = row_number().over(
        Window.partitionBy("theme").orderBy(desc("weight"), "mo_code")
    )
    top_codes = code_weights.withColumn("place", rank).where(
        f"place <= {_CODES_IN_LABEL}"
    )
    label_expr = "listagg(coalesce(mo_desc, mo_code), '; ') WITHIN GROUP (ORDER BY place) AS theme_label"
    return top_codes.groupBy("theme").agg(expr(label_expr))
