"""Test that models beat their holdout baselines, avoid data leakage, and handle edge-case rows."""

import json
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, year

from beatbook.functions.dates import parse_day
from beatbook.models import (
    clearance,
    daily_forecast,
    hot_cells,
    jobs,
    offence_code,
    patrol,
    peer_groups,
    themes,
    unusual,
    victim_age,
)
from beatbook.schema import CRIME_CODES, MO_CODES
from beatbook.sources.tables import literal_table, read_incidents
from tests.helpers import (
    assert_same_rows,
    make_incidents_df,
    read_reference_reports,
    report,
    run_sql,
    collect_tuples,
)


def read_metrics(output_dir: Path, filename: str) -> dict:
    return json.loads((output_dir / "version=000001" / filename).read_text())


def split(reports: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return reports[reports.day.dt.year < 2023], reports[reports.day.dt.year >= 2023]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_clearance_model_beats_offence_rate_baseline(spark, data_dir, tmp_path):
    cases = read_reference_reports(data_dir).dropna(subset="status")
    train, holdout = split(cases.assign(cleared=cases.status.isin(["CA", "CO"])))
    baseline_rates = holdout.crm_cd.map(train.groupby("crm_cd").cleared.mean()).fillna(
        train.cleared.mean()
    )
    scores = jobs.predict_clearance(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(zip(scores.dr_no, scores.cleared)) == sorted(
        zip(holdout.dr_no, holdout.cleared)
    )
    auc = area_under_roc(scores.cleared, scores.probability)
    assert auc >= area_under_roc(holdout.cleared, baseline_rates) + 0.02
    assert read_metrics(tmp_path, "quality.json")["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )


def test_suggested_codes_triple_majority_class_accuracy(spark, data_dir, tmp_path):
    train, holdout = split(read_reference_reports(data_dir).dropna(subset="crm_cd"))
    result = jobs.suggest_crime_code(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(result.dr_no) == sorted(holdout.dr_no)
    assert set(result.suggested_cd) <= set(train.crm_cd)
    is_correct = result.suggested_cd == result.crm_cd
    assert is_correct.sum() >= 3 * (holdout.crm_cd == train.crm_cd.mode()[0]).sum()
    accuracy_rows = spark.read.parquet(
        str(tmp_path / "version=000001" / "accuracy")
    ).collect()
    assert {row.crm_cd: row.accuracy for row in accuracy_rows} == pytest.approx(
        is_correct.groupby(result.crm_cd).mean().to_dict()
    )


def test_age_imputation_beats_median_baseline(spark, data_dir, tmp_path):
    victims = read_reference_reports(data_dir).dropna(subset="sex")
    train, _ = split(victims[victims.vict_age.between(1, 110)])
    result = jobs.impute_victim_age(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(result.dr_no) == sorted(victims.drop(train.index).dr_no)
    mae = (result.estimated_age - result.known_age).abs().mean()
    assert mae <= 0.93 * (train.vict_age.median() - result.known_age).abs().mean()
    assert read_metrics(tmp_path, "error.json")["mean_absolute_error"] == pytest.approx(
        mae
    )


@pytest.mark.parametrize(("scale", "allowance"), [("sf0.01", 1.1), ("sf0.1", 1)])
def test_daily_forecast_is_competitive_with_seasonal_naive_baseline(
    spark, data_root, tmp_path, scale, allowance
):
    counts = read_reference_reports(data_root / scale).groupby(["area", "day"]).size()
    result = jobs.forecast_daily_area_counts(
        spark, str(data_root / scale), str(tmp_path)
    ).toPandas()
    days = pd.to_datetime(result.day)
    assert (days.max(), len(result)) == (
        counts.index.levels[1].max(),
        28 * len(counts.index.levels[0]),
    )
    assert list(result.actual) == [counts.get(key, 0) for key in zip(result.area, days)]
    same_weekday = days - pd.to_timedelta(
        ((days - days.min()).dt.days // 7 + 1) * 7, unit="D"
    )
    baseline_mae = (
        (result.actual - [counts.get(key, 0) for key in zip(result.area, same_weekday)])
        .abs()
        .mean()
    )
    assert (result.forecast - result.actual).abs().mean() < allowance * baseline_mae
    assert read_metrics(tmp_path, "error.json")[
        "mean_absolute_error_of_repeated_week"
    ] == pytest.approx(baseline_mae)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_hot_cell_forecast_is_competitive_with_prior_year_baseline(
    spark, data_root, tmp_path, scale
):
    reports = (
        read_reference_reports(data_root / scale).dropna(subset="day").query("located")
    )
    reports = reports.assign(
        cell_y=np.floor(256 * reports.lat), cell_x=np.floor(256 * reports.lon)
    )
    age_days = (reports.day.max() - reports.day).dt.days
    holdout_counts = reports[age_days < 90].groupby(["cell_y", "cell_x"]).size()
    prior_year_counts = (
        reports[age_days.between(90, 454)].groupby(["cell_y", "cell_x"]).size()
    )

    result = jobs.forecast_hot_cells(
        spark, str(data_root / scale), str(tmp_path)
    ).toPandas()
    result = result.sort_values(
        ["risk", "cell_y", "cell_x"], ascending=[False, True, True]
    )
    n_flagged = math.ceil(len(result) / 20)
    assert len(result) == reports[age_days >= 90].groupby(["cell_y", "cell_x"]).ngroups
    assert list(result.actual) == [
        holdout_counts.get(cell, 0) for cell in zip(result.cell_y, result.cell_x)
    ]
    assert list(result.flagged) == [rank < n_flagged for rank in range(len(result))]
    n_hits = result.actual[result.flagged].sum()
    assert (
        n_hits
        >= 0.9
        * holdout_counts.reindex(prior_year_counts.nlargest(n_flagged).index).sum()
    )
    assert read_metrics(tmp_path, "quality.json")[
        "share_in_flagged_cells"
    ] == pytest.approx(n_hits / holdout_counts.sum())


@pytest.mark.parametrize(
    ("model", "estimate", "hidden"),
    [
        (
            clearance.predict_clearance,
            "probability",
            {"status": "'CA'", "status_desc": "'?'", "vict_descent": "'?'"},
        ),
        (
            offence_code.suggest_crime_code,
            "confidence",
            {"crm_cd": "'1'", "crm_cd_desc": "'?'", "crm_cd_1": "'1'"},
        ),
        (victim_age.impute_victim_age, "estimated_age", {"vict_age": "99"}),
    ],
)
def test_predictions_have_no_label_leakage(
    spark, awkward_dir, tmp_path, model, estimate, hidden
):
    incidents = read_incidents(spark, awkward_dir).withColumn(
        "scored", year(parse_day()) >= 2023
    )
    masked_incidents = incidents.withColumns(
        {
            name: expr(f"IF(scored AND {name} IS NOT NULL, {value}, {name})")
            for name, value in hidden.items()
        }
    )
    before, after = (
        sorted(model(df, str(tmp_path)).toPandas()[estimate])
        for df in (incidents, masked_incidents)
    )
    assert len(before) > 0
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("model", "estimate"),
    [
        (daily_forecast.forecast_daily_area_counts, "forecast"),
        (hot_cells.forecast_hot_cells, "risk"),
    ],
)
def test_forecasts_do_not_depend_on_holdout_period(
    spark, awkward_dir, tmp_path, model, estimate
):
    def predict(holdout_rows: list[dict]) -> list[float]:
        incidents = read_incidents(spark, awkward_dir).union(
            make_incidents_df(spark, holdout_rows)
        )
        return sorted(model(incidents, str(tmp_path)).toPandas()[estimate])

    low_volume_predictions = predict([report(date_occ="6/1/2023")])
    assert min(low_volume_predictions) >= 0
    high_volume_predictions = predict(
        [report(date_occ="6/1/2023"), report(date_occ="5/20/2023", area="99", lat=5)]
        * 99
    )
    assert high_volume_predictions == pytest.approx(low_volume_predictions)


@pytest.mark.parametrize(
    "earlier", [[], [report()]], ids=["no training rows", "one training row"]
)
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, earlier):
    unseen = report(
        date_occ="1/1/2024",
        date_rptd=None,
        crm_cd="new",
        area=None,
        vict_age=None,
        mocodes="new",
    )
    incidents = make_incidents_df(spark, [*earlier, unseen])
    output_dir = str(tmp_path)
    assert (
        0 <= clearance.predict_clearance(incidents, output_dir).first().probability <= 1
    )
    suggestion = offence_code.suggest_crime_code(incidents, output_dir).first()
    assert (suggestion.suggested_cd, suggestion.confidence) == (
        ("310", 1) if earlier else (None, None)
    )
    assert victim_age.impute_victim_age(
        incidents, output_dir
    ).first().estimated_age == (30 if earlier else None)

    incidents = make_incidents_df(spark, [*earlier, report(date_occ="1/29/2021")])
    forecasts = (
        daily_forecast.forecast_daily_area_counts(incidents, output_dir)
        .toPandas()
        .forecast
    )
    assert len(forecasts) == 28 * len(earlier)
    assert forecasts.between(0, 2).all()
    assert hot_cells.forecast_hot_cells(
        incidents, output_dir, horizon=28
    ).count() == len(earlier)


def test_peer_groups_converge_around_centroids(spark, any_dir):
    query = (
        "SELECT rpt_dist_no, category FROM incidents JOIN crime_codes USING (crm_cd)"
    )
    district_categories = run_sql(any_dir, query).to_pandas().dropna()
    counts = pd.crosstab(district_categories.rpt_dist_no, district_categories.category)
    counts = counts[counts.sum(axis=1) >= 10]
    result = (
        jobs.cluster_district_profiles(spark, any_dir)
        .toPandas()
        .set_index("rpt_dist_no")
        .sort_index()
    )
    assert result.n.to_dict() == counts.sum(axis=1).to_dict()
    if result.empty:
        return

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.cluster).mean()
    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.distance) == pytest.approx(
        distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_patrol_centres_match_reference_k_medians(spark, any_dir):
    reports = read_reference_reports(any_dir).dropna(subset="area").query("located")
    scaled = reports[["lat", "lon"]].to_numpy() * 10_000
    points = np.trunc(scaled + np.copysign(0.5, scaled)).astype(int)
    areas, assignments = np.unique(reports.area, return_inverse=True)
    centres = np.zeros((len(areas), 2), int)
    for _ in range(11 if len(areas) else 0):
        for cluster in set(assignments):
            cluster_coords = np.sort(points[assignments == cluster], axis=0)
            centres[cluster] = cluster_coords[(len(cluster_coords) - 1) // 2]
        distances = np.abs(points[:, None] - centres).sum(axis=2)
        assignments = distances.argmin(axis=1)
    assert sorted(collect_tuples(jobs.patrol_centres(spark, any_dir))) == [
        (
            area,
            *centres[cluster],
            (assignments == cluster).sum(),
            distances[assignments == cluster, cluster].sum(),
        )
        for cluster, area in enumerate(areas)
    ]


def test_hourly_load_matches_iterative_proportional_fitting(spark, any_dir):
    reports = (
        read_reference_reports(any_dir)
        .dropna(subset=["day", "rpt_dist_no"])
        .query("0 <= time_occ <= 2399")
    )
    districts, district_indices = np.unique(reports.rpt_dist_no, return_inverse=True)
    counts = np.zeros((len(districts), 7, 24))
    np.add.at(
        counts, (district_indices, reports.day.dt.weekday, reports.hour.astype(int)), 1
    )
    expected = np.ones_like(counts)
    for axis in [2, 1, 0] * 10:
        expected *= counts.sum(axis, keepdims=True) / np.maximum(
            expected.sum(axis, keepdims=True), 1e-300
        )

    result = (
        jobs.expected_hourly_load(spark, any_dir)
        .toPandas()
        .sort_values(["rpt_dist_no", "weekday", "hour"])
    )
    grid = [
        (district, weekday, hour)
        for district in districts
        for weekday in range(1, 8)
        for hour in range(24)
    ]
    assert list(zip(result.rpt_dist_no, result.weekday, result.hour)) == grid
    np.testing.assert_array_equal(result.n, counts.ravel())
    np.testing.assert_allclose(result.expected, expected.ravel(), rtol=1e-9)


def test_themes_recover_synthetic_code_groups(spark, tmp_path):
    rng = random.Random(6)
    groups = {name: [f"{name}{i}" for i in range(6)] for name in "abc"}
    mo_code_rows = [
        {"mo_code": code, "mo_desc": f"kind {name}"}
        for name, codes in groups.items()
        for code in codes
    ]
    rows = [
        report(dr_no=name, mocodes=" ".join(rng.sample(groups[name], 3)))
        for name in "aaabbc" * 40
    ]
    rows += [
        report(dr_no="mixed", mocodes="a0 a1  c0 c1 c1"),
        report(dr_no="none"),
        report(dr_no="none", mocodes=" "),
    ]
    rows += [
        report(dr_no="with unlisted", mocodes="b0 b1 zz"),
        report(dr_no="unlisted", mocodes="zz"),
    ]
    mixtures = themes.assign_mo_themes(
        make_incidents_df(spark, rows),
        literal_table(spark, mo_code_rows, MO_CODES),
        str(tmp_path),
        k=3,
    )
    result = mixtures.toPandas().set_index("dr_no")

    np.testing.assert_allclose(
        result.filter(like="share_").sum(axis=1), np.ones(len(rows))
    )
    for theme, name in enumerate(groups):
        assert set(zip(result.theme[name], result.theme_label[name])) == {
            (theme, "; ".join([f"kind {name}"] * 3))
        }
    assert [result.share_0["mixed"], result.share_2["mixed"]] == pytest.approx(
        [0.5, 0.5], abs=0.1
    )
    assert result.theme["none"].isna().all()
    assert result.theme["unlisted"] == 1


def test_rare_combinations_of_common_values_score_as_anomalies(spark, tmp_path):
    templates = [
        {
            "crm_cd": "fraud",
            "premis_cd": "bank",
            "weapon_used_cd": None,
            "mocodes": "1 2",
        },
        {
            "crm_cd": "robbery",
            "premis_cd": "street",
            "weapon_used_cd": "gun",
            "mocodes": "3 4",
        },
    ]
    rows = [report(dr_no=str(i), **templates[i % 2]) for i in range(200)]
    rows += [
        report(dr_no="armed fraud", **templates[0] | {"weapon_used_cd": "gun"}),
        rows[0],
    ]
    rows += [report(dr_no="odd method", **templates[1] | {"mocodes": "1"})]
    scores = (
        unusual.detect_unusual_reports(make_incidents_df(spark, rows), str(tmp_path))
        .orderBy(desc("score"))
        .collect()
    )
    assert {row.dr_no: row.oddest_aspect for row in scores[:2]} == {
        "armed fraud": "weapon",
        "odd method": "method",
    }
    assert len(scores) == 202
    assert all(abs(row.score) < 0.5 for row in scores[2:])


def test_every_report_has_theme_mixture_and_anomaly_score(spark, any_dir):
    report_numbers = read_reference_reports(any_dir).dr_no
    mixtures = jobs.mo_themes(spark, any_dir).toPandas()
    scores = jobs.unusual_reports(spark, any_dir).toPandas()
    assert (sorted(mixtures.dr_no), sorted(scores.dr_no)) == (
        sorted(report_numbers),
        sorted(set(report_numbers)),
    )
    np.testing.assert_allclose(mixtures.filter(like="share_").sum(axis=1), 1)
    assert np.isfinite(scores.score).all()


@pytest.mark.parametrize(
    "job", [jobs.impute_victim_age, jobs.unusual_reports, jobs.forecast_hot_cells]
)
def test_large_data_code_paths_give_same_predictions(spark, awkward_dir, request, job):
    expected = job(spark, awkward_dir).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(job(spark, awkward_dir), expected)


def test_code_suggestion_handles_high_cardinality_labels(spark, tmp_path):
    rows = [
        report(
            date_occ=day,
            crm_cd=str(code),
            premis_cd=str(code),
            mocodes=f"a{code} b{code}",
        )
        for code in range(1200)
        for day in ("1/1/2021", "1/1/2023")
    ]
    result = offence_code.suggest_crime_code(
        make_incidents_df(spark, rows), str(tmp_path)
    ).toPandas()
    assert len(result) == 1200
    assert (result.suggested_cd == result.crm_cd).all() and result.confidence.between(
        0.5, 1
    ).all()


def test_forecast_uses_full_history_and_is_robust_to_spikes(spark, tmp_path):
    def forecast(rows: list[dict]) -> np.ndarray:
        result = daily_forecast.forecast_daily_area_counts(
            make_incidents_df(spark, rows), str(tmp_path)
        )
        return result.orderBy("day").toPandas().forecast.to_numpy()

    constant_rate_rows = [
        report(date_occ=f"{day:%m/%d/%Y}")
        for day in pd.date_range("2021-01-01", "2021-12-31")
    ] * 4
    baseline = forecast(constant_rate_rows)
    assert baseline == pytest.approx(4, rel=0.01)
    assert forecast(
        [*constant_rate_rows, *[report(date_occ="6/6/2015")] * 10]
    ) != pytest.approx(baseline, rel=1e-4)
    assert forecast(
        [*constant_rate_rows, *[report(date_occ="11/30/2021")] * 2000]
    ) == pytest.approx(baseline, rel=0.15)


def test_themes_handle_large_vocabulary_with_unknown_codes(spark, tmp_path):
    rows = [report(mocodes=f"{n} {n + 1} hub{n % 2}") for n in range(5000)]
    mo_codes_df = literal_table(
        spark, [{"mo_code": str(n), "mo_desc": "listed"} for n in range(2500)], MO_CODES
    )
    mixtures = themes.assign_mo_themes(
        make_incidents_df(spark, rows), mo_codes_df, str(tmp_path), k=2
    ).toPandas()
    assert (mixtures.n_codes == 3).all() and mixtures.theme_label.str.startswith(
        "hub"
    ).all()
    theme_weights = spark.read.parquet(str(tmp_path)).toPandas()
    assert theme_weights.mo_code.nunique() == 5003
    assert list(theme_weights.groupby("theme").weight.sum()) == pytest.approx([1, 1])


def test_peer_groups_handle_high_cardinality_categories(spark, tmp_path):
    codes = [
        {"crm_cd": str(n), "crm_cd_desc": "", "category": f"category {n}"}
        for n in range(1200)
    ]
    rows = [
        report(rpt_dist_no=f"{n % 2}{suffix}", crm_cd=str(n))
        for n in range(1200)
        for suffix in "ab"
    ]
    crime_codes_df = literal_table(spark, codes, CRIME_CODES)
    result = peer_groups.cluster_district_profiles(
        make_incidents_df(spark, rows), crime_codes_df, str(tmp_path), k=2
    ).collect()
    assert (
        len({row.cluster for row in result})
        == len({(row.rpt_dist_no[0], row.cluster) for row in result})
        == 2
    )
    assert [(row.n, row.distance) for row in result] == [(600, 0)] * 4


def test_empty_clusters_are_assigned_a_profile(spark, data_dir, monkeypatch):
    original_fit = peer_groups._fit
    monkeypatch.setattr(
        peer_groups, "_fit", lambda profiles, k: original_fit(profiles, k - 2)
    )
    assert {
        row.cluster for row in jobs.cluster_district_profiles(spark, data_dir).collect()
    } == set(range(5))


def test_patrol_centres_do_not_depend_on_block_size(spark):
    rng = random.Random(7)
    rows = [
        report(area=str(n % 7), lat=rng.randrange(1, 9), lon=rng.randrange(9))
        for n in range(60)
    ]
    single_block_df, multi_block_df = (
        patrol.patrol_centres(make_incidents_df(spark, rows), 2, block_size)
        for block_size in (100, 2)
    )
    assert sorted(collect_tuples(multi_block_df)) == sorted(
        collect_tuples(single_block_df)
    )
