"""Check physical plans for the scan, shuffle and join properties needed at scale."""

import re

import pytest

from beatbook.catalog import JOBS
from beatbook.feed.jobs import upsert_incidents
from beatbook.ingest.jobs import normalize_incidents
from beatbook.ingest.load import LoadedTable
from beatbook.operators.neighbours import count_later_neighbours
from beatbook.plans import jobs, trends
from beatbook.quality.jobs import deduplicate_reports
from beatbook.settings import BROADCAST_BYTES
from tests.helpers import LARGE_DATA_CONF, configured, csv_line, make_lines_df

# Descriptive analyses that run as a single query. Excludes area_ranking, which materializes intermediate counts.
SINGLE_QUERY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ == jobs.__name__ and job is not jobs.area_ranking
]


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_final_plan


@pytest.fixture
def behind_checkpoints(spark, monkeypatch):
    """Print each DataFrame's plan before checkpointing so `plan_of` also captures upstream plans."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)


def get_incident_scans(plan: str) -> list[str]:
    """Return the plan details for each executed scan of the incidents table."""
    final_plans = re.findall(
        r"== Final Plan ==(.*?)== Initial Plan ==", plan, re.DOTALL
    )
    node_ids = set(re.findall(r"Scan parquet +\((\d+)\)", "".join(final_plans)))
    scans = (
        re.search(
            rf"^\({node_id}\) Scan parquet.*?\n\n", plan, re.DOTALL | re.MULTILINE
        )[0]
        for node_id in node_ids
    )
    return [scan for scan in scans if "incidents.parquet" in scan]


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle."""
    return [
        set(re.findall(r"(\w+)#\d+", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@pytest.mark.parametrize(
    "name", [*SINGLE_QUERY_JOBS, "mo_code_pairs", "hotspot_scores", "column_profile"]
)
def test_jobs_scan_incidents_once_without_cross_joins_or_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, data_dir))
    assert len(get_incident_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    (scan,) = get_incident_scans(plan_of(jobs.top_crime_types_by_hour(spark, data_dir)))
    assert "ReadSchema: struct<time_occ:int,crm_cd_desc:string>" in scan
    (scan,) = get_incident_scans(plan_of(jobs.age_bands_by_month(spark, data_dir)))
    assert "GreaterThan(vict_age,0)" in scan


def test_year_filter_prunes_partitions(spark, tmp_path, plan_of):
    table = LoadedTable(spark, str(tmp_path))
    table.load(make_lines_df(spark, [csv_line(), csv_line(date_occ="1/1/2020")]))
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2020",
        plan_of(table.accepted().where("year = 2020")),
    )


def test_monthly_trends_prune_later_year_partitions(spark, data_dir, plan_of):
    plan = plan_of(trends.incidents_by_month(normalize_incidents(spark, data_dir)))
    assert re.search(r"PartitionFilters: .*year#\d+ < 2022", plan)


def test_deduplicating_many_keys_uses_one_scan_and_one_shuffle(
    spark, data_dir, as_if_large, plan_of
):
    plan = plan_of(deduplicate_reports(spark, data_dir))
    assert len(get_incident_scans(plan)) == 1
    assert plan.partition("== Initial Plan ==")[0].count("Exchange") == 1


def test_repeat_gaps_do_not_rescan_incidents_for_skewed_addresses(
    spark, data_dir, as_if_large, plan_of
):
    assert "incidents.parquet" not in plan_of(
        JOBS["repeat_incident_gaps"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "settings", [{"spark.sql.autoBroadcastJoinThreshold": -1}, LARGE_DATA_CONF]
)
def test_reading_upserted_table_does_not_shuffle_reports(
    spark, awkward_dir, plan_of, settings
):
    with configured(spark, settings):
        plan = plan_of(upsert_incidents(spark, awkward_dir))
    assert not re.search(r"\) Exchange\nInput .*location", plan)


def test_neighbour_search_does_not_shuffle_probes_or_cartesian_coordinates(
    spark, plan_of
):
    event_exprs = (
        "'a' AS kind",
        "int(id % 90) AS day",
        "31.5D + id / 1e4 AS lat",
        "id % 7 / 1e4 AS lon",
    )
    events_df = spark.range(500).selectExpr(*event_exprs, "1 + id % 2 AS n")
    with configured(spark, {BROADCAST_BYTES.key: 0}):
        shuffles = get_shuffled_columns(
            plan_of(count_later_neighbours(events_df, metres=200, days=14))
        )
    assert shuffles
    assert not any(columns & {"cube_x", "x", "to_x"} for columns in shuffles)


def test_same_point_near_repeats_need_no_sort_or_window(
    spark, data_dir, plan_of, behind_checkpoints
):
    assert not re.search(
        r"\) (Sort|Window)", plan_of(JOBS["near_repeat_counts"](spark, data_dir))
    )


def test_compare_exports_matches_identical_records_without_shuffling_text(
    spark, data_dir, plan_of, behind_checkpoints
):
    shuffles = get_shuffled_columns(plan_of(JOBS["compare_exports"](spark, data_dir)))
    assert shuffles[0].isdisjoint({"fields", "raw_line"})
    assert not any("fields" in columns for columns in shuffles)


def test_compare_exports_explodes_revised_reports_after_shuffle(
    spark, data_dir, plan_of, behind_checkpoints
):
    shuffles = get_shuffled_columns(plan_of(JOBS["compare_exports"](spark, data_dir)))
    assert shuffles
    assert not any("position" in columns for columns in shuffles)


def test_code_usage_shuffles_reports_before_exploding_codes(spark, data_dir, plan_of):
    shuffles = get_shuffled_columns(plan_of(JOBS["mo_code_usage"](spark, data_dir)))
    assert {frozenset(columns) for columns in shuffles if "dr_no" in columns} == {
        frozenset({"dr_no", "mocodes"})
    }
