"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from beatbook.catalog import JOBS
from beatbook.plain_sql import load_statements
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    run_sql,
    side_by_side,
)

SQL_STATEMENTS = load_statements()

# Spark config for each dataset, keyed by the name of its data directory fixture.
CONFIG_BY_DATASET = {"data_dir": {}, "awkward_dir": LARGE_DATA_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONFIG_BY_DATASET)
def comparisons(request, spark):
    input_dir = request.getfixturevalue(request.param)

    def assert_job_matches_sql(name: str) -> None:
        expected = run_sql(input_dir, SQL_STATEMENTS[name])
        assert len(expected) > 0 or request.param == "empty_dir"
        assert_same_rows(JOBS[name](spark, input_dir), expected)

    with configured(spark, CONFIG_BY_DATASET[request.param]), side_by_side(
        request, assert_job_matches_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
