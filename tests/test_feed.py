"""Tests for applying the change feed with replayed, out-of-order and interrupted batches."""

import pytest

from beatbook.feed.counts import monthly_type_counts
from beatbook.feed.store import IncidentStore
from beatbook.plain_sql import load_statements
from beatbook.sources import files
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.tables import read_incidents, read_updates
from tests.helpers import (
    assert_same_rows,
    make_incidents_df,
    report,
    run_sql,
    collect_tuples,
    update,
    make_updates_df,
)


@pytest.fixture
def jumbled_batches(spark, awkward_dir):
    updates = read_updates(spark, awkward_dir)
    return [
        updates.where(f"pmod(hash(update_id), 3) = {bucket}") for bucket in (2, 0, 2, 1)
    ]


@pytest.fixture
def no_commits(monkeypatch):
    """Return a function that makes all subsequent jobs fail just before committing their output."""

    def raise_interrupted(*args):
        raise InterruptedError

    return lambda: monkeypatch.setattr(files, "write_file", raise_interrupted)


def test_out_of_order_batches_match_full_upsert(
    spark, awkward_dir, jumbled_batches, tmp_path
):
    for batch in jumbled_batches:
        store = IncidentStore(spark, str(tmp_path))
        store.start_from(read_incidents(spark, awkward_dir))
        store.apply(batch)
    assert_same_rows(
        store.reports(), run_sql(awkward_dir, load_statements()["upsert_incidents"])
    )


def test_out_of_order_batches_match_full_recount(
    spark, awkward_dir, jumbled_batches, tmp_path
):
    for batch in jumbled_batches:
        monthly = monthly_type_counts(read_incidents(spark, awkward_dir), str(tmp_path))
        monthly.apply(batch)
    assert_same_rows(
        monthly.counts(),
        run_sql(awkward_dir, load_statements()["refresh_monthly_counts"]),
    )


def test_only_newer_update_restores_withdrawn_report(spark, tmp_path):
    store = IncidentStore(spark, str(tmp_path))
    store.start_from(make_incidents_df(spark, [report(), report()]))
    store.apply(make_updates_df(spark, [update(5, hours=10, change_type="WITHDRAWN")]))
    store.table.compact()
    store.apply(make_updates_df(spark, [update(9, hours=9), update(4, hours=10)]))
    assert store.reports().isEmpty()
    store.apply(make_updates_df(spark, [update(6, hours=10, area="02")]))
    assert collect_tuples(store.reports().select("dr_no", "area")) == [("1", "02")]


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, no_commits):
    store = IncidentStore(spark, str(tmp_path))
    store.start_from(make_incidents_df(spark, [report()]))
    no_commits()
    with pytest.raises(InterruptedError):
        store.apply(
            make_updates_df(
                spark, [update(1, hours=0, area="02"), update(2, hours=0, dr_no="2")]
            )
        )
    assert collect_tuples(store.reports().select("dr_no", "area")) == [("1", "01")]


def test_interrupted_count_update_applies_exactly_once_on_retry(
    spark, tmp_path, no_commits, monkeypatch
):
    monthly = monthly_type_counts(
        make_incidents_df(spark, [report(), report()]), str(tmp_path)
    )
    reclassified = make_updates_df(spark, [update(1, hours=0, crm_cd_desc="FRAUD")])
    counts_before = collect_tuples(monthly.counts())
    no_commits()
    with pytest.raises(InterruptedError):
        monthly.apply(reclassified)
    assert collect_tuples(monthly.counts()) == counts_before

    monkeypatch.undo()
    monthly.apply(reclassified)
    assert sorted(collect_tuples(monthly.counts())) == [
        ("2021-01", "FRAUD", 0, 1),
        ("2021-01", "THEFT", 2, 0),
    ]


def test_single_report_batch_reads_one_keyed_table_file(
    spark, tmp_path, as_if_large, monkeypatch
):
    monthly = monthly_type_counts(
        make_incidents_df(spark, [report(dr_no=str(n)) for n in range(1000)]),
        str(tmp_path),
    )
    input_files, original_read = [], KeyedTable.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    monthly.apply(
        make_updates_df(
            spark, [update(1, hours=0, dr_no="500", change_type="WITHDRAWN")]
        )
    )
    assert (
        len(input_files)
        == 1
        < len(list(tmp_path.glob("version=000001/base/*.parquet")))
    )
    assert collect_tuples(monthly.counts()) == [("2021-01", "THEFT", 1000, 999)]
