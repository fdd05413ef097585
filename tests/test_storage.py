"""Tests for stored tables, merges, and the workspace for intermediate results."""

import shutil
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rateflow.operators.merge import (
    DuplicateKeyError,
    IncrementalAggregateTable,
    merge_into,
)
from rateflow.session import run_with_ordered_commits
from rateflow.sources import schemas, stored
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import Batch, StoredTable, include_previous_months
from rateflow.sources.workspace import materialize, shared_folder, temporary_steps
from tests.support import make_dataframe, collect_sorted_rows, stopped_before_commit

TABLE_SCHEMA = "day date, value int"
INITIAL_ROWS = [(None, 0), ("2024-01-31", 1), ("2024-02-01", 2)]


@pytest.fixture
def table(spark, target):
    monthly_table = StoredTable(spark, f"{target}/days", monthly_by="day")
    monthly_table.replace(make_dataframe(spark, TABLE_SCHEMA, INITIAL_ROWS))
    return monthly_table


def test_merge_writes_only_upserted_rows_and_preserves_existing_files(spark, table):
    snapshot_df = table.read()
    merge_into(
        table,
        make_dataframe(spark, TABLE_SCHEMA, [("2024-02-01", 20), ("2024-03-01", 30)]),
        ["day"],
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        ("2024-01-31", 1),
        ("2024-02-01", 20),
        ("2024-03-01", 30),
    ]
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    merge_into(
        table, make_dataframe(spark, TABLE_SCHEMA, [("2024-02-02", 40)]), ["day"]
    )
    assert collect_sorted_rows(table.written_since(2)) == [("2024-02-02", 40)]
    assert collect_sorted_rows(table.read([202402])) == [
        ("2024-02-01", 20),
        ("2024-02-02", 40),
    ]


def test_amend_updates_and_deletes_rows_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PIECES", 4)
    keys_df = make_dataframe(
        spark, "day date", [("2024-02-01",), ("2024-02-01",), (None,)]
    )
    for _ in range(5):
        table.amend(keys_df, lambda df: df.withColumn("value", col("value") + 10))
    assert collect_sorted_rows(table.read()) == [
        (None, 50),
        ("2024-01-31", 1),
        ("2024-02-01", 52),
    ]
    table.amend(keys_df.dropna(), lambda df: df.limit(0))
    assert table.unused_folders()
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert collect_sorted_rows(table.read()) == [(None, 50), ("2024-01-31", 1)]
    with pytest.raises(ValueError, match="is amended by"):
        table.amend(table.read(), lambda df: df)


def test_incremental_aggregate_appends_batches_and_compacts_fragmented_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PIECES", 3)
    totals = IncrementalAggregateTable(
        table,
        lambda df: df.groupBy("day").agg(F.sum("value").cast("int").alias("value")),
    )
    snapshots = []
    for batch_id in (1, 2, 2, 3):
        totals.add(
            make_dataframe(spark, TABLE_SCHEMA, [("2024-02-01", 5)] * 2),
            Batch("test", batch_id),
        )
        snapshots.append(collect_sorted_rows(table.read([202402]), "value"))
    assert snapshots == [
        [(2,), (10,)],
        [(2,), (10,), (10,)],
        [(2,), (10,), (10,)],
        [(32,)],
    ]
    assert collect_sorted_rows(totals.read(), "value") == [(0,), (1,), (32,)]


def test_merge_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        merge_into(
            table,
            make_dataframe(spark, TABLE_SCHEMA, [("2024-02-01", 3), ("2024-02-01", 4)]),
            ["day"],
        )
    assert table.version() == 1


def test_merge_schema_evolution_adds_new_columns_and_keeps_existing_ones(spark, table):
    merge_into(
        table,
        make_dataframe(
            spark, "day date, note string", [("2024-02-01", "a"), ("2024-02-02", "b")]
        ),
        ["day"],
    )
    merge_into(table, make_dataframe(spark, "day date, unused int", []), ["day"])
    assert table.read().columns == ["day", "value", "note", "unused"]
    assert collect_sorted_rows(table.read(), "value note") == [
        (None, "b"),
        (0, None),
        (1, None),
        (2, "a"),
    ]


def test_interrupted_merge_preserves_table_and_leaves_removable_orphan_folders(
    spark, table
):
    updates_df = make_dataframe(spark, TABLE_SCHEMA, [("2024-02-01", 20)])
    with stopped_before_commit("days", version=2):
        merge_into(table, updates_df, ["day"])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    orphan_folders = table.unused_folders()
    assert len(orphan_folders) == 2
    merge_into(table, updates_df, ["day"])
    assert table.unused_folders() == orphan_folders
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert collect_sorted_rows(table.read(), "value") == [(0,), (1,), (20,)]


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, table):
    def simulate_concurrent_append(df):
        table.append(make_dataframe(spark, TABLE_SCHEMA, [("2024-02-02", 3)]))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite([202402], simulate_concurrent_append)
    assert table.read().count() == 4


def test_append_skips_duplicate_and_out_of_order_batches(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("a", 2),
        Batch("a", 1),
        Batch("b", 1),
    ):
        table.append(
            make_dataframe(spark, TABLE_SCHEMA, [("2024-05-05", 10 + batch.id)]), batch
        )
    assert collect_sorted_rows(table.written_since(1), "value") == [(10,), (11,), (12,)]


def test_append_compacts_fragmented_partition(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PIECES", 3)
    for value in range(6):
        table.append(make_dataframe(spark, TABLE_SCHEMA, [("2024-02-09", value)]))
    assert table.version() == 7
    assert table.read().count() == 9
    assert len(table.read([202402]).inputFiles()) == 1
    assert collect_sorted_rows(table.written_since(5), "value") == [(4,), (5,)]


def test_include_previous_months_handles_year_boundary():
    assert include_previous_months([202401, 202403, stored.NO_MONTH]) == {
        202312,
        202401,
        202402,
        202403,
        stored.NO_MONTH,
    }


def test_stored_table_can_override_source_table(spark, tables, target):
    StoredTable(spark, target).replace(
        make_dataframe(spark, schemas.CURRENCY_PAIRS, [("USDMXN", "MXN", "fiat")])
    )
    assert (
        Catalog(spark, tables.folder, {"currency_pairs": target})[
            "currency_pairs"
        ].count()
        == 1
    )


def test_materialize_uses_checkpoint_dir_and_only_temporary_results_are_deleted(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    retained_df = materialize(spark.range(3))
    with temporary_steps(spark):
        temp_file = get_first_input_file(materialize(retained_df.where(col("id") > 0)))
        assert temp_file.exists()
    assert not temp_file.exists()
    assert get_first_input_file(retained_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_later_step_writes_concurrently_but_commits_in_order(spark, target):
    output_table = StoredTable(spark, target)

    def check_visibility_after_write():
        deadline = time.monotonic() + 120
        while not any(Path(target).glob("data/*/_SUCCESS")):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        time.sleep(0.5)
        return StoredTable(spark, target).exists()

    was_visible, result_df = run_with_ordered_commits(
        spark,
        check_visibility_after_write,
        lambda: output_table.replace(spark.range(3)),
    )
    assert not was_visible and result_df.count() == 3


def test_failed_step_prevents_later_commits(spark, target):
    before_table, after_table, nested_table = (
        StoredTable(spark, f"{target}/{name}") for name in ("before", "after", "nested")
    )
    with pytest.raises(ZeroDivisionError):
        run_with_ordered_commits(
            spark,
            lambda: before_table.replace(spark.range(3)),
            lambda: 1 / 0,
            lambda: None,
            lambda: after_table.replace(spark.range(3)),
            lambda: run_with_ordered_commits(
                spark, lambda: nested_table.replace(spark.range(3))
            ),
        )
    assert (before_table.exists(), after_table.exists(), nested_table.exists()) == (
        True,
        False,
        False,
    )
