"""Tests for the CLI subcommands, run in the order a scheduler would run them."""

import pytest

from rateflow.cli import main
from rateflow.plans.extract.sql import EXTRACT_LAND_RESPONSES
from rateflow.plans.models.sql import MODEL_BUILD_RUN
from rateflow.registry import QUERIES
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import StoredTable
from rateflow.streaming.sql import STREAM_DATE_LEDGER
from tests.support import (
    assert_tables_equal,
    read_folder_contents,
    make_payload,
    collect_sorted_rows,
    run_sql,
)


def rateflow(command):
    return main(command.split())


def test_list_describes_every_query(capsys):
    assert rateflow("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_extract_purge_load_upsert_archive_and_expire(spark, odd, tmp_path):
    base_dir = tmp_path
    assert (
        rateflow(
            f"extract --source {odd} --target {base_dir} --run-time 2025-07-16 --landing {base_dir}/in"
        )
        == 0
    )
    folder_args = f"--landing {base_dir}/in --copy {base_dir}/copy"
    assert (
        rateflow(f"purge {folder_args}")
        == rateflow(f"quarantined --copy {base_dir}/copy")
        == 0
    )
    assert rateflow(f"export --copy {base_dir}/copy --to {base_dir}/purged") == 0
    assert (
        rateflow(
            f"load --landing {base_dir}/purged --raw {base_dir}/raw --quarantine {base_dir}/unparsed"
        )
        == 0
    )
    landed_sql = f"SELECT feed_id, filename, content AS data FROM ({EXTRACT_LAND_RESPONSES}) WHERE outcome = 'landed'"
    assert_tables_equal(
        StoredTable(spark, f"{base_dir}/raw").read().drop("last_modified"),
        run_sql(landed_sql, odd),
    )
    assert rateflow(f"upsert --raw {base_dir}/raw --wide {base_dir}/wide") == 0
    assert StoredTable(spark, f"{base_dir}/wide").read().count() == len(
        read_folder_contents(base_dir / "in")
    )
    assert (
        rateflow(f"archive {folder_args}")
        == rateflow(f"export --copy {base_dir}/copy --to {base_dir}/archived")
        == 0
    )
    assert read_folder_contents(base_dir / "archived").keys() == {
        path.replace("/", "/backup/") for path in read_folder_contents(base_dir / "in")
    }
    assert rateflow(f"expire {folder_args} --run-time 2025-07-31") == 0
    assert rateflow(f"export --copy {base_dir}/copy --to {base_dir}/kept") == 0
    assert read_folder_contents(base_dir / "kept") == {}


def test_submitted_request_reaches_model_in_next_daily_run(
    spark, tables, target, tmp_path
):
    tables.put("rate_feeds", [(1, "usd")], "feed_id process_name")
    rates = {"2025-07-04": 19, "2025-07-11": 18}
    tables.put(
        "api_responses",
        [
            (rate, "usd", day, day, 200, make_payload(USDMXN=rate))
            for day, rate in rates.items()
        ],
    )
    (tmp_path / "places").write_text(f"--source={tables.folder}\n--target={target}\n")
    rateflow(f"request usd {' '.join(rates)} @{tmp_path}/places")
    rateflow(f"daily @{tmp_path}/places --run-time 2025-07-16")
    rateflow(f"show {target}/week_over_week --output {tmp_path}/export")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/export"), "prev_last_val curr_last_val"
    ) == [(19, 18)]
    rateflow(
        f"watch --landing {target}/landing --target {target} --output {tmp_path}/watched"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/watched"), "destination")
        == [("raw",)] * 2
    )
    folder_args = (
        f"--landing {target}/landing --copy {tmp_path}/copy --raw {tmp_path}/raw"
    )
    rateflow(f"cycle {folder_args} --run-time 2025-07-17 --output {tmp_path}/night")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/night"), "loaded fate")
        == [(True, "archived")] * 2
    )
    rateflow(f"view weekly_change_fact --target {target} --output {tmp_path}/fact")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/fact"), "slope") == [
        ("INCREASE",)
    ]
    freshness_cmd = f"query source_freshness --source {tables.folder} --strict --run-time 2025-07-17"
    assert (rateflow(freshness_cmd), rateflow(f"{freshness_cmd} --kept {target}")) == (
        1,
        0,
    )
    health_cmd = f"health @{tmp_path}/places --strict"
    assert (
        rateflow(f"{health_cmd} --run-time 2025-07-17"),
        rateflow(f"{health_cmd} --run-time 2025-08-17"),
    ) == (0, 1)


def test_build_accepts_table_path_override_and_writes_report(spark, odd, tmp_path):
    source_args = (
        f"--source {tmp_path} --table cv_exchange_rates={odd}/cv_exchange_rates.parquet"
    )
    rateflow(
        f"build {source_args} --target {tmp_path} --run-time 2025-07-16 --full-refresh --output {tmp_path}/report"
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/report"), run_sql(MODEL_BUILD_RUN, odd)
    )


def test_stream_processes_existing_source_files(spark, odd, tmp_path):
    Catalog(spark, odd)["api_responses"].write.parquet(
        f"{tmp_path}/api_responses.parquet"
    )
    rateflow(
        f"stream date_ledger --source {tmp_path} --target {tmp_path} --output {tmp_path}/report"
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/report"), run_sql(STREAM_DATE_LEDGER, odd)
    )


def test_failed_check_exits_nonzero_only_in_strict_mode(odd):
    assert rateflow(f"query source_freshness --source {odd}") == 0
    assert rateflow(f"query source_freshness --source {odd} --strict") == 1


def test_freshness_check_defaults_to_current_time(tables):
    tables.put("rate_feeds", [(1,)], "feed_id")
    tables.put("cv_exchange_rates", [(1, "2025-07-15")], "feed_id updated_at")
    assert (
        rateflow(
            f"query source_freshness --source {tables.folder} --strict --run-time 2025-07-16"
        )
        == 0
    )
    assert rateflow(f"query source_freshness --source {tables.folder} --strict") == 1


def test_query_rejects_unsupported_option(odd):
    with pytest.raises(SystemExit, match="takes no strict"):
        rateflow(f"query max_drawdown --source {odd} --strict")
