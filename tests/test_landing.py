"""Tests for loading and cleaning up landing folders on disk, and upserting payloads into the wide table."""

from datetime import datetime
from pathlib import Path

import pytest

from rateflow.plans.landing import load, payloads, queries, sql
from rateflow.plans.landing.housekeeping import LandingCopy, run_cycle
from rateflow.sources import schemas
from rateflow.sources.folders import FeedFolders
from rateflow.sources.stored import StoredTable
from tests.support import (
    assert_tables_equal,
    read_folder_contents,
    make_dataframe,
    make_payload,
    write_file,
    collect_sorted_rows,
    run_sql,
    stopped_before_commit,
)

NIGHTLY_RUN_TIME = datetime(2025, 7, 16)
GOOD = make_payload(USDMXN=18.5)
REFUSAL = make_payload(False)
# Synthetic corrupt file contents: truncated JSON and invalid UTF-8.
CUT_OFF, NOT_TEXT = GOOD[:-1], b"\xff\xfe{}"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing folder"


@pytest.fixture
def landing(spark, root):
    return FeedFolders(spark, str(root))


@pytest.fixture
def raw(spark, target):
    return load.raw_table(spark, f"{target}/raw")


@pytest.fixture
def quarantine(spark, target):
    return load.raw_table(spark, f"{target}/quarantine")


@pytest.fixture
def copy(spark, target):
    return LandingCopy(spark, f"{target}/copy")


def write_files(root, files):
    for path, content in files.items():
        write_file(root / path, content)


def test_each_file_version_is_loaded_once(root, landing, raw, quarantine):
    write_files(
        root, {"1/a.json": GOOD, "1/día 2.json": "[\n1\n]", "2/a.json": REFUSAL}
    )
    write_files(root, {"1/backup/a.json": GOOD, "1/a.JSON": GOOD, "notes/a.json": GOOD})
    write_files(
        root, {"1/cut.json": CUT_OFF, "1/empty.json": "", "1/binary.json": NOT_TEXT}
    )
    loaded_df = load.load_new_files(landing, raw, quarantine)
    assert collect_sorted_rows(loaded_df, "feed_id filename") == [
        (1, "a.json"),
        (1, "día 2.json"),
        (2, "a.json"),
    ]
    assert load.load_new_files(landing, raw, quarantine).isEmpty()
    write_file(root / "2/a.json", GOOD, modified="2025-08-01 09:30")
    assert collect_sorted_rows(load.load_new_files(landing, raw, quarantine)) == [
        (2, "a.json", "2025-08-01 09:30:00", GOOD)
    ]
    assert raw.read().count() == 4
    quarantined_files = dict(collect_sorted_rows(quarantine.read(), "filename data"))
    assert quarantined_files == {
        "binary.json": None,
        "cut.json": CUT_OFF,
        "empty.json": "",
    }
    assert quarantine.version() == 1


def test_load_writes_nothing_for_empty_or_missing_folder(
    root, landing, raw, quarantine, target
):
    assert load.load_new_files(landing, raw, quarantine).isEmpty()
    (root / "1").mkdir(parents=True)
    assert load.load_new_files(landing, raw, quarantine).isEmpty()
    assert not Path(target).exists()


@pytest.mark.parametrize("table", ["raw", "quarantine"])
def test_files_are_loaded_exactly_once_across_restart(
    root, landing, raw, quarantine, table
):
    write_files(root, {"1/a.json": GOOD, "1/b.json": CUT_OFF})
    with stopped_before_commit(table):
        load.load_new_files(landing, raw, quarantine)
    load.load_new_files(landing, raw, quarantine)
    assert collect_sorted_rows(raw.read(), "filename") == [("a.json",)]
    assert collect_sorted_rows(quarantine.read(), "filename") == [("b.json",)]


@pytest.mark.usefixtures("without_file_times")
def test_snapshot_load_matches_reference_sql_when_mtimes_cannot_be_set(
    spark, odd, target
):
    assert_tables_equal(
        queries.load_landing_files(spark, odd, target),
        run_sql(sql.LOAD_LANDING_FILES, odd),
    )
    assert list(Path(target).glob("landing/*/*.json"))


def test_purge_quarantines_invalid_payloads_and_retains_other_files(
    spark, root, landing, copy, tmp_path
):
    retained_files = {
        "1/good.json": GOOD,
        "1/backup/refused.json": REFUSAL,
        "1/cut.json.tmp": CUT_OFF,
    }
    write_files(
        root,
        retained_files
        | {"1/refused.json": REFUSAL, "1/silent.json": "{}", "1/binary.json": NOT_TEXT},
    )
    for attempt in ("first", "again"):
        copy.take_in(landing, NIGHTLY_RUN_TIME)
        copy.purge(NIGHTLY_RUN_TIME)
        FeedFolders(spark, f"{tmp_path}/{attempt}").fill(copy.files())
        assert read_folder_contents(tmp_path / attempt) == retained_files
        quarantined_rows = collect_sorted_rows(copy.quarantine(), "verdict content")
        assert quarantined_rows == [
            ("bad_json", NOT_TEXT),
            ("failed", REFUSAL.encode()),
            ("no_flag", b"{}"),
        ]
    assert (root / "1/refused.json").exists()


def test_unreadable_file_is_reported_once_and_ingested_when_readable(spark, copy, raw):
    def make_files_df(content):
        rows = [("a.json", GOOD), ("b.json", content), ("backup/c.json", None)]
        return make_dataframe(
            spark,
            schemas.FILES,
            [(1, path, "2025-07-10", file_content) for path, file_content in rows],
        )

    for day in (16, 17):
        run_cycle(make_files_df(None), copy, raw, datetime(2025, 7, day))
        quarantined_rows = collect_sorted_rows(copy.quarantine(), "filename verdict")
        assert quarantined_rows == [
            ("b.json", "unreadable"),
            ("backup/c.json", "unreadable"),
        ]
    run_cycle(make_files_df(GOOD), copy, raw, datetime(2025, 7, 18))
    assert collect_sorted_rows(copy.quarantine(), "filename") == [("backup/c.json",)]
    assert collect_sorted_rows(raw.read(), "filename") == [("a.json",), ("b.json",)]


def test_archive_resumes_interrupted_move_and_preserves_content_and_mtimes(
    spark, root, landing, copy, tmp_path
):
    write_files(
        root,
        {
            "1/a.json": "top",
            "1/old/a.json": "stays",
            "2/backup/a.json": "other feed",
            "2/b": NOT_TEXT,
        },
    )
    write_file(
        root / "1/backup/a.json", "newer, but replaced", modified="2025-07-12 12:00"
    )
    copy.take_in(landing, NIGHTLY_RUN_TIME)
    with stopped_before_commit("fates"):
        copy.archive(NIGHTLY_RUN_TIME)
    exported = FeedFolders(spark, f"{tmp_path}/exported")
    exported.fill(copy.archive(NIGHTLY_RUN_TIME))
    assert collect_sorted_rows(exported.read()) == [
        (1, "backup/a.json", "2025-07-10 12:00:00", b"top"),
        (1, "old/a.json", "2025-07-10 12:00:00", b"stays"),
        (2, "backup/a.json", "2025-07-10 12:00:00", b"other feed"),
        (2, "backup/b", "2025-07-10 12:00:00", NOT_TEXT),
    ]
    assert copy.archive(NIGHTLY_RUN_TIME).where("moved").isEmpty()


def test_export_to_landing_folder_is_rejected(root, landing, copy):
    write_files(root, {"1/a.json": GOOD})
    copy.take_in(landing, NIGHTLY_RUN_TIME)
    with pytest.raises(FileExistsError):
        landing.fill(copy.archive(NIGHTLY_RUN_TIME))
    assert read_folder_contents(root) == {"1/a.json": GOOD}


def test_backups_expire_after_fifteen_full_days_and_content_is_cleared_for_past_months(
    root, landing, copy
):
    write_file(root / "1/backup/expired", "día", modified="2025-07-01 00:00:00")
    write_file(root / "1/backup/kept", "k", modified="2025-07-01 00:00:01")
    write_file(root / "1/top", "t", modified="2020-01-01 00:00:00")
    write_file(root / "2/backup/ancient", "a", modified="2020-01-01 00:00:00")
    copy.take_in(landing, NIGHTLY_RUN_TIME)
    assert collect_sorted_rows(copy.expire(NIGHTLY_RUN_TIME)) == [
        (1, 1, 4, 1, 1, "2025-07-01 00:00:01"),
        (2, 1, 1, 0, 0, None),
    ]
    assert collect_sorted_rows(copy.files(), "path content") == [
        ("backup/kept", b"k"),
        ("top", b"t"),
    ]
    assert collect_sorted_rows(copy.contents.read([202001]), "filename content") == [
        ("backup/ancient", None),
        ("top", b"t"),
    ]


def test_second_cycle_reads_only_new_or_modified_files(root, landing, copy, raw):
    write_files(
        root,
        {
            "1/a.json": GOOD,
            "1/b.json": REFUSAL,
            "1/backup/c.json": "as first read",
            "1/old/d": "one",
        },
    )
    run_cycle(landing, copy, raw, NIGHTLY_RUN_TIME)
    # Change the content but not the modification time, so the change is visible only if the file is reread.
    write_file(root / "1/backup/c.json", "opened again")
    for path, content in {
        "1/a.json": make_payload(USDMXN=19),
        "1/old/d": "two",
    }.items():
        write_file(root / path, content, modified="2025-07-16 12:00")
    run_cycle(landing, copy, raw, datetime(2025, 7, 17))
    assert collect_sorted_rows(copy.files(), "path content") == [
        ("backup/a.json", make_payload(USDMXN=19).encode()),
        ("backup/c.json", b"as first read"),
        ("old/d", b"two"),
    ]
    assert collect_sorted_rows(raw.read(), "data") == [
        (GOOD,),
        (make_payload(USDMXN=19),),
    ]
    assert collect_sorted_rows(copy.contents.written_since(1), "filename") == [
        ("a.json",),
        ("old/d",),
    ]


def test_nightly_cycle_produces_expected_file_outcomes_across_restarts(
    spark, tables, target
):
    cases = [
        ("backup/late.json", "2025-06-30", "", False, "expired", 1),
        ("backup/new.json", "2025-06-30", "", False, "replaced", 1),
        ("backup/refused.json", "2025-07-02", "", False, "untouched", None),
        ("known.json", "2025-07-01", GOOD, False, "expired", 2),
        ("late.json", "2025-07-15", GOOD, True, "archived", 2),
        ("new.json", "2025-07-14", GOOD, True, "archived", 1),
        ("note.JSON", "2025-07-14", "", False, "archived", 1),
        ("old/new.json", "2020-01-01", GOOD, False, "untouched", None),
        ("refused.json", "2025-07-15", REFUSAL, False, "purged", 2),
    ]
    tables.put("landing_files", [(1, *case[:3]) for case in cases])
    tables.put("fx_raw", [(1, "known.json", "2025-07-01", GOOD)])
    for table, version in (("fx_raw", 1), ("fates", 4), ("fx_raw", 3)):
        with stopped_before_commit(table, version):
            queries.nightly_landing_cycle(spark, tables.folder, target)
    result_df = queries.nightly_landing_cycle(spark, tables.folder, target)
    assert collect_sorted_rows(result_df) == [(1, case[0], *case[3:]) for case in cases]
    loaded_files = collect_sorted_rows(
        StoredTable(spark, f"{target}/fx_raw").read(), "filename"
    )
    assert loaded_files == [("known.json",), ("late.json",), ("new.json",)]


def test_write_rejects_path_traversal(spark, landing, tmp_path):
    with pytest.raises(Exception, match="not a file inside"):
        landing.write(
            make_dataframe(
                spark, schemas.FILES, [(1, "../../outside", "2025-07-01", "text")]
            )
        )
    assert read_folder_contents(tmp_path) == {}


def test_upsert_overwrites_all_rates_of_older_rows_and_is_idempotent(
    spark, tables, target
):
    existing_rows = [
        (5, 1, "2025-07-01", 1, 1, "2025-07-02"),
        (6, 1, "2025-07-01", 2, 2, None),
        (7, 1, "2025-07-01", 3, 3, "2025-07-03"),
    ]
    tables.put(
        "cv_exchange_rates",
        existing_rows,
        "id feed_id date_val usdmxn usdzwl updated_at",
    )
    files = [
        (
            1,
            "2025-07-01.json",
            "2025-07-03",
            make_payload(USDMXN=18.00000000005, USDXCG=1.79),
        ),
        (1, "2025-07-01.json", "2025-07-04", REFUSAL),
        (1, "2025-08-01.json", "2025-08-02", make_payload(USDZWL=322, usdmxn=9)),
    ]
    wide_table = tables.catalog.stored_copy("cv_exchange_rates", target)
    for _ in range(2):
        payloads.upsert_wide(wide_table, make_dataframe(spark, schemas.RAW, files))
        assert wide_table.version() == 1
    assert collect_sorted_rows(
        wide_table.read(), "id usdmxn usdzwl usdxcg updated_at"
    ) == [
        (5, 18.0000000001, None, 1.79, "2025-07-03"),
        (6, 18.0000000001, None, 1.79, "2025-07-03"),
        (7, 3, 3, None, "2025-07-03"),
        (8, None, 322, None, "2025-08-02"),
    ]


def test_upsert_reports_changes_per_run_and_writes_only_changed_dates(
    spark, tables, target
):
    tables.put(
        "cv_exchange_rates",
        [(7, 1, "2025-07-01", 17, None)],
        "id feed_id date_val usdmxn updated_at",
    )
    files = [
        (1, f"2025-07-0{day}.json", f"2025-07-0{day} 20:00", make_payload(USDMXN=day))
        for day in (1, 2, 3)
    ]
    tables.put("fx_raw", files[:2])
    first_run_df = queries.wide_rates_upsert(spark, tables.folder, target)
    assert collect_sorted_rows(first_run_df, "usdmxn old_id action") == [
        (1, 7, "updated"),
        (2, None, "inserted"),
    ]
    wide_table = StoredTable(spark, f"{target}/cv_exchange_rates")
    first_run_files = wide_table.read().inputFiles()
    tables.put("fx_raw", files)
    second_run_df = queries.wide_rates_upsert(spark, tables.folder, target)
    assert collect_sorted_rows(second_run_df, "usdmxn old_id action") == [
        (1, 7, "kept"),
        (2, 8, "kept"),
        (3, None, "inserted"),
    ]
    assert collect_sorted_rows(
        wide_table.read(), "date_val usdmxn updated_at"
    ) == collect_sorted_rows(second_run_df, "date_val usdmxn updated_at")
    assert wide_table.read().columns == tables.catalog["cv_exchange_rates"].columns
    assert set(first_run_files) < set(wide_table.read().inputFiles())
    assert collect_sorted_rows(wide_table.written_since(1), "date_val") == [
        ("2025-07-03",)
    ]
