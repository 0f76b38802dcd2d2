"""Archiving feed files: checked copies, failures on record, attempts that were stopped."""

from __future__ import annotations

import datetime as dt

from randflow.plans.catch_up import outstanding_files
from randflow.plans.daily import run_daily_load
from randflow.plans.staging import stage_feeds
from randflow.sources import archive
from randflow.sources.tables import TableSet

NOON = dt.datetime(2025, 7, 1, 12)


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "line_no long, text string")


def test_a_failed_copy_is_recorded_and_the_others_are_made(spark, tmp_path):
    (tmp_path / "copies").mkdir()
    (tmp_path / "copies" / "bad.csv_Processed").write_text("a file where the copy's folder should be")
    files = {"bad.csv": lines(spark, "x"), "good.csv": lines(spark, "a", None, "a"), "empty.csv": lines(spark, "x").limit(0)}
    ledger = {r.file_name: r for r in archive.archive_files(
        spark, files, f"{tmp_path}/copies", f"{tmp_path}/notes", NOON).collect()}
    assert ledger["bad.csv"].error_message and ledger["bad.csv"].archive_timestamp == NOON
    assert ledger["good.csv"].error_message is None and ledger["empty.csv"].error_message is None
    copied = spark.read.parquet(ledger["good.csv"].target_dir).orderBy("line_no").collect()
    assert [tuple(r) for r in copied] == [(1, "a"), (2, None), (3, "a")]


def test_a_stopped_attempt_is_settled_by_the_next(spark, tmp_path):
    copies, notes = f"{tmp_path}/copies", f"{tmp_path}/notes"
    archive._note(spark, f"{notes}/started", "a.csv", f"{copies}/a.csv_Processed/half", NOON)
    ledger = archive.archive_files(spark, {"a.csv": lines(spark, "x")}, copies, notes, NOON).collect()
    assert sorted(r.error_message or "" for r in ledger) == ["", archive.STOPPED]
    assert archive.archive_files(spark, {}, copies, notes, NOON).count() == 0


def test_a_file_whose_archiving_failed_stays_eligible(spark, data_root, tmp_path):
    tables = TableSet(spark, f"{data_root}/sf0.001")
    accepted = stage_feeds(tables).tagged("tariff_plan").where("accepted").select("source_file_name", "line_no")
    tables = tables.with_tables(tariff_feed=tables.table("tariff_feed").join(accepted, ["source_file_name", "line_no"], "left_semi"))
    (tmp_path / "archive").write_text("no folder")
    blocked = run_daily_load(spark, tables, f"{tmp_path}/blocked", archive_dir=f"{tmp_path}/archive")
    clean = {r.source_file_name for r in blocked.files.where("loaded and rejected_rows = 0").collect()}
    assert clean and blocked.files.where("archived").isEmpty()
    ledger = blocked.next_tables.file_archive_log
    assert {r.file_name for r in ledger.where("error_message is not null").collect()} >= clean
    assert clean <= {r.source_file_name for r in outstanding_files(blocked.next_tables).collect()}
