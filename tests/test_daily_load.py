"""The daily load is safe to rerun from the state a run wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from randflow.plans.daily import run_daily_load
from randflow.schemas import SUBSCRIBER_COLUMNS, SUBSCRIBER_PLAN_COLUMNS, TARIFF_COLUMNS
from randflow.sources.tables import TableSet


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_rerun_reaches_the_same_core(spark, sf001, tmp_path):
    first = run_daily_load(spark, TableSet(spark, sf001), str(tmp_path / "first"))
    second = run_daily_load(spark, first.next_tables, str(tmp_path / "second"))
    archived = {r.source_file_name for r in first.files.collect() if r.archived}
    reloaded = {r.source_file_name for r in second.files.collect() if r.loaded}
    assert not archived & reloaded
    stamps = {"updated_at", "updated_by"}      # a rerun re-stamps the rows it matches
    for name, all_cols in (("subscriber", SUBSCRIBER_COLUMNS), ("tariff_plan", TARIFF_COLUMNS),
                           ("subscriber_plan", SUBSCRIBER_PLAN_COLUMNS)):
        cols = [c for c in all_cols if c not in stamps]
        assert rows(first.next_tables.table(name), cols) == rows(second.next_tables.table(name), cols), name
    # Only usage that can never match stored rows (NULL type or end) is inserted again.
    unmatched = first.core.cdr_inserts.where(F.col("call_type").isNull() | F.col("call_end_time").isNull())
    key = ["source_file_name", "line_no"]
    assert rows(second.core.cdr_inserts, key) == rows(unmatched, key)


def test_cleanly_archived_files_are_skipped(spark, sf001, tmp_path):
    tables = TableSet(spark, sf001)
    ledger = tables.file_archive_log.unionByName(spark.createDataFrame(
        [("cdr_data_20250701.csv", "DATA_IN", "DATA_ARCHIVE", None, None)],
        tables.file_archive_log.schema))
    run = run_daily_load(spark, tables.with_tables(file_archive_log=ledger), str(tmp_path / "run"))
    files = {r.source_file_name: r for r in run.files.collect()}
    assert not files["cdr_data_20250701.csv"].loaded and files["cdr_data_20250701.csv"].accepted_rows == 0
    assert files["subscriber_data_20250701.csv"].loaded
    assert run.core.cdr_inserts.count() == 0


def with_archived(tables: TableSet, name: str) -> TableSet:
    ledger = tables.file_archive_log
    return tables.with_tables(file_archive_log=ledger.unionByName(tables.spark.createDataFrame(
        [(name, "DATA_IN", "DATA_ARCHIVE", None, None)], ledger.schema)))


def test_usage_still_loads_when_the_subscriber_file_is_archived(spark, sf001, tmp_path):
    tables = TableSet(spark, sf001)
    whole = {r.source_file_name: r for r in run_daily_load(spark, tables, str(tmp_path / "whole")).files.collect()}
    skipped = with_archived(tables, "subscriber_data_20250701.csv")
    files = {r.source_file_name: r for r in run_daily_load(spark, skipped, str(tmp_path / "skipped")).files.collect()}
    assert files["subscriber_data_20250701.csv"].accepted_rows == 0
    for name in ("cdr_data_20250701.csv", "subscriber_plan_data_20250701.csv"):
        assert files[name] == whole[name] and files[name].accepted_rows > 0


def test_usage_of_a_failed_merge_waits_for_the_next_load(spark, sf001, tmp_path):
    """A negative cost, made up for the test, fails the merge; once it is gone the usage arrives."""
    tables = TableSet(spark, sf001)
    good = tables.table("cdr_feed")
    broken = good.where("source_file_name = 'cdr_data_20250701.csv'").withColumn(
        "call_cost", F.lit("-1.00"))
    failed = run_daily_load(spark, tables.with_tables(cdr_feed=broken), str(tmp_path / "failed"))
    assert failed.core.failed == ["cdr"]
    waiting = failed.next_tables.table("staging_cdr")
    assert waiting.count() > 0
    mended = with_archived(failed.next_tables, "cdr_data_20250701.csv").with_tables(
        staging_cdr=waiting.withColumn("call_cost", F.abs("call_cost").cast(waiting.schema["call_cost"].dataType)))
    following = run_daily_load(spark, mended, str(tmp_path / "following"))
    assert not following.core.failed and following.core.cdr_inserts.count() > 0
    assert following.next_tables.table("staging_cdr").count() == 0
    # The corrected file itself replaces the lines that wait, so each is stored once.
    corrected = run_daily_load(spark, failed.next_tables.with_tables(cdr_feed=good), str(tmp_path / "corrected"))
    lines = corrected.core.cdr_inserts.groupBy("source_file_name", "line_no").count()
    assert not corrected.core.failed and lines.count() > 0 and lines.where("count > 1").isEmpty()
