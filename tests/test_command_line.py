"""The command line runs a job end to end on a store folder."""

from __future__ import annotations

from randflow.__main__ import main, parse
from randflow.plans.payments import apply_payments
from randflow.settings import RunSettings
from randflow.sources.tables import TableSet


def test_arguments_default_to_the_daily_cycle():
    args = parse(["bill-run", "--store", "s", "--out", "o"])
    assert str(args.billing_date) == "2025-06-15" and not args.whole_last_day


def test_bill_run_from_the_command_line(spark, data_root, tmp_path, capsys):
    out = tmp_path / "bill"
    assert main(["bill-run", "--store", f"{data_root}/sf0.001", "--out", str(out)]) == 0
    assert (out / "invoice").exists() and (out / "notification").exists()
    assert "is_new" in capsys.readouterr().out


def test_a_second_payment_batch_gets_new_ids(spark, data_root, tmp_path):
    tables = TableSet(spark, f"{data_root}/sf0.001")
    ids, notes = set(), set()
    for batch in ("first", "second"):
        out = str(tmp_path / batch)
        apply_payments(spark, tables.payment_request, tables.invoice, out, RunSettings().load_time, "LOADER",
                       tables.last_id("payment", "payment_id"), tables.last_id("notification", "notification_id"))
        payments, alerts = spark.read.parquet(f"{out}/payment"), spark.read.parquet(f"{out}/notification")
        found = {r.payment_id for r in payments.collect()}, {r.notification_id for r in alerts.collect()}
        assert found[0] and not ids & found[0] and not notes & found[1]
        ids, notes = ids | found[0], notes | found[1]
        tables = tables.with_tables(payment=payments, notification=alerts)
