"""Command line for the daily jobs, for ``spark-submit`` or ``python -m randflow``.

    python -m randflow daily-load --store /data/store --drop /data/drop --out /data/runs/2025-07-01
    python -m randflow bill-run   --store /data/store --out /data/runs/bill-2025-06 --billing-date 2025-06-15
    python -m randflow payments   --store /data/store --out /data/runs/pay-2025-07-01

``--store`` holds one Parquet table per name; ``--drop`` (optional) holds the
day's dated CSV feed files, which then replace the stored feed tables. Each
run writes under ``--out``, which must be a new folder, and prints a summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from randflow.plans.billing import run_monthly_bills
from randflow.plans.daily import run_daily_load
from randflow.plans.payments import apply_payments
from randflow.session import build_session
from randflow.settings import RunSettings
from randflow.sources.feeds import csv_feed_tables
from randflow.sources.tables import TableSet


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="randflow", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["daily-load", "bill-run", "payments"])
    parser.add_argument("--store", required=True, help="folder with one Parquet table per name")
    parser.add_argument("--out", required=True, help="new folder for this run's outputs")
    parser.add_argument("--drop", help="folder with the day's dated CSV feed files")
    parser.add_argument("--master", help="Spark master; omit under spark-submit")
    defaults = RunSettings()
    parser.add_argument("--run-date", type=_date, default=defaults.run_date)
    parser.add_argument("--load-time", type=_time, default=defaults.load_time)
    parser.add_argument("--billing-date", type=_date, default=defaults.billing_date)
    parser.add_argument("--bill-time", type=_time, default=defaults.bill_time)
    parser.add_argument("--whole-last-day", action="store_true",
                        help="bill the whole last day of the period")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master)
    settings = RunSettings(run_date=args.run_date, load_time=args.load_time, billing_date=args.billing_date,
                           bill_time=args.bill_time, whole_last_day=args.whole_last_day)
    tables = TableSet(spark, args.store)
    if args.drop:
        tables = tables.with_tables(**csv_feed_tables(spark, args.drop))
    if args.command == "daily-load":
        run_daily_load(spark, tables, args.out, settings).files.show(truncate=False)
    elif args.command == "bill-run":
        run = run_monthly_bills(spark, tables, args.out, settings)
        run.period_invoices.groupBy("is_new", "status").count().show()
    else:
        run = apply_payments(spark, tables.payment_request, tables.invoice, args.out, settings.load_time,
                             settings.load_user, tables.last_id("payment", "payment_id"),
                             tables.last_id("notification", "notification_id"))
        run.outcomes.groupBy("outcome").count().show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
