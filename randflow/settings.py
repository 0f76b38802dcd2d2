"""Run parameters shared by the jobs.

Every job takes its clock and user from a :class:`RunSettings` so that results
are repeatable: nothing reads the wall clock. The defaults describe the daily
cycle of 2025-07-01 (feeds dated 20250701, the June 2025 bill run at 02:00 and
the core load at 06:00); pass your own settings for any other day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunSettings:
    # Date in the feed file names, e.g. cdr_data_20250701.csv.
    run_date: dt.date = dt.date(2025, 7, 1)
    # Time stamped on staging, merges, history and the error log.
    load_time: dt.datetime = dt.datetime(2025, 7, 1, 6, 0, 0)
    load_user: str = "LOADER"
    # Any day of the month to bill; the period is that calendar month.
    billing_date: dt.date = dt.date(2025, 6, 15)
    # Time stamped on invoices, billing notifications and invoice history.
    bill_time: dt.datetime = dt.datetime(2025, 7, 1, 2, 0, 0)
    bill_user: str = "SYSTEM"
    # Day against which due dates are aged and invoices marked overdue.
    as_of: dt.date = dt.date(2025, 7, 1)
    # Bill the whole last day of the period instead of stopping at its 00:00:00.
    whole_last_day: bool = False

    def with_(self, **changes) -> "RunSettings":
        return replace(self, **changes)

    @property
    def period_start(self) -> dt.date:
        return self.billing_date.replace(day=1)

    @property
    def period_end(self) -> dt.date:
        first_next = (self.period_start + dt.timedelta(days=32)).replace(day=1)
        return first_next - dt.timedelta(days=1)

    def feed_file(self, feed: str) -> str:
        """Name of a feed's file for the run date: <feed>_data_yyyyMMdd.csv."""
        return f"{feed}_data_{self.run_date:%Y%m%d}.csv"
