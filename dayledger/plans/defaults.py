"""Default parameters of the packaged jobs and reports.

They describe one example deployment: runs through 2026-01-24 are published,
the log holds everything ingested before 2026-01-25, and deliveries after that
are still to be appended.  Every job takes these as overridable arguments.
"""

from __future__ import annotations

import datetime as dt

PROCESS_DATE = dt.date(2026, 1, 20)  # default process date of a daily run
LOOKBACK_DAYS = 2  # default lookback: the window is [P - 2, P]
EMPTY_RESTATE_DATE = dt.date(2026, 1, 12)  # example window cleared by an empty restatement
REFRESH_DATE = dt.date(2026, 1, 26)  # first daily run after deliveries arrive
FIRST_RUN = dt.date(2025, 11, 1)  # first process date of the daily runs
BACKFILL_FIRST = dt.date(2026, 1, 10)  # example backfill range, first process date
BACKFILL_LAST = dt.date(2026, 1, 24)  # example backfill range, last process date
AS_OF_INSTANT = dt.datetime(2026, 1, 15)  # example point-in-time view (UTC)
REVISION_FIRST_DAY = dt.date(2026, 1, 10)  # business dates whose revisions are traced
REVISION_LAST_DAY = dt.date(2026, 1, 20)
DIFF_EARLIER = dt.date(2026, 1, 19)  # two consecutive runs compared by summary_diff_between_runs
DIFF_LATER = dt.date(2026, 1, 20)
MAX_LOOKBACK_STUDIED = 14  # lookback lengths compared by lookback_coverage: 0..14
EVENTS_PROCESS_DATE = dt.date(2024, 1, 16)  # process date for the order log derived from `events`
TOP_CUSTOMERS = 10  # customers kept per day by top_customers_by_amount
