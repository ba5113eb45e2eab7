"""Run parameters of the recorded daily run the stored tables describe."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParameters:
    run_date: dt.date          # the daily run's date; request windows end on it
    run_ts: dt.datetime        # the load instant stamped on rows the run inserts
    latest_n: int = 5          # points asked for by the daily latest-point requests
    window_years: int = 10     # maximum span of one range request
    window_rows: int = 30      # rows in the moving average


RECORDED_RUN = RunParameters(run_date=dt.date(2026, 6, 30),
                             run_ts=dt.datetime(2026, 6, 30, 6, 0, 0))

# Lower bound of the range scan the daily report shows.
RANGE_SCAN_FROM = dt.date(2000, 1, 1)
