"""Asking the service for just what is missing, and comparing what it has. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from seriesmart import schemas
from seriesmart.operators import marts, metrics
from seriesmart.plans import extract, service
from seriesmart.session import new_work_dir
from seriesmart.sources import api
from seriesmart.sources.tables import Tables
from seriesmart.streaming.ingest import StreamingMetrics, run_stream

D = dt.date
DAY = dt.timedelta(1)
END = D(2026, 6, 30)
OBSERVED = "series_id long, obs_date date, value decimal(20,8)"


def registry(spark, rows):
    return spark.createDataFrame([(i, f"s{i}", f"S{i}", freq, start, unit) for i, freq, start, unit in rows], schemas.SERIES_REGISTRY)


def stored_history(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(v), d.year) for s, d, v in rows], schemas.SERIES_HISTORY)


def test_only_missing_spans_are_asked_for(spark):
    rng = random.Random(8)
    series = [(i, "daily", D(1990, 1, 1) + rng.randint(0, 14000) * DAY, "x") for i in range(60)]
    past = [(i, D(1995, 1, 1) + rng.randint(0, 11600) * DAY, "1") for i in range(0, 60, 2) for _ in range(2)]
    windows = defaultdict(list)
    for r in api.missing_windows(registry(spark, series), stored_history(spark, past), END).collect():
        windows[r.series_id].append((r.window_no, r.date_from, r.date_to))
    for i, _, start, _ in series:
        days = [d for s, d, _ in past if s == i]
        due = {start + n * DAY for n in range((END - start).days + 1)}
        due -= {min(days) + n * DAY for n in range((max(days) - min(days)).days + 1)} if days else set()
        asked = [a + n * DAY for _, a, b in windows[i] for n in range((b - a).days + 1)]
        assert sorted(due) == sorted(asked)
        assert sorted(no for no, _, _ in windows[i]) == list(range(len(windows[i])))
        assert all(b <= D(a.year + 10, a.month, min(a.day, 28)) + 3 * DAY for _, a, b in windows[i])


def test_service_scan_equals_filtered_history(spark, sf0001):
    """Over stored tables, read whole and in two parts."""
    whole, *parts = (service.service_scan(spark, sf0001, date_from=a, date_to=b).collect() for a, b in
                     (("2008-01-01", "2019-12-31"), ("2008-01-01", "2013-05-05"), ("2013-05-06", "2019-12-31")))
    chosen = {r.series_id: r.start_date for r in Tables(spark, sf0001).series_registry.filter("unit = 'currency per USD'").collect()}
    expected = {(r.series_id, r.obs_date, r.value) for r in extract.refetched_history(spark, sf0001).collect()
                if r.series_id in chosen and max(chosen[r.series_id], D(2008, 1, 1)) <= r.obs_date <= D(2019, 12, 31)}
    assert expected and len(whole) == len(expected)
    assert {tuple(r)[:3] for r in whole} == expected == {tuple(r)[:3] for part in parts for r in part}
    assert all(r.request_from <= r.obs_date <= r.request_to for r in whole)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_streamed_metrics_change_only_near_new_rows(spark, files_per_batch):
    series = registry(spark, [(1, "daily", D(2024, 1, 1), "x"), (2, "monthly", D(2024, 1, 1), "x"), (3, "daily", D(2024, 1, 1), "x")])
    past = stored_history(spark, [(s, D(2024, 1, 1) + 2 * n * DAY, str(n * n % 17 + 1)) for s in (1, 2, 3) for n in range(60)])
    # The second arrival of series 1 is late; series 3 brings only a date that the history has.
    arrivals = [(1, D(2024, 5, 1)), (1, D(2024, 1, 20)), (2, D(2024, 2, 1)), (3, D(2024, 1, 3)), (9, D(2024, 1, 3))]
    work = new_work_dir(spark, "metrics")
    for i, (s, day) in enumerate(arrivals):
        spark.createDataFrame([(i, D(2024, 6, 1), s, 0, str(day), 7.0, dt.datetime(2024, 6, 1, 6, i))],
                              schemas.DAILY_SNAPSHOTS).coalesce(1).write.parquet(f"{work}/in/run={i}")

    def load():
        return StreamingMetrics(spark, f"{work}/stream", spark.createDataFrame([], schemas.OBSERVATIONS), past, series)

    first = load()
    run_stream(spark, f"{work}/in/*", first, files_per_batch)
    rows = {(r.series_id, r.obs_date): r for r in first.changed_metrics().collect()}
    whole = metrics.enrich_history(marts.combine_history_with_daily(past, first.table.read()), series)
    for r in whole.collect():
        found = rows.get((r.series_id, r.obs_date))
        assert found is None or (found.value, found.moving_avg, found.pct_change) == (r.value, r.moving_avg, r.pct_change)
    new = {key for key, r in rows.items() if r.is_new}
    assert new == {(s, d) for s, d in arrivals if s != 3}
    assert {s: sum(key[0] == s for key in rows) for s in (1, 2, 3, 9)} == {1: 31, 2: 2, 3: 0, 9: 1}
    again = load()
    run_stream(spark, f"{work}/in/*", again, files_per_batch)
    again.refresh_metrics(0)    # a replay changes nothing
    assert {(r.series_id, r.obs_date): r for r in again.changed_metrics().collect()} == rows
