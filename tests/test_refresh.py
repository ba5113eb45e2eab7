"""Mart refreshes by group, changes after a refetch, accumulated rates. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from seriesmart import schemas
from seriesmart.operators import marts, metrics
from seriesmart.plans import extract
from seriesmart.session import new_work_dir
from seriesmart.streaming.ingest import StreamingLoad, run_stream

D = dt.date
REGISTRY = [(1, "a", "A", "daily", D(2024, 1, 1), "percent per day"), (2, "b", "A", "daily", D(2024, 1, 1), "index"),
            (3, "c", "B", "daily", D(2024, 1, 1), "percent per month"), (4, "d", "C", "daily", D(2024, 1, 1), "index")]


def history(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(v), d.year) for s, d, v in rows], schemas.SERIES_HISTORY)


def rows_of(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_only_touched_groups_are_recomputed(spark, files_per_batch):
    registry = spark.createDataFrame(REGISTRY, schemas.SERIES_REGISTRY)
    past = history(spark, [(s, D(2024, m, 2), str(s + m)) for s in (1, 2, 3, 4) for m in (1, 2)])
    # Series 3 brings only a date that the history has, series 9 isn't registered.
    arrivals = [(1, "2024-02-03"), (3, "2024-02-02"), (9, "2024-02-03"), (1, "2024-03-01"), (4, "2024-03-04")]
    work = new_work_dir(spark, "refresh")
    for i, (series, day) in enumerate(arrivals):
        spark.createDataFrame([(i, D(2024, 3, 5), series, 0, day, 7.0, dt.datetime(2024, 3, 5, 6, i))],
                              schemas.DAILY_SNAPSHOTS).coalesce(1).write.parquet(f"{work}/in/run={i}")
    seed = spark.createDataFrame([(2, D(2024, 3, 1), Decimal(5), dt.datetime(2024, 3, 1))], schemas.OBSERVATIONS)

    def load():
        return StreamingLoad(spark, f"{work}/stream", seed, past, registry)

    first = load()
    run_stream(spark, f"{work}/in/*", first, files_per_batch)
    result = rows_of(first.mart())
    whole = marts.monthly_mart_with_daily(past, first.table.read(), registry)
    assert rows_of(first.mart().drop("refreshed")) == rows_of(whole)
    assert {(r.indicator, r.refreshed) for r in first.mart().collect()} == {("A", True), ("B", False), ("C", True)}
    again = load()
    run_stream(spark, f"{work}/in/*", again, files_per_batch)   # a restart finds nothing new
    again.refresh_mart(0)                                       # a replay changes nothing
    assert rows_of(again.mart()) == result


def test_changes_after_refetch(spark):
    registry = spark.createDataFrame(REGISTRY, schemas.SERIES_REGISTRY)
    stored = history(spark, [(3, D(2024, 1, 2), "1"), (3, D(2024, 2, 2), "2"), (3, D(2024, 3, 2), "3"),
                             (4, D(2024, 1, 2), "1"), (1, D(2024, 1, 2), "1")])
    fetched = history(spark, [(3, D(2024, 2, 2), "4"), (3, D(2024, 3, 2), "3"), (4, D(2024, 1, 2), "1"),
                              (4, D(2024, 2, 2), "1")]).drop("year")
    got = extract.replace_histories(stored, fetched, registry, new_work_dir(spark, "changes")).collect()
    assert {(r.year_month, r.indicator, r.change, r.old_avg_value, r.new_avg_value, r.old_mom_pct_change,
             r.new_mom_pct_change) for r in got} == {
        ("2024-01", "B", "removed", 1, None, None, None), ("2024-02", "B", "changed", 2, 4, 100, None),
        ("2024-03", "B", "changed", 3, 3, 50, -25), ("2024-02", "C", "added", None, 1, None, 0)}


def test_accumulated_rates(spark):
    registry = spark.createDataFrame(REGISTRY, schemas.SERIES_REGISTRY)
    months = [D(2023 + m // 12, m % 12 + 1, 1) for m in range(14)]
    rows = [(3, d, "1") for d in months if d != D(2023, 1, 1)] + [(2, D(2024, 1, 1), "5")]
    rows += [(1, D(2024, 1, 2), "10"), (1, D(2024, 1, 3), "-10"), (1, D(2024, 2, 3), "-100"), (1, D(2024, 3, 3), "-300")]
    got = {(r.series_id, r.year_month): r for r in
           metrics.accumulated_rates(history(spark, rows), registry).collect()}
    assert {k[0] for k in got} == {1, 3} and len(got) == 16
    assert [round(got[1, f"2024-0{m}"].factor, 12) for m in (1, 2, 3)] == [0.99, 0, -2]
    assert got[1, "2024-01"].n_obs == 2 and got[1, "2024-01"].indicator == "A"
    assert got[3, "2023-12"].factor_12m is None
    assert got[3, "2024-01"].factor_12m == pytest.approx(1.01 ** 12)
