"""Properties: idempotent loads, batch-independent streaming, whole replacement, plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators import ingest, loads, marts, metrics, quality
from seriesmart.plans import backfill, history
from seriesmart.sinks.tables import AppendOnlyTable, read_current, replace_table
from seriesmart.streaming.ingest import StreamingLoad, run_stream
from seriesmart.sources.tables import Tables

D = dt.date
TS = dt.datetime


def scratch() -> str:
    return tempfile.mkdtemp(prefix="seriesmart-prop-", dir="/tmp")


def snapshot_rows():
    """Daily extract rows made up for the test: repeats, a revision, NaN, a bad date, a late key."""
    rows = []
    aid = 0
    for run in range(3):
        run_date = D(2025, 7, 1) + dt.timedelta(days=run)
        for item in range(4):
            aid += 1
            day = D(2025, 6, 26) + dt.timedelta(days=run + item)
            value = 1.0 + (run + item) / 10
            if run == 2 and item == 0:
                value = 9.9            # revision of a key first seen on the first run
            rows.append((aid, run_date, 11, item, day.isoformat(), value, TS(2025, 7, 1 + run, 6)))
    rows += [(100, D(2025, 7, 2), 11, 5, "2020-01-02", 3.5, TS(2025, 7, 2, 6)),     # late key
             (101, D(2025, 7, 2), 11, 4, "2025-13-01", 1.0, TS(2025, 7, 2, 6)),     # bad date
             (102, D(2025, 7, 3), 1, 0, "2025-07-01", float("nan"), TS(2025, 7, 3, 6)),
             (103, D(2025, 7, 3), 1, 1, "2025-07-02", 5.5, TS(2025, 7, 3, 6)),
             (104, D(2025, 7, 3), 1, 1, "2025-07-02", 5.5, TS(2025, 7, 3, 7))]     # same-day rerun
    return rows


def stored_rows():
    return [(11, D(2025, 6, 27), Decimal("7.00000000"), TS(2025, 6, 28, 6))]


def key_values(df):
    return sorted((r.series_id, r.obs_date, r.value) for r in df.collect())


def test_loading_twice_equals_loading_once(spark):
    snaps = spark.createDataFrame(snapshot_rows(), schemas.DAILY_SNAPSHOTS)
    table = AppendOnlyTable(spark, f"{scratch()}/obs", spark.createDataFrame(stored_rows(), schemas.OBSERVATIONS))
    valid = ingest.valid_snapshots(snaps)
    first = table.load(valid, TS(2026, 6, 30, 6))
    after_one = key_values(table.read())
    second = table.load(valid, TS(2026, 7, 1, 6))
    assert second["inserted"] == 0 and second["ignored"] == second["incoming"]
    assert key_values(table.read()) == after_one
    assert first["inserted"] == len(after_one) - 1
    stored = dict(((r[0], r[1]), r[2]) for r in after_one)
    assert stored[(11, D(2025, 6, 27))] == Decimal("7.00000000")      # stored row never changes
    assert stored[(11, D(2025, 6, 28))] == Decimal("1.2")             # first arrival wins
    assert (1, D(2025, 7, 1)) not in stored                            # NaN is not an arrival


def _stage_runs(spark, folder):
    snaps = spark.createDataFrame(snapshot_rows(), schemas.DAILY_SNAPSHOTS)
    for i, run_date in enumerate(sorted({r[1] for r in snapshot_rows()})):
        snaps.filter(F.col("run_date") == run_date).coalesce(1).write.parquet(f"{folder}/run={i}")
    return snaps


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_stream_result_does_not_depend_on_batching_or_restart(spark, files_per_batch):
    work = scratch()
    snaps = _stage_runs(spark, f"{work}/in")
    seed = spark.createDataFrame(stored_rows(), schemas.OBSERVATIONS)
    load = StreamingLoad(spark, f"{work}/stream", observations=seed)
    run_stream(spark, f"{work}/in/*", load, files_per_batch)
    run_stream(spark, f"{work}/in/*", load, files_per_batch)     # restart: nothing new
    expected = seed.unionByName(loads.rows_to_insert(ingest.valid_snapshots(snaps), seed,
                                                     TS(2026, 6, 30, 6)))
    assert key_values(load.table.read()) == key_values(expected)
    audit = load.audit().agg(F.sum("inserted"), F.sum("rejected")).first()
    assert audit[0] == expected.count() - 1 and audit[1] == 2


def test_replayed_batch_inserts_nothing(spark):
    work = scratch()
    snaps = spark.createDataFrame(snapshot_rows(), schemas.DAILY_SNAPSHOTS)
    load = StreamingLoad(spark, work, observations=spark.createDataFrame(stored_rows(), schemas.OBSERVATIONS))
    load(snaps, 0)
    before, counts = key_values(load.table.read()), load.audit().select("inserted", "ignored").collect()
    load(snaps, 0)
    assert key_values(load.table.read()) == before
    assert load.audit().select("inserted", "ignored").collect() == counts and counts[0].inserted > 0


def test_refused_reload_keeps_former_content(spark):
    root = f"{scratch()}/history"
    former = spark.createDataFrame([(5, D(2024, 1, 2), Decimal("1"), 2024)], schemas.SERIES_HISTORY)
    replace_table(former, root)
    landed = spark.createDataFrame([("5.json", 0, "2024-01-02", 1.0), ("5.json", 1, "2024-01-02", 2.0)],
                                   schemas.LANDED_FILES)
    reg = spark.createDataFrame([(5, "s", "S", "daily", D(2000, 1, 1), "u")], schemas.SERIES_REGISTRY)
    with pytest.raises(quality.ConstraintViolation):
        backfill.reload_history(spark, landed, reg, root)
    assert read_current(spark, root).count() == 1
    good = landed.filter(F.col("item_no") == 1)
    reloaded = backfill.reload_history(spark, good, reg, root)
    assert key_values(reloaded) == [(5, D(2024, 1, 2), Decimal("2.00000000"))]


def test_mart_counts_add_up_to_fact(spark, sf001):
    t = Tables(spark, sf001)
    long = marts.label_indicators(t.series_history, t.series_registry)
    assert marts.monthly_mart(long).agg(F.sum("n_obs")).first()[0] == marts.fact_indicators(long).count()


def test_partition_count_never_changes_the_mart(spark, sf001):
    rows = []
    for n in (3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        rows.append(sorted(map(tuple, history.monthly_mart_plan(spark, sf001).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows[0] == rows[1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf001):
    t = Tables(spark, sf001)
    long = marts.label_indicators(t.series_history, t.series_registry)
    assert _plan(long).count("series_history.parquet") == 1
    dim = marts.date_dimension(long)
    assert "BroadcastHashJoin" in _plan(marts.fact_indicators(long, dim))
    mart_plan = _plan(marts.monthly_mart(long))
    assert "SinglePartition" not in mart_plan and "partial_sum" in mart_plan
    metrics_plan = _plan(history.history_with_daily(spark, sf001))
    assert "SinglePartition" not in metrics_plan


def test_interrupted_load_counts_for_nothing(spark):
    path = f"{scratch()}/obs"
    stored = spark.createDataFrame(stored_rows(), schemas.OBSERVATIONS)
    # What a load leaves when it is stopped before it commits.
    stored.write.parquet(f"{path}/load_id=batch-1")
    storage = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/load_id=batch-1/_SUCCESS")
    storage.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(storage, False)
    table = AppendOnlyTable(spark, path, stored)
    assert table.loads() == [] and key_values(table.read()) == key_values(stored)


def test_large_year_is_written_by_several_tasks(spark):
    from seriesmart.sinks.tables import write_year_partitioned
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    path = f"{scratch()}/by_year"
    rows = spark.range(200_000).select(F.col("id").alias("series_id"), F.rand(1).alias("value"),
                                       F.lit(2024).alias("year"))
    try:
        spark.conf.set(size, "200k")
        write_year_partitioned(rows, path)
        write_year_partitioned(rows, path)
    finally:
        spark.conf.set(size, before)
    written = spark.read.parquet(path)
    assert written.count() == 200_000 and len(written.inputFiles()) > 1


def test_one_bad_item_costs_no_other(spark):
    from seriesmart.operators.payloads import payload_items
    good = '{"data":"02/01/2024","valor":"1.5"}'
    bodies = {1: f'[{{"data":"01/01/2024","data":"03/01/2024","valor":"2"}},{good}]', 2: f"[{good}] x", 3: "[] x",
              4: "[{'data':'02/01/2024','valor':'1'}]", 5: f" [{good}]\n", 6: "[]"}
    rows = spark.createDataFrame([(i, 1, "range", 0, None, 1, 200, b) for i, b in bodies.items()],
                                 "response_id long, series_id long, request_kind string, window_no int,"
                                 " latest_n int, attempt int, http_status int, body string")
    found = {(r.response_id, r.position): r.reason for r in payload_items(rows).collect()}
    assert found[(1, 1)] is None and found[(5, 0)] is None
    assert [found[(i, None)] for i in (2, 3, 4)] == ["bad_body"] * 3
    assert len(found) == 6


def test_wide_averages_take_no_sliding_frame(spark):
    registry = spark.createDataFrame([(1, "a", "A", "daily", D(2024, 1, 1), "x")], schemas.SERIES_REGISTRY)
    days = [D(2024, 1, 1) + dt.timedelta(days=n) for n in range(12)]
    # Made up for the test, with missing values at the start and in a row.
    values = [None, Decimal("0.1"), Decimal("999999999999.99999999"), Decimal("-3"), None, None, None, Decimal("7.00000001"), 0, 1, 2, 3]
    rows = spark.createDataFrame([(1, d, v if v is None else Decimal(v)) for d, v in zip(days, values)],
                                 "series_id long, obs_date date, value decimal(20,8)")
    found = metrics.enrich_history(rows, registry, 3)
    assert "RowFrame, -2, currentrow" not in _plan(found)
    expected = {}
    for i, day in enumerate(days):
        known = [Decimal(v) for v in values[max(0, i - 2):i + 1] if v is not None]
        expected[day] = float(sum(known)) / len(known) if known else None
    assert {r.obs_date: r.moving_avg for r in found.collect()} == expected
