"""Merged loads of the observations table: same rows, fewer folders, no shuffle of stored rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators import loads
from seriesmart.sinks.tables import AppendOnlyTable
from seriesmart.streaming.ingest import StreamingLoad, run_stream

NOW = dt.datetime(2026, 6, 30, 6)


def day(number: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=number)


def incoming(spark, first: int, last: int, value: str = "1"):
    """Made-up rows of three series for the days from ``first`` to before ``last``."""
    rows = [(s, day(n), Decimal(value), n, n, day(n), NOW) for s in (1, 2, 3) for n in range(first, last)]
    return spark.createDataFrame(rows, "series_id long, obs_date date, value decimal(20,8), arrival_id long, item_no int,"
                                       " run_date date, extracted_at timestamp_ntz")


def stored(spark):
    return spark.createDataFrame([(1, day(0), Decimal(9), NOW), (4, day(2), Decimal(8), NOW)], schemas.OBSERVATIONS)


def rows_of(table: AppendOnlyTable) -> list:
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark):
    made = AppendOnlyTable(spark, f"{tempfile.mkdtemp(dir='/tmp')}/it's here", stored(spark))
    for first in (0, 5, 10):
        made.load(incoming(spark, first, first + 7), NOW)
    return made


def test_merging_changes_no_row(spark, table):
    before = rows_of(table)
    assert len(before) == 3 * 17 + 1 and len(table.unmerged_loads()) == 3
    table.merge(buckets=4)
    assert rows_of(table) == before and table.unmerged_loads() == []
    assert table.load(incoming(spark, 0, 20, "5"), NOW)["inserted"] == 3 * 3   # stored values stay
    after = rows_of(table)
    assert set(before) < set(after)
    table.merge(buckets=3)
    assert rows_of(table) == after
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("merged_")]:
        spark.sql(f"DROP TABLE {name}")   # as in a new session, which doesn't know the buckets yet
    assert rows_of(AppendOnlyTable(spark, table.path, stored(spark))) == after


def test_interrupted_merge_counts_for_nothing(spark, table, monkeypatch):
    before = rows_of(table)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)   # the rows are copied, the note isn't written
        with pytest.raises(InterruptedError):
            table.merge(buckets=2)
    assert len(table.unmerged_loads()) == 3 and rows_of(table) == before


def test_stored_side_of_a_load_is_not_shuffled(spark, table):
    table.merge()
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "-1")
        plan = loads.rows_to_insert(incoming(spark, 0, 30), table.parts(), NOW)
        assert plan.count() == 3 * 13
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(size, before)
    scan = next(line for line in text.splitlines() if "merged_" in line)
    assert "Bucketed: true" in scan and text.count("Exchange") == 1, text   # that of the incoming rows


def test_stream_merges_its_loads(spark):
    work = tempfile.mkdtemp(dir="/tmp")
    names = schemas.DAILY_SNAPSHOTS.fieldNames()
    for first in (0, 4, 8):
        (incoming(spark, first, first + 5).withColumns({"data": F.col("obs_date").cast("string"), "valor": F.col("value").cast("double"),
                                                        "item_no": F.col("item_no").cast("int")})
         .select(*names).coalesce(1).write.parquet(f"{work}/in/run={first}"))
    load = StreamingLoad(spark, f"{work}/stream", observations=stored(spark), merge_after=2)
    run_stream(spark, f"{work}/in/*", load, 1)
    assert len(load.table.loads()) == 3 and len(load.table.unmerged_loads()) == 1
    assert load.table.read().count() == 3 * 13 + 1
    assert load.audit().agg(F.sum("inserted")).first()[0] == 3 * 13 - 1
