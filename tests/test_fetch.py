"""Requests, retries and landing of full histories. All answers here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from seriesmart import schemas
from seriesmart.plans import backfill, extract
from seriesmart.session import new_work_dir
from seriesmart.sinks.tables import read_current

D = dt.date
REQUESTS = "series_id long, window_no int, date_from date, date_to date"
ATTEMPTS = "series_id long, date_from date, date_to date, attempt int, http_status int, body string"
HISTORY = "series_id long, obs_date date, value decimal(20,8)"
ANSWERS = "series_id long, window_no int, http_status int, body string"


def test_backfill_sets_bad_rows_aside(spark):
    landed = spark.createDataFrame([("1.json", 0, "2024-01-02", 1.0), ("1.json", 1, "2024-01-03", float("nan")),
                                    ("1.json", 2, "soon", 1.0)], schemas.LANDED_FILES)
    registry = spark.createDataFrame([(1, "a", "A", "daily", D(2024, 1, 1), "%")], schemas.SERIES_REGISTRY)
    paths = backfill.backfill(landed, registry, new_work_dir(spark, "quarantine"))
    assert read_current(spark, paths["table"]).count() == 1
    aside = read_current(spark, paths["quarantine"]).collect()
    assert {(r.item_no, r.reason) for r in aside} == {(1, "bad_value"), (2, "bad_date")}


def test_bodies_are_not_sent_to_every_machine(spark, sf0001):
    plan = extract._refetch_answers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftOuter, BuildRight" not in plan
