"""Jobs that ask the statistics service for just what is wanted: latest points, chosen periods, missing spans.

Each takes its answers from a function of the requests. With ``fetch.live_answers`` that is the
live service; the registered jobs replay recorded answers in its place. Answers are stored
before use, so the service is asked once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators import loads, metrics
from seriesmart.plans import extract
from seriesmart.plans.runs import RECORDED_RUN, RunParameters
from seriesmart.session import new_work_dir
from seriesmart.sinks.files import log_extracts
from seriesmart.sinks.tables import read_current, replace_table
from seriesmart.sources import api, fetch
from seriesmart.sources.tables import Tables

Ask = Callable[[DataFrame], DataFrame]


def _kept(rows: DataFrame, path: str) -> DataFrame:
    replace_table(rows, path)
    return read_current(rows.sparkSession, path, rows.schema)


def extract_latest_points(registry: DataFrame, ask: Ask, out: str, params: RunParameters = RECORDED_RUN) -> DataFrame:
    """Ask for the last points of every registered series; returns the outcome of each request.

    Stores the answers under ``answers``, every item with the reason if it was set aside under
    ``items``, and the run date's audit copy of the valid ones under ``audit``. A series that
    fails or has nothing stops no other.
    """
    answers = _kept(ask(fetch.latest_requests(registry)), f"{out}/answers")
    items = _kept(loads.answer_items(answers), f"{out}/items")
    log_extracts(items.filter("reason is null").select(
        F.lit(params.run_date).alias("run_date"), "series_id", F.col("position").cast("int").alias("item_no"),
        F.date_format("obs_date", "yyyy-MM-dd").alias("data"), F.col("value").cast("double").alias("valor"),
        F.lit(params.run_ts).cast("timestamp_ntz").alias("extracted_at")), f"{out}/audit")
    return loads.latest_outcomes(answers, items).select(
        "series_id", F.lit(fetch.latest_text(params.latest_n)).alias("query_text"), "attempts", "http_status", "points", "last_date", "saved")


def fetch_latest_points(spark: SparkSession, root: str) -> DataFrame:
    """The daily extraction: the last five points of every registered series, and how each request went."""
    t = Tables(spark, root)
    return extract_latest_points(t.series_registry, lambda requests: fetch.recorded_latest(requests, t.api_responses, RECORDED_RUN.latest_n),
                                 new_work_dir(spark, "latest"))


def read_service(requests: DataFrame, ask: Ask, out: str) -> DataFrame:
    """The observations that the service has for ``requests``, with the window each was asked for in.

    Malformed items are kept under ``items`` with the reason; series with a failed request give no rows.
    """
    answers = _kept(ask(requests), f"{out}/answers")
    return loads.answered_observations(answers, _kept(loads.answer_items(answers), f"{out}/items"))


def _replayed(spark: SparkSession, root: str) -> Ask:
    """The service as the recorded refetch shows it."""
    content = extract.refetched_history(spark, root)
    return lambda requests: fetch.stored_answers(requests, content)


def service_scan(spark: SparkSession, root: str, unit: str = "currency per USD", date_from: str = "2008-01-01",
                 date_to: str = "2019-12-31") -> DataFrame:
    """The series of one ``unit`` between two dates, exchange rates from 2008 to 2019 by default; nothing else is asked for."""
    chosen = (Tables(spark, root).series_registry.filter(F.col("unit") == unit)
              .withColumn("start_date", F.greatest("start_date", F.lit(date_from).cast("date"))))
    return read_service(api.request_windows(chosen, date_to, RECORDED_RUN.window_years), _replayed(spark, root),
                        new_work_dir(spark, "service-scan"))


def top_up(history: DataFrame, registry: DataFrame, ask: Ask, out: str, params: RunParameters = RECORDED_RUN) -> DataFrame:
    """Add to ``history`` what the service has before and after its stored dates, and recompute the metrics.

    Stored rows keep their value; ``added`` marks the new ones. The result is stored under
    ``history``. Once a series is complete up to the run date nothing is asked for it again.
    """
    requests = api.missing_windows(registry, history, params.run_date, params.window_years)
    new = read_service(requests, ask, out).select("series_id", "obs_date", "value", F.lit(True).alias("added"))
    rows = history.select("series_id", "obs_date", "value", F.lit(False).alias("added")).unionByName(new)
    return _kept(metrics.enrich_history(rows, registry, params.window_rows).select(*schemas.ENRICHED_HISTORY.fieldNames(), "added"),
                 f"{out}/history")


def top_up_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history brought up to date with as few requests as possible."""
    t = Tables(spark, root)
    return top_up(t.series_history, t.series_registry, _replayed(spark, root), new_work_dir(spark, "top-up"))
