"""Recorded API responses: request outcomes, request windows and the two scans.

Each row of the response table is one HTTP attempt.  A request is
``(series_id, request_kind, window_no)`` (``window_no`` null for latest-point
requests); its outcome is that of its highest attempt.  Only metadata columns
take part in the outcome shuffle, never the bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.operators.payloads import valid_items

REQUEST_KEY = ["series_id", "request_kind", "window_no"]
WINDOW_YEARS = 10


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request: attempts, final status and error, success, and whole-series failure.

    ``series_failed`` is true when any request of the same series and kind did
    not succeed, so one failed window fails its series and no other.
    """
    meta = responses.select(*REQUEST_KEY, "attempt", "response_id", "http_status", "error")
    per_request = (meta.groupBy(*REQUEST_KEY)
                   .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
                        F.max_by(F.struct("http_status", "error", "response_id"),
                                 F.struct("attempt", "response_id")).alias("last")))
    succeeded = F.coalesce(F.col("last.http_status") == 200, F.lit(False))
    series = Window.partitionBy("series_id", "request_kind")
    return (per_request
            .select(*REQUEST_KEY, "attempts",
                    F.col("last.http_status").alias("http_status"),
                    F.col("last.error").alias("error"),
                    succeeded.alias("succeeded"),
                    F.col("last.response_id").alias("final_response_id"))
            .withColumn("series_failed", F.max(~F.col("succeeded")).over(series)))


def fetch_with_status(responses: DataFrame) -> DataFrame:
    """Outcome of every request after retries, with the series-as-a-unit failure flag."""
    return request_outcomes(responses).select(
        *REQUEST_KEY, "attempts", "http_status", "error", "succeeded", "series_failed")


def request_windows(registry: DataFrame, as_of, years: int = WINDOW_YEARS) -> DataFrame:
    """Split each series' span from ``start_date`` to ``as_of`` into inclusive windows.

    A window starting on ``s`` ends on the earlier of ``as_of`` and ``s`` plus
    ``years`` calendar years (29 February becomes 28 February); the next one
    starts the day after.  Starts are folded one from the other, because each
    step's clamp to a month end carries into the next.  A series starting after
    ``as_of`` gets no window.  ``as_of`` can also be a column of ``registry``, for spans
    that end on different days.
    """
    months = years * 12
    span = registry.select("series_id", "start_date", _as_date(as_of).alias("as_of")).filter("start_date <= as_of")
    as_of = F.col("as_of")
    extra = (F.floor(F.months_between(as_of, F.col("start_date")) / months) + 1).cast("int")
    starts = F.aggregate(
        F.sequence(F.lit(1), extra),
        F.array(F.col("start_date")),
        lambda acc, _: F.concat(acc, F.array(F.date_add(F.add_months(F.element_at(acc, -1), months), 1))),
    )
    in_span = F.filter(starts, lambda s: s <= as_of)
    return (span.select("series_id", "as_of", F.posexplode(in_span).alias("window_no", "date_from"))
            .select("series_id", F.col("window_no").cast("int"), "date_from",
                    F.least(F.add_months("date_from", months), as_of).alias("date_to")))


def missing_spans(registry: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """``(series_id, start_date, span_to)``: what lies before and after each series' stored dates.

    A series without stored rows has one span, from its start to ``as_of``; a complete one has none.
    """
    stored = history.groupBy("series_id").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    start, end = F.col("start_date"), _as_date(as_of)
    spans = F.when(F.col("first").isNull(), F.array(F.struct(start.alias("start_date"), end.alias("span_to")))).otherwise(F.array(
        F.struct(start.alias("start_date"), F.least(F.date_sub("first", 1), end).alias("span_to")),
        F.struct(F.greatest(F.date_add("last", 1), start).alias("start_date"), end.alias("span_to"))))
    return (registry.select("series_id", "start_date").join(stored, "series_id", "left")
            .select("series_id", F.explode(spans).alias("span")).select("series_id", "span.*").filter("start_date <= span_to"))


def missing_windows(registry: DataFrame, history: DataFrame, as_of, years: int = WINDOW_YEARS) -> DataFrame:
    """Request windows over the :func:`missing_spans` alone, numbered through for each series."""
    windows = request_windows(missing_spans(registry, history, as_of), F.col("span_to"), years)
    order = Window.partitionBy("series_id").orderBy("date_from")   # a few windows a series
    return windows.withColumn("window_no", (F.row_number().over(order) - 1).cast("int"))


def _scan(responses: DataFrame, kind: str) -> DataFrame:
    return valid_items(responses.filter(F.col("request_kind") == kind))


def range_scan(responses: DataFrame, date_from, date_to=None, as_of=None) -> DataFrame:
    """Valid items of the range responses whose date lies in ``[date_from, date_to]``.

    ``date_to`` defaults to ``as_of`` (the run date), and that to today.
    """
    end = date_to if date_to is not None else (as_of if as_of is not None else dt.date.today())
    items = _scan(responses, "range")
    return (items.filter(F.col("obs_date").between(_as_date(date_from), _as_date(end)))
            .select("response_id", "position", "series_id", "obs_date", "value"))


def latest_scan(responses: DataFrame, n: int = 5) -> DataFrame:
    """Valid items of the latest-point responses asked for the last ``n`` points."""
    if n is None:
        raise ValueError("a latest-point scan needs n")
    latest = responses.filter(F.col("latest_n") == n)
    return (_scan(latest, "latest")
            .select("response_id", "series_id", "position", "obs_date", "value"))


def accepted_range_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Final range attempts of registered series whose every window succeeded.

    One row per request: ``response_id`` of its final attempt and ``window_no``.
    """
    outcomes = request_outcomes(responses.filter(F.col("request_kind") == "range"))
    registered = registry.select("series_id")
    return (outcomes.filter(~F.col("series_failed"))
            .join(registered, "series_id", "left_semi")
            .select(F.col("final_response_id").alias("response_id"), "window_no"))


def final_latest_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Final latest-point attempts that succeeded, for registered series."""
    outcomes = request_outcomes(responses.filter(F.col("request_kind") == "latest"))
    return (outcomes.filter(F.col("succeeded"))
            .join(registry.select("series_id"), "series_id", "left_semi")
            .select(F.col("final_response_id").alias("response_id"), "series_id"))
