"""Idempotent loads into the observations table, their audit, and history comparisons.

The observations table is append-only with first write winning: a load adds
only keys that are not stored yet.  Every function here is a plan over the
incoming rows and the stored keys; writing is left to :mod:`seriesmart.sinks`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.operators.ingest import (ARRIVAL_ORDER, KEY, classify_snapshots, dedupe_keep_first,
                                         first_item_per_date, stamp_ingestion)
from seriesmart.operators.payloads import payload_items
from seriesmart.sources.api import accepted_range_responses, final_latest_responses, request_outcomes


def stored_keys(target: DataFrame) -> DataFrame:
    """Key columns only, so the scan of a large target reads two columns."""
    return target.select(*KEY)


def new_observations(valid: DataFrame, target: DataFrame) -> DataFrame:
    """Incoming valid rows whose key is not stored; repeated incoming keys kept."""
    return (valid.join(stored_keys(target), KEY, "left_anti")
            .select("arrival_id", "series_id", "obs_date", "value"))


def rows_to_insert(valid: DataFrame, target: DataFrame | list[DataFrame], run_ts,
                   order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """The rows one load appends: first arrival of each absent key, stamped with the load instant.

    ``target`` holds the stored rows, whole or in parts. Each part is joined by itself,
    because a union would lose the buckets in which a part may lie.
    """
    first = dedupe_keep_first(valid, order, keep=[c for c in ("arrival_id", "value")
                                                    if c in valid.columns])
    parts = target if isinstance(target, list) else [target]
    absent = reduce(lambda rows, part: rows.join(stored_keys(part), KEY, "left_anti"), parts, first)
    return stamp_ingestion(absent.select(*KEY, "value"), run_ts)


def load_audit(snapshots: DataFrame, target: DataFrame) -> DataFrame:
    """Per run date, loaded one after the other: incoming, inserted, ignored and rejected rows.

    A key is inserted by the run of its first valid arrival unless the target
    held it before the first run, so sequential runs are computed in one pass:
    no loop over run dates.
    """
    rows = classify_snapshots(snapshots)
    valid = rows.filter(F.col("valid"))
    first = (valid.groupBy(*KEY)
             .agg(F.min_by(F.col("run_date"), F.struct(*ARRIVAL_ORDER)).alias("run_date"))
             .join(stored_keys(target), KEY, "left_anti"))
    inserted = first.groupBy("run_date").agg(F.count(F.lit(1)).alias("inserted"))
    per_run = rows.groupBy("run_date").agg(
        F.count_if(F.col("valid")).alias("incoming"),
        F.count_if(~F.col("valid")).alias("rejected"))
    joined = per_run.join(inserted, "run_date", "left")
    ins = F.coalesce(F.col("inserted"), F.lit(0))
    return joined.select("run_date", F.col("incoming").cast("bigint"), ins.cast("bigint").alias("inserted"),
                         (F.col("incoming") - ins).cast("bigint").alias("ignored"),
                         F.col("rejected").cast("bigint"))


def ignored_revisions(valid: DataFrame, target: DataFrame) -> DataFrame:
    """Incoming valid rows whose key is stored with a different value."""
    stored = target.select(*KEY, F.col("value").alias("stored_value")).dropDuplicates(KEY)
    joined = valid.join(stored, KEY, "inner")
    return (joined.filter(F.col("value") != F.col("stored_value"))
            .select("arrival_id", "series_id", "obs_date", "stored_value",
                    F.col("value").alias("incoming_value")))


def history_revisions(loaded: DataFrame, history: DataFrame, file_series: DataFrame) -> DataFrame:
    """Keys added, removed or changed per series between newly landed rows and the history.

    Only series in ``file_series`` (those with a landed file) are compared.
    """
    new = loaded.select(*KEY, F.col("value").alias("new_value")).dropDuplicates(KEY)
    old = (history.join(file_series, "series_id", "left_semi")
           .select(*KEY, F.col("value").alias("old_value")).dropDuplicates(KEY))
    both = new.join(old, KEY, "full_outer")
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .when(F.col("old_value") != F.col("new_value"), F.lit("changed")))
    return (both.select(*KEY, change.alias("change"), "old_value", "new_value")
            .filter(F.col("change").isNotNull()))


def full_history_extract(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Complete, de-duplicated history of every registered series from its range responses.

    A series yields rows only if all its windows succeeded; for a repeated date
    the valid item earliest by (window, position) wins.
    """
    accepted = accepted_range_responses(responses, registry)
    items = payload_items(responses.filter((F.col("request_kind") == "range")
                                           & (F.col("http_status") == 200)))
    valid = items.filter(F.col("reason").isNull()).select("response_id", "series_id", "position",
                                                          "obs_date", "value")
    kept = valid.join(accepted, "response_id", "inner")
    return first_item_per_date(kept, ["window_no", "position"])


def final_range_answers(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """``(series_id, window_no, http_status, body)`` of each registered series' final range attempts."""
    ranges = responses.filter(F.col("request_kind") == "range")
    final = (request_outcomes(ranges).join(registry.select("series_id"), "series_id", "left_semi")
             .select(F.col("final_response_id").alias("response_id")))
    return ranges.join(final, "response_id", "left_semi").select("series_id", "window_no", "http_status", "body")


def answer_items(answers: DataFrame) -> DataFrame:
    """Every item of range answers ``(series_id, window_no, http_status, body)``, classified."""
    return payload_items(answers.select(
        F.lit(None).cast("long").alias("response_id"), "series_id", F.lit("range").alias("request_kind"), "window_no",
        F.lit(None).cast("int").alias("latest_n"), F.lit(None).cast("int").alias("attempt"), "http_status", "body",
    )).select("series_id", "window_no", "position", "obs_date", "value", "reason")


def window_outcomes(answers: DataFrame, items: DataFrame) -> DataFrame:
    """The answers without bodies, with their valid ``points`` and their series' fate.

    ``failed``: a window of the series did not end in status 200. ``landed``: none failed,
    and together they hold a valid item.
    """
    points = items.groupBy("series_id", "window_no").agg(F.count_if(F.col("reason").isNull()).alias("points"))
    series = Window.partitionBy("series_id")  # a window per ten years
    return (answers.drop("body").join(points, ["series_id", "window_no"], "left")
            .withColumn("points", F.coalesce("points", F.lit(0)).cast("long"))
            .withColumn("failed", F.max(F.coalesce(F.col("http_status") != 200, F.lit(True))).over(series))
            .withColumn("landed", ~F.col("failed") & (F.sum("points").over(series) > 0)))


def landed_history(items: DataFrame, windows: DataFrame) -> DataFrame:
    """``(series_id, obs_date, value)`` of the series whose ``windows`` all landed, a repeated date keeping its first item."""
    landed = windows.filter("landed").select("series_id").distinct()
    return first_item_per_date(items.filter("reason is null").join(landed, "series_id", "left_semi"), ["window_no", "position"])


def latest_outcomes(answers: DataFrame, items: DataFrame) -> DataFrame:
    """Answers to latest-point requests without bodies, with their valid ``points`` and ``last_date``; ``saved`` if any."""
    found = items.filter("reason is null").groupBy("series_id").agg(F.count("*").alias("points"), F.max("obs_date").alias("last_date"))
    return (answers.drop("body").join(found, "series_id", "left")
            .withColumn("points", F.coalesce("points", F.lit(0)).cast("long")).withColumn("saved", F.col("points") > 0))


def answered_observations(answers: DataFrame, items: DataFrame) -> DataFrame:
    """``(series_id, obs_date, value, request_from, request_to)`` of series whose requests all succeeded.

    Items dated outside the window asked for are left out. Of several items for one date, the
    earliest by window and position counts.
    """
    landed = window_outcomes(answers, items).filter("landed").select("series_id", "window_no", "date_from", "date_to")
    first = F.min_by(F.struct("value", "date_from", "date_to"), F.struct("window_no", "position")).alias("first")
    answered = items.filter("reason is null").join(landed, ["series_id", "window_no"]).filter("obs_date between date_from and date_to")
    return (answered.groupBy(*KEY).agg(first)
            .select(*KEY, "first.value", F.col("first.date_from").alias("request_from"), F.col("first.date_to").alias("request_to")))


def extracted_latest(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid items of each registered series' successful latest-point request.

    ``(series_id, obs_date, value, position)`` with a repeated date keeping its
    earliest position.
    """
    final = final_latest_responses(responses, registry).select("response_id")
    items = payload_items(responses.filter((F.col("request_kind") == "latest")
                                           & (F.col("http_status") == 200)))
    valid = items.filter(F.col("reason").isNull()).join(final, "response_id", "left_semi")
    first = F.min_by(F.struct("value", "position"), F.col("position")).alias("first")
    return (valid.groupBy(*KEY).agg(first)
            .select(*KEY, F.col("first.value").alias("value"), F.col("first.position").alias("position")))


def extraction_summary(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid items extracted per registered series in the daily run, and whether it was saved."""
    final = final_latest_responses(responses, registry).select("response_id")
    items = payload_items(responses.filter((F.col("request_kind") == "latest")
                                           & (F.col("http_status") == 200)))
    counts = (items.filter(F.col("reason").isNull()).join(final, "response_id", "left_semi")
              .groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows")))
    series = registry.select("series_id").distinct()
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return (series.join(counts, "series_id", "left")
            .select("series_id", n_rows.alias("n_rows"), (n_rows > 0).alias("saved")))


def failed_series(responses: DataFrame, kind: str) -> DataFrame:
    """Series with at least one failed request of ``kind``."""
    outcomes = request_outcomes(responses.filter(F.col("request_kind") == kind))
    return outcomes.filter(F.col("series_failed")).select("series_id").distinct()


__all__ = ["new_observations", "rows_to_insert", "load_audit", "ignored_revisions",
           "history_revisions", "full_history_extract", "final_range_answers",
           "answer_items", "window_outcomes", "landed_history", "latest_outcomes", "answered_observations", "extracted_latest",
           "extraction_summary", "failed_series", "stored_keys"]
