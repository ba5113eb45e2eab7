"""Jobs over the recorded API responses: requests, payloads, extraction and rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators import comparisons, loads, marts, metrics, payloads, quality
from seriesmart.plans.runs import RANGE_SCAN_FROM, RECORDED_RUN
from seriesmart.session import new_work_dir, stored
from seriesmart.sinks.files import land_history_files, read_history_files
from seriesmart.sinks.tables import read_current, replace_table
from seriesmart.sources import api, fetch
from seriesmart.sources.tables import Tables


def request_windows(spark: SparkSession, root: str) -> DataFrame:
    """Ten-year request windows of every series up to the run date."""
    return api.request_windows(Tables(spark, root).series_registry, RECORDED_RUN.run_date,
                               RECORDED_RUN.window_years)


def fetch_with_status(spark: SparkSession, root: str) -> DataFrame:
    return api.fetch_with_status(Tables(spark, root).api_responses)


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_payloads(Tables(spark, root).api_responses)


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    return payloads.reject_malformed(Tables(spark, root).api_responses)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return payloads.reject_summary(Tables(spark, root).api_responses)


def source_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Range-response observations from 2000-01-01 up to the run date."""
    return api.range_scan(Tables(spark, root).api_responses, RANGE_SCAN_FROM,
                          as_of=RECORDED_RUN.run_date)


def source_latest_scan(spark: SparkSession, root: str) -> DataFrame:
    return api.latest_scan(Tables(spark, root).api_responses, RECORDED_RUN.latest_n)


def land_histories(answers: DataFrame, out: str) -> dict[str, str]:
    """Land the histories that range answers ``(series_id, window_no, http_status, body)`` hold.

    Writes one file per series whose windows all succeeded under ``files``; a failed or
    empty series keeps its earlier file there. Returns the paths of ``files`` and of the
    tables written for this run: ``items`` (each with the reason if it was set aside),
    ``windows``, ``failed_series`` and ``history``, the rows landed.
    """
    spark = answers.sparkSession
    paths = {name: f"{out}/{name}" for name in ("files", "items", "windows", "failed_series", "history")}

    def keep(name: str, rows: DataFrame) -> DataFrame:
        replace_table(rows, paths[name])
        return read_current(spark, paths[name], rows.schema)

    items = keep("items", loads.answer_items(answers))
    windows = keep("windows", loads.window_outcomes(answers, items))
    keep("failed_series", windows.filter("failed").select("series_id").distinct())
    history = keep("history", loads.landed_history(items, windows))
    land_history_files(history, paths["files"])
    return paths


def full_history_extract(spark: SparkSession, root: str) -> DataFrame:
    """Land the history of every registered series whose windows all succeeded; returns its rows."""
    t = Tables(spark, root)
    paths = land_histories(loads.final_range_answers(t.api_responses, t.series_registry),
                           new_work_dir(spark, "extract"))
    return read_current(spark, paths["history"])


def _refetch_answers(spark: SparkSession, root: str) -> DataFrame:
    return fetch.recorded_answers(request_windows(spark, root), Tables(spark, root).refetch_responses)


def _refetch(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    return land_histories(_refetch_answers(spark, root), out)


def refetched_history(spark: SparkSession, root: str) -> DataFrame:
    """The observations that the recorded refetch lands, without writing the files."""
    answers = _refetch_answers(spark, root)
    items = stored(loads.answer_items(answers), "refetched-items")
    return stored(loads.landed_history(items, loads.window_outcomes(answers, items)), "refetched-history")


def fetch_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Ask for the full history of every registered series, land it and report each request.

    The recorded refetch answers in place of the live service.
    """
    paths = _refetch(spark, root, new_work_dir(spark, "fetch"))
    return read_current(spark, paths["windows"]).select(
        *fetch.REQUEST, fetch.query_text(F.col("date_from"), F.col("date_to")).alias("query_text"),
        "attempts", "http_status", "points", "landed")


def accumulated_rates(spark: SparkSession, root: str) -> DataFrame:
    """Growth factors of the refetched series of percentages."""
    fetched = refetched_history(spark, root)
    return metrics.accumulated_rates(fetched, Tables(spark, root).series_registry)


def constant_prices(spark: SparkSession, root: str) -> DataFrame:
    """The refetched money series in today's prices."""
    return comparisons.constant_prices(refetched_history(spark, root), Tables(spark, root).series_registry)


def leading_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Which refetched series move before the exchange rate, Selic and IPCA do."""
    return comparisons.leading_indicators(refetched_history(spark, root))


def replace_histories(stored: DataFrame, fetched: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Give the series of ``fetched`` their new history, rebuild the marts, return the monthly changes.

    Series that weren't fetched keep their stored rows. The history at ``out`` is replaced whole.
    """
    from seriesmart.plans.history import build_marts

    spark = stored.sparkSession
    columns = schemas.SERIES_HISTORY.fieldNames()
    kept = stored.join(fetched.select("series_id").distinct(), "series_id", "left_anti").select(*columns)
    replace_table(kept.unionByName(fetched.withColumn("year", F.year("obs_date")).select(*columns)), f"{out}/history")
    roots = build_marts(read_current(spark, f"{out}/history", schemas.SERIES_HISTORY), registry, f"{out}/marts")
    before = marts.monthly_mart(marts.label_indicators(stored, registry))
    return marts.mart_changes(before, read_current(spark, roots["monthly_mart"]))


def mart_changes_after_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Which monthly figures a full refetch of the histories adds, removes or changes."""
    t = Tables(spark, root)
    work = new_work_dir(spark, "refetch")
    fetched = read_current(spark, _refetch(spark, root, work)["history"])
    return replace_histories(t.series_history, fetched, t.series_registry, f"{work}/replaced")


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return loads.extraction_summary(t.api_responses, t.series_registry)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of the response table, in one pass."""
    return quality.check_not_null(Tables(spark, root).api_responses)


def _staging(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = Tables(spark, root)
    spec = marts.STAGING_VIEWS[name]
    extracted = loads.full_history_extract(t.api_responses, t.series_registry)
    series = extracted.filter(F.col("series_id") == spec.series_id)
    enriched = metrics.enrich_history(series, t.series_registry, RECORDED_RUN.window_rows)
    return marts.staging_view(enriched, spec)


def staging_selic(spark: SparkSession, root: str) -> DataFrame:
    return _staging(spark, root, "staging_selic")


def staging_dolar(spark: SparkSession, root: str) -> DataFrame:
    return _staging(spark, root, "staging_dolar")


def staging_ipca(spark: SparkSession, root: str) -> DataFrame:
    return _staging(spark, root, "staging_ipca")


def indicator_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Selic and IPCA monthly means side by side, from the extracted histories."""
    t = Tables(spark, root)
    registry = t.series_registry.filter(F.col("indicator").isin("Selic", "IPCA"))
    extracted = loads.full_history_extract(t.api_responses, registry)
    long = marts.label_indicators(extracted.withColumn("year", F.year("obs_date")), registry)
    return marts.indicator_comparison(marts.monthly_mart(long))


def rebuild(spark: SparkSession, responses: DataFrame, registry: DataFrame, out: str) -> dict:
    """Rebuild from scratch: extract, land files, backfill, reload history, marts, checks.

    Every stage reads what the previous one wrote, so a lost executor only
    repeats the stage it was in.  Returns the table roots and the check report.
    """
    from seriesmart.plans.backfill import backfill
    from seriesmart.plans.history import build_marts, staging_layers

    files = land_histories(loads.final_range_answers(responses, registry), f"{out}/extract")["files"]
    paths = backfill(read_history_files(spark, files), registry, out)
    history = read_current(spark, paths["table"], schemas.ENRICHED_HISTORY)
    roots = build_marts(history.select("series_id", "obs_date", "value", "year"), registry,
                        f"{out}/marts")
    layers = {**staging_layers(history), **{n: read_current(spark, p) for n, p in roots.items()}}
    checks = quality.run_checks(layers, quality.ALL_CHECKS)
    replace_table(checks, f"{out}/checks")
    return {"marts": roots, "checks": f"{out}/checks"}


def historical_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The monthly mart after a rebuild from the range responses."""
    t = Tables(spark, root)
    result = rebuild(spark, t.api_responses, t.series_registry, new_work_dir(spark, "rebuild"))
    return read_current(spark, result["marts"]["monthly_mart"])
