"""Landed files, daily extracts and extracted histories to typed, de-duplicated rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import parse_iso_date
from seriesmart.functions.numbers import double_to_value, nan_to_null
from seriesmart.schemas import VALUE_TYPE

# A landed history file is named after its series: '<digits>.json'.
SERIES_FILE = r"^(\d+)\.json$"
KEY = ["series_id", "obs_date"]
# First-arrival order of a daily extract row.
ARRIVAL_ORDER = ["run_date", "extracted_at", "item_no", "arrival_id"]


def series_from_file_name(file_name: Column) -> Column:
    """The series code in a '<digits>.json' file name; null for any other name."""
    digits = F.regexp_extract(file_name, SERIES_FILE, 1)
    return F.when(file_name.rlike(SERIES_FILE), digits.try_cast("bigint"))


def landed_rows(landed: DataFrame) -> DataFrame:
    """Items of '<digits>.json' files tagged with their series; other files are ignored."""
    tagged = landed.withColumn("series_id", series_from_file_name(F.col("file_name")))
    return tagged.filter(F.col("series_id").isNotNull())


def json_series_scan(landed: DataFrame) -> DataFrame:
    """``(series_id, item_no, obs_date, value)`` per landed item; NaN kept, nothing filtered."""
    return landed_rows(landed).select(
        "series_id", "item_no", parse_iso_date(F.col("data")).alias("obs_date"),
        F.col("valor").alias("value"))


def cast_observations(landed: DataFrame) -> DataFrame:
    """ISO text to date, value to double (NaN kept) and the year, with no row dropped."""
    obs_date = parse_iso_date(F.col("data"))
    return landed_rows(landed).select(
        "series_id", "item_no", obs_date.alias("obs_date"), F.col("valor").alias("value"),
        F.year(obs_date).cast("int").alias("year"))


def union_series(landed: DataFrame) -> DataFrame:
    """Per-file frames stacked by column name: ``(series_id, data, valor)``, duplicates kept.

    Files sharing one schema are read in one scan, which is that union; frames
    of unlike shape are stacked with :func:`stack_frames`.
    """
    return landed_rows(landed).select("series_id", "data", "valor")


def stack_frames(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def nan_to_null_rows(landed: DataFrame) -> DataFrame:
    """Every landed row unchanged except that a NaN ``valor`` becomes null."""
    return landed.withColumn("valor", nan_to_null(F.col("valor")))


def classify_landed(landed: DataFrame) -> DataFrame:
    """Landed items with ``obs_date``, exact ``value`` and a quarantine ``reason`` (null when loadable).

    ``value`` is the double's shortest round-trip decimal form rounded half
    away from zero to 8 places; NaN, infinities and magnitudes from 10^12 up
    are quarantined as ``bad_value``, unparsable dates as ``bad_date``.
    """
    rows = landed_rows(landed)
    obs_date = parse_iso_date(F.col("data"))
    value = double_to_value(F.col("valor"))
    if "valor_text" in landed.columns:
        # Files this library landed keep the number as written: take it exactly.
        value = F.when(value.isNotNull(), F.trim(F.col("valor_text")).try_cast(VALUE_TYPE))
    reason = F.when(obs_date.isNull(), F.lit("bad_date")).when(value.isNull(), F.lit("bad_value"))
    return rows.select("series_id", "file_name", "item_no", "data", "valor",
                       obs_date.alias("obs_date"), value.alias("value"), reason.alias("reason"))


def loadable_history(landed: DataFrame) -> DataFrame:
    """Landed rows that load: an ISO date and a finite value below 10^12, as DECIMAL(20,8)."""
    return (classify_landed(landed).filter(F.col("reason").isNull())
            .select("series_id", "obs_date", "value"))


def quarantined_history(landed: DataFrame) -> DataFrame:
    """Landed rows set aside, with the reason."""
    return (classify_landed(landed).filter(F.col("reason").isNotNull())
            .select("file_name", "item_no", "data", "valor", "reason"))


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Daily extract rows with ``obs_date``, exact ``value`` and ``valid``."""
    obs_date = parse_iso_date(F.col("data"))
    value = double_to_value(F.col("valor"))
    return snapshots.select("*", obs_date.alias("obs_date"), value.alias("value"),
                            (obs_date.isNotNull() & value.isNotNull()).alias("valid"))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Extract rows with an ISO date and a finite value below 10^12."""
    return classify_snapshots(snapshots).filter(F.col("valid")).drop("valid")


def dedupe_keep_first(rows: DataFrame, order: list[str] = ARRIVAL_ORDER,
                      keep: list[str] = ("arrival_id", "value")) -> DataFrame:
    """One row per ``(series_id, obs_date)``: the first by ``order``, later revisions ignored.

    ``min_by`` aggregates partially on the map side, so a key that arrives many
    times is reduced before the shuffle.
    """
    keep = list(keep)
    first = F.min_by(F.struct(*keep), F.struct(*order)).alias("first")
    return rows.groupBy(*KEY).agg(first).select(*KEY, *[F.col(f"first.{c}").alias(c) for c in keep])


def value_vintages(rows: DataFrame, order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """The values each observation had, in order, and when each was first and last extracted.

    Neighbouring arrivals of one value are a vintage; a value that returns after another
    starts a new one. An observation arrives while it is among the latest points of its
    series, so a window holds a few days of arrivals.
    """
    arrivals = Window.partitionBy(*KEY).orderBy(*order)
    changed = F.when(F.lag("value").over(arrivals).eqNullSafe(F.col("value")), 0).otherwise(1)
    numbered = rows.withColumn("changed", changed).withColumn(
        "vintage_no", F.sum("changed").over(arrivals.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    place = F.struct(*order)
    return numbered.groupBy(*KEY, "vintage_no").agg(
        F.first("value").alias("value"), F.count("*").alias("arrivals"),
        F.min_by("extracted_at", place).alias("first_seen"), F.max_by("extracted_at", place).alias("last_seen"))


def stamp_ingestion(rows: DataFrame, run_ts) -> DataFrame:
    """Stamp rows with one load instant for the whole batch (zone-less timestamp)."""
    if run_ts is None:
        stamp = F.localtimestamp()
    elif isinstance(run_ts, Column):
        stamp = run_ts
    else:
        if isinstance(run_ts, str):
            run_ts = dt.datetime.fromisoformat(run_ts)
        stamp = F.lit(run_ts).cast("timestamp_ntz")
    return rows.withColumn("ingested_at", stamp.cast("timestamp_ntz"))


def ordered_series(history: DataFrame) -> DataFrame:
    """Each series by ascending date, with a 1-based ``position``.

    A series holds at most one row per calendar day, so each window partition
    is bounded by the calendar span, however many series there are.
    """
    w = Window.partitionBy("series_id").orderBy("obs_date")
    return history.select("series_id", "obs_date", "value",
                          F.row_number().over(w).cast("int").alias("position"))


def latest_n(history: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` observations of every series, ``rank`` 1 being the latest."""
    w = Window.partitionBy("series_id").orderBy(F.col("obs_date").desc())
    ranked = history.select("series_id", "obs_date", "value",
                            F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def first_item_per_date(items: DataFrame, order: list[str]) -> DataFrame:
    """``(series_id, obs_date, value)`` keeping the item earliest by ``order`` for each date."""
    first = F.min_by(F.col("value"), F.struct(*order)).alias("value")
    return items.groupBy(*KEY).agg(first).select(*KEY, F.col("value").cast(VALUE_TYPE))
