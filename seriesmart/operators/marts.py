"""Staging views, the long indicator table, date dimension, fact and monthly marts.

Mart arithmetic is exact: sums of DECIMAL(20,8) values are divided in integer
arithmetic and rounded half away from zero, so ties never drift.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import calendar_columns, year_month
from seriesmart.functions.numbers import mean_half_away, pct_change_half_away
from seriesmart.operators.ingest import stack_frames
from seriesmart.schemas import MEAN_TYPE, PCT_TYPE

LONG_COLUMNS = ["obs_date", "value", "indicator", "frequency", "year"]
FACT_COLUMNS = ["obs_date", "indicator", "frequency", "value", "year", "month", "quarter",
                "month_name", "year_month", "day_of_week"]
MART_KEY = ["indicator", "frequency"]
FIGURES = ["avg_value", "min_value", "max_value", "n_obs", "prev_avg_value", "mom_pct_change"]


@dataclass(frozen=True)
class StagingSpec:
    """A per-series staging view: which series, and its own names for the three measures."""
    name: str
    series_id: int
    value_name: str
    moving_avg_name: str
    change_name: str
    has_moving_avg: bool = True


# The three headline staging views and their column names.
STAGING_VIEWS = {
    "staging_selic": StagingSpec("staging_selic", 11, "taxa_selic_pct", "selic_media_30d",
                                 "selic_variacao_pct"),
    "staging_dolar": StagingSpec("staging_dolar", 1, "cotacao_dolar_brl", "dolar_media_30d",
                                 "dolar_variacao_pct"),
    "staging_ipca": StagingSpec("staging_ipca", 433, "inflacao_ipca_pct", "media_movel_30d",
                                "ipca_variacao_mensal", has_moving_avg=False),
}


def staging_view(enriched: DataFrame, spec: StagingSpec) -> DataFrame:
    """One series of the enriched history under the view's own column names."""
    rows = enriched.filter(F.col("series_id") == spec.series_id)
    moving = F.col("moving_avg") if spec.has_moving_avg else F.lit(None).cast("double")
    return rows.select("obs_date", F.col("value").alias(spec.value_name),
                       moving.alias(spec.moving_avg_name),
                       F.col("pct_change").alias(spec.change_name), "year")


def label_indicators(history: DataFrame, registry: DataFrame) -> DataFrame:
    """History of registered series labelled with indicator and frequency; metrics dropped.

    One scan of the history; unregistered series vanish in the inner join, and
    labels compare exactly.
    """
    labels = registry.select("series_id", "indicator", "frequency")
    return history.join(labels, "series_id", "inner").select(*LONG_COLUMNS)


def unified_indicators(frames: list[DataFrame]) -> DataFrame:
    """Stack labelled per-series frames into the long table by column name, repeats kept."""
    return stack_frames([f.select(*LONG_COLUMNS) for f in frames])


def staging_frames(history: DataFrame, registry: DataFrame) -> list[DataFrame]:
    """Labelled staging frames: one per headline series, and one for every other registered series.

    Each frame is a filter of the same history, so the number of scans does not
    grow with the number of series.
    """
    labelled = history.join(registry.select("series_id", "indicator", "frequency"), "series_id")
    codes = [s.series_id for s in STAGING_VIEWS.values()]
    frames = [labelled.filter(F.col("series_id") == c) for c in codes]
    frames.append(labelled.filter(~F.col("series_id").isin(*codes)))
    return frames


def date_dimension(long: DataFrame, language: str = "en") -> DataFrame:
    """One row per observed date (not a full calendar) with its calendar attributes."""
    dates = long.select("obs_date").filter(F.col("obs_date").isNotNull()).distinct()
    return dates.select("obs_date", *calendar_columns(F.col("obs_date"), language))


def fact_indicators(long: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """One row per long-table row with the date dimension's attributes.

    With a stored ``dimension`` the attributes come from a left join to it,
    broadcast because a date dimension holds at most 366 rows per year of span.
    Without one they are derived from ``obs_date`` directly, which gives the
    same rows with no join at all.
    """
    if dimension is None:
        attrs = calendar_columns(F.col("obs_date"))
        return long.select("obs_date", "indicator", "frequency", "value", *attrs).select(*FACT_COLUMNS)
    rows = long.drop(*[c for c in FACT_COLUMNS if c in dimension.columns and c != "obs_date"])
    joined = rows.join(F.broadcast(dimension), "obs_date", "left")
    return joined.select(*FACT_COLUMNS)


def monthly_sums(rows: DataFrame, keys: list[str] = MART_KEY) -> DataFrame:
    """Per month and ``keys``: ``total``, ``n_obs``, ``lo`` and ``hi``, from which all statistics follow.

    They aggregate partially before the shuffle, so a label that merges many series is
    reduced on the map side.
    """
    return (rows.withColumn("year_month", year_month(F.col("obs_date")))
            .groupBy("year_month", *keys)
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_obs"),
                 F.min("value").alias("lo"), F.max("value").alias("hi")))


def merged_sums(sums: DataFrame, keys: list[str] = MART_KEY) -> DataFrame:
    """Monthly sums of separate sets of rows, put together."""
    return sums.groupBy("year_month", *keys).agg(
        F.sum("total").cast(sums.schema["total"].dataType).alias("total"), F.sum("n_obs").alias("n_obs"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def stats_of_sums(sums: DataFrame, keys: list[str] = MART_KEY) -> DataFrame:
    """Exact mean, minimum and maximum rounded to 4 places, and row count."""
    return sums.select(
        "year_month", *keys,
        mean_half_away(F.col("total"), F.col("n_obs")).cast(MEAN_TYPE).alias("avg_value"),
        F.round("lo", 4).cast(MEAN_TYPE).alias("min_value"),
        F.round("hi", 4).cast(MEAN_TYPE).alias("max_value"),
        F.col("n_obs").cast("bigint").alias("n_obs"))


def monthly_stats(rows: DataFrame, keys: list[str] = MART_KEY) -> DataFrame:
    """The statistics of each month and ``keys``."""
    return stats_of_sums(monthly_sums(rows, keys), keys)


def with_previous_month(stats: DataFrame, keys: list[str] = MART_KEY) -> DataFrame:
    """Add ``prev_avg_value`` (previous existing month, across gaps) and ``mom_pct_change``.

    The mean is rounded before it is carried.  A partition holds one row per
    month of the key's span.
    """
    w = Window.partitionBy(*keys).orderBy("year_month")
    prev = F.lag("avg_value").over(w)
    return (stats.withColumn("prev_avg_value", prev.cast(MEAN_TYPE))
            .withColumn("mom_pct_change",
                        pct_change_half_away(F.col("avg_value"), F.col("prev_avg_value"))
                        .cast(PCT_TYPE)))


def monthly_mart(long: DataFrame) -> DataFrame:
    """The nine-column monthly mart per (year_month, indicator, frequency)."""
    return mart_of_sums(monthly_sums(long))


def mart_of_sums(sums: DataFrame) -> DataFrame:
    """The monthly mart from its stored sums."""
    return with_previous_month(stats_of_sums(sums)).select("year_month", *MART_KEY, *FIGURES)


def series_monthly_mart(history: DataFrame) -> DataFrame:
    """The monthly mart at series grain, for every series whatever its label."""
    keys = ["series_id"]
    return with_previous_month(monthly_stats(history, keys), keys).select(
        "series_id", "year_month", "avg_value", "min_value", "max_value", "n_obs",
        "prev_avg_value", "mom_pct_change")


def indicator_comparison(mart: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Monthly means of chosen indicators side by side, one column per indicator.

    ``labels`` maps an exact indicator label to its output column.  A label
    with rows of several frequencies in a month shows the largest mean.
    """
    labels = labels or {"Selic": "selic", "IPCA": "ipca"}
    wide = (mart.filter(F.col("indicator").isin(*labels))
            .groupBy("year_month").pivot("indicator", list(labels)).agg(F.max("avg_value")))
    return wide.select("year_month", *[F.col(f"`{k}`").cast(MEAN_TYPE).alias(v)
                                       for k, v in labels.items()])


def combine_history_with_daily(history: DataFrame, observations: DataFrame) -> DataFrame:
    """History rows (origin 'history') plus daily-loaded rows whose key history lacks ('daily').

    History wins a clash.  Stored daily rows equal on their key are copies, so
    one is kept.
    """
    key = ["series_id", "obs_date"]
    hist = history.select(*key, "value", F.lit("history").alias("origin"))
    daily = (observations.select(*key, "value").dropDuplicates(key)
             .join(history.select(*key), key, "left_anti")
             .select(*key, "value", F.lit("daily").alias("origin")))
    return hist.unionByName(daily)


def monthly_mart_with_daily(history: DataFrame, observations: DataFrame, registry: DataFrame) -> DataFrame:
    """The monthly mart over the history plus the daily-loaded rows it lacks."""
    combined = combine_history_with_daily(history, observations)
    return monthly_mart(label_indicators(combined.withColumn("year", F.year("obs_date")), registry))


def mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Monthly figures that differ between two monthly marts, with both marts' main columns.

    ``change`` is 'added', 'removed' or 'changed'. A month also changes when only its
    previous month did. Nulls equal one another.
    """
    key = ["year_month", *MART_KEY]
    rest = [c for c in old.columns if c not in key]
    sides = [m.select(*key, F.struct(*rest).alias(side)) for m, side in ((old, "old"), (new, "new"))]
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    return (sides[0].join(sides[1], key, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(*key, change.alias("change"),
                    *[F.col(f"{side}.{c}").alias(f"{side}_{c}")
                      for c in ("avg_value", "n_obs", "mom_pct_change") for side in ("old", "new")]))


def latest_value_per_series(combined: DataFrame, registry: DataFrame) -> DataFrame:
    """Latest observation of every registered series, with its indicator and origin."""
    last = F.max_by(F.struct("obs_date", "value", "origin"), F.col("obs_date")).alias("last")
    latest = combined.groupBy("series_id").agg(last)
    labels = registry.select("series_id", "indicator").dropDuplicates(["series_id"])
    return latest.join(labels, "series_id").select(
        "series_id", "indicator", F.col("last.obs_date").alias("obs_date"),
        F.col("last.value").alias("value"), F.col("last.origin").alias("origin"))
