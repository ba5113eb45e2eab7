"""Per-series history metrics: period change and the frequency-aware moving average.

Windows are partitioned by series.  Keys are unique per series and date, so a
partition holds at most one row per calendar day of the series' span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import year_month
from seriesmart.functions.numbers import pct_change_double

DEFAULT_WINDOW_ROWS = 30
SUM_TYPE = "decimal(30,8)"      # of values of VALUE_TYPE
PERCENT_UNITS = ("percent per day", "percent per month")


def _by_series(partition: str = "series_id", order: str = "obs_date"):
    return Window.partitionBy(partition).orderBy(order)


def pct_change_column(partition: str = "series_id", order: str = "obs_date") -> Column:
    """``(value - previous) / previous * 100`` against the previous row of the series."""
    previous = F.lag("value").over(_by_series(partition, order))
    return pct_change_double(F.col("value"), previous)


def moving_avg_column(daily: Column, rows: int = DEFAULT_WINDOW_ROWS,
                      partition: str = "series_id", order: str = "obs_date") -> Column:
    """Mean of this row and up to ``rows - 1`` before it, for daily series only.

    The decimal values are summed exactly and divided once, so the result does
    not depend on summation order.  "30d" means rows, not days.  Running sums up to this
    row and up to the rows before the average give it, so a wider average takes no longer.
    """
    series = _by_series(partition, order)
    up_to_now = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = series.rowsBetween(Window.unboundedPreceding, -rows)
    total = F.sum("value").over(up_to_now) - F.coalesce(F.sum("value").over(before), F.lit(0).cast(SUM_TYPE))
    n = F.count("value").over(up_to_now) - F.count("value").over(before)
    return F.when(daily & (n > 0), total.cast("double") / n)


def period_pct_change(history: DataFrame) -> DataFrame:
    """``(series_id, obs_date, pct_change)`` for every history row."""
    return history.select("series_id", "obs_date", pct_change_column().alias("pct_change"))


def with_frequency(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each series' registry frequency (null for unregistered series)."""
    freq = registry.select("series_id", "frequency").dropDuplicates(["series_id"])
    return rows.join(freq, "series_id", "left")


def moving_average(history: DataFrame, registry: DataFrame,
                   rows: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """``(series_id, obs_date, moving_avg)``; null for monthly and unregistered series."""
    daily = F.coalesce(F.col("frequency") == "daily", F.lit(False))
    return (with_frequency(history, registry)
            .select("series_id", "obs_date", moving_avg_column(daily, rows).alias("moving_avg")))


def enrich_history(rows: DataFrame, registry: DataFrame,
                   rows_in_window: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """``(series_id, obs_date, value)`` plus ``moving_avg``, ``pct_change`` and ``year``.

    Both metrics share one window specification, so they cost one exchange.
    Extra input columns are carried through.
    """
    daily = F.coalesce(F.col("frequency") == "daily", F.lit(False))
    extra = [c for c in rows.columns if c not in ("series_id", "obs_date", "value")]
    return (with_frequency(rows, registry)
            .select("series_id", "obs_date", "value",
                    moving_avg_column(daily, rows_in_window).alias("moving_avg"),
                    pct_change_column().alias("pct_change"),
                    F.year("obs_date").cast("int").alias("year"),
                    *[c for c in extra if c not in ("frequency", "year")]))


def refreshed_metrics(rows: DataFrame, registry: DataFrame, rows_in_window: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """The enriched rows whose metrics use a row marked ``fresh``, and these rows themselves.

    That is the row after a fresh one, and in daily series as many as the average spans.
    """
    series = _by_series()
    next_one, average = (F.max("fresh").over(series.rowsBetween(1 - span, 0)) for span in (2, rows_in_window))
    return (enrich_history(rows, registry, rows_in_window)
            .withColumn("used", F.when(F.col("moving_avg").isNotNull(), average).otherwise(next_one))
            .filter("used").drop("used", "fresh"))


def accumulated_rates(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Growth factors of every series of percentages, per month and over twelve months.

    A month's ``factor`` is the product of ``1 + value / 100`` over its observations, so
    daily and monthly rates compare. ``factor_12m`` multiplies the month's factor with those
    of the 11 calendar months before, and is null unless all twelve have observations.
    """
    rates = registry.filter(F.col("unit").isin(*PERCENT_UNITS)).select("series_id", "indicator")
    month_no = (F.year("obs_date") * 12 + F.month("obs_date")).alias("month_no")
    months = (history.groupBy("series_id", month_no, year_month(F.col("obs_date")).alias("year_month"))
              .agg(F.count("*").alias("n_obs"), F.product(1 + F.col("value").cast("double") / 100).alias("factor")))
    year = Window.partitionBy("series_id").orderBy("month_no").rangeBetween(-11, 0)  # one row per month
    return months.join(rates, "series_id").select(
        "series_id", "year_month", "indicator", "n_obs", "factor",
        F.when(F.count("*").over(year) == 12, F.product("factor").over(year)).alias("factor_12m"))
