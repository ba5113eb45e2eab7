"""Jobs over the stored history: long table, dimension, fact, marts, metrics and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators import comparisons, ingest, marts, metrics, quality
from seriesmart.plans.runs import RECORDED_RUN
from seriesmart.session import new_work_dir
from seriesmart.sinks.tables import read_current, replace_table
from seriesmart.sources.tables import Tables


def _long(t: Tables) -> DataFrame:
    return marts.label_indicators(t.series_history, t.series_registry)


def label_indicators(spark: SparkSession, root: str) -> DataFrame:
    """History of registered series as the long table (obs_date, value, indicator, frequency, year)."""
    return _long(Tables(spark, root))


def unified_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The long table built by stacking labelled staging frames by name."""
    t = Tables(spark, root)
    return marts.unified_indicators(marts.staging_frames(t.series_history, t.series_registry))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Observed dates of registered series with calendar attributes."""
    return marts.date_dimension(_long(Tables(spark, root)))


def fact_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One row per indicator and date with the dimension's attributes."""
    return marts.fact_indicators(_long(Tables(spark, root)))


def monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_stats(_long(Tables(spark, root)))


def previous_month_avg(spark: SparkSession, root: str) -> DataFrame:
    mart = marts.monthly_mart(_long(Tables(spark, root)))
    return mart.select("year_month", "indicator", "frequency", "avg_value", "prev_avg_value")


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    mart = marts.monthly_mart(_long(Tables(spark, root)))
    return mart.select("year_month", "indicator", "frequency", "mom_pct_change")


def build_marts(history: DataFrame, registry: DataFrame, out: str) -> dict[str, str]:
    """Build and store the date dimension, then the fact from it, then the mart from the fact.

    Returns the table roots.  Each is written as a new version, so readers
    never see a half-built mart.
    """
    spark = history.sparkSession
    long = marts.label_indicators(history, registry)
    roots = {name: f"{out}/{name}" for name in ("date_dimension", "fact_indicators", "monthly_mart")}
    replace_table(marts.date_dimension(long), roots["date_dimension"])
    dim = read_current(spark, roots["date_dimension"])
    replace_table(marts.fact_indicators(long, dim), roots["fact_indicators"])
    fact = read_current(spark, roots["fact_indicators"])
    replace_table(marts.monthly_mart(fact), roots["monthly_mart"])
    return roots


def monthly_mart(spark: SparkSession, root: str) -> DataFrame:
    """The flagship monthly mart, built through the stored dimension and fact."""
    t = Tables(spark, root)
    roots = build_marts(t.series_history, t.series_registry, new_work_dir(spark, "marts"))
    return read_current(spark, roots["monthly_mart"])


def monthly_mart_plan(spark: SparkSession, root: str) -> DataFrame:
    """The monthly mart as one plan straight from the history, nothing stored."""
    return marts.monthly_mart(_long(Tables(spark, root)))


def series_monthly_mart(spark: SparkSession, root: str) -> DataFrame:
    return marts.series_monthly_mart(Tables(spark, root).series_history)


def period_pct_change(spark: SparkSession, root: str) -> DataFrame:
    return metrics.period_pct_change(Tables(spark, root).series_history)


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.moving_average(t.series_history, t.series_registry, RECORDED_RUN.window_rows)


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ordered_series(Tables(spark, root).series_history)


def latest_n(spark: SparkSession, root: str) -> DataFrame:
    return ingest.latest_n(Tables(spark, root).series_history, RECORDED_RUN.latest_n)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole history table, split by Spark into parallel file ranges."""
    return Tables(spark, root).series_history


def _combined(t: Tables) -> DataFrame:
    return marts.combine_history_with_daily(t.series_history, t.observations)


def history_with_daily(spark: SparkSession, root: str) -> DataFrame:
    """History plus daily-loaded rows it lacks, with metrics recomputed over the combination."""
    t = Tables(spark, root)
    enriched = metrics.enrich_history(_combined(t), t.series_registry, RECORDED_RUN.window_rows)
    return enriched.select("series_id", "obs_date", "value", "origin", "moving_avg", "pct_change")


def latest_value_per_series(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.latest_value_per_series(_combined(t), t.series_registry)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months up to the run date that neither the history nor the daily loads cover."""
    t = Tables(spark, root)
    stored = t.series_history.select("series_id", "obs_date").union(t.observations.select("series_id", "obs_date"))
    return comparisons.coverage_gaps(t.series_registry, stored, RECORDED_RUN.run_date)


def monthly_mart_with_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.monthly_mart_with_daily(t.series_history, t.observations, t.series_registry)


def staging_layers(history: DataFrame) -> dict[str, DataFrame]:
    """The three staging views taken straight from the stored history's series.

    A history without metrics gets null metric columns; the checks read only
    the date and value.
    """
    rows = history
    for c in ("moving_avg", "pct_change"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("double"))
    return {name: marts.staging_view(rows, spec) for name, spec in marts.STAGING_VIEWS.items()}


def mart_layers(history: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    long = marts.label_indicators(history, registry)
    return {"fact_indicators": marts.fact_indicators(long),
            "monthly_mart": marts.monthly_mart(long),
            "date_dimension": marts.date_dimension(long)}


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen checks over staging views, fact, monthly mart and date dimension."""
    t = Tables(spark, root)
    layers = {**staging_layers(t.series_history), **mart_layers(t.series_history, t.series_registry)}
    return quality.run_checks(layers, quality.ALL_CHECKS)


def mart_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.run_checks(mart_layers(t.series_history, t.series_registry), quality.MART_CHECKS)


def staging_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_checks(staging_layers(Tables(spark, root).series_history), quality.STAGING_CHECKS)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Fact indicator labels outside the accepted list, with their row counts."""
    fact = marts.fact_indicators(_long(Tables(spark, root)))
    return quality.check_accepted_values(fact, "indicator", quality.ACCEPTED_INDICATORS)


def publish(tables: dict[str, DataFrame], warehouse: str, fmt: str = "parquet") -> DataFrame:
    """Copy each table to ``warehouse/<name>``, replacing it whole, and count what was published."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        copy = replace_table(df, f"{warehouse}/{name}", fmt)
        counts.append(spark.read.format(fmt).schema(df.schema).load(copy)
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the date dimension, fact and monthly mart; row counts read back from the copies."""
    t = Tables(spark, root)
    work = new_work_dir(spark, "publish")
    roots = build_marts(t.series_history, t.series_registry, f"{work}/marts")
    built = {name: read_current(spark, path) for name, path in roots.items()}
    return publish(built, f"{work}/warehouse")


def materialize(spark: SparkSession, history: DataFrame, registry: DataFrame, out: str,
                marts_only: bool = False) -> DataFrame:
    """Expose staging as temp views, keep the long table inline, store the marts as tables.

    With ``marts_only`` the staging views are left as they are.  Returns one
    row per layer: ``(layer, name, kind, location, row_count)``.
    """
    rows = []
    if not marts_only:
        enriched = metrics.enrich_history(history.select("series_id", "obs_date", "value"), registry)
        for name, spec in marts.STAGING_VIEWS.items():
            marts.staging_view(enriched, spec).createOrReplaceTempView(name)
            rows.append(("staging", name, "view", name))
    rows.append(("intermediate", "unified_indicators", "inline", None))
    roots = build_marts(history, registry, out)
    for name, path in roots.items():
        read_current(spark, path).createOrReplaceTempView(name)
        rows.append(("marts", name, "table", path))
    listing = spark.createDataFrame(rows, "layer string, name string, kind string, location string")
    counts = [spark.table(r[1]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(r[1]).alias("name"), "row_count") for r in rows if r[2] != "inline"]
    count_df = counts[0]
    for c in counts[1:]:
        count_df = count_df.unionByName(c)
    return listing.join(count_df, "name", "left").select("layer", "name", "kind", "location", "row_count")


def materialize_layers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return materialize(spark, t.series_history, t.series_registry, new_work_dir(spark, "layers"))
