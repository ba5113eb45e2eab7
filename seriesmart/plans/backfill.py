"""Jobs over the landed history files: casts, enrichment, constraints and reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators import ingest, loads, metrics, quality
from seriesmart.plans.runs import RECORDED_RUN
from seriesmart.session import new_work_dir
from seriesmart.sinks.tables import read_current, replace_table, write_year_partitioned
from seriesmart.sources.tables import Tables
from seriesmart import schemas

REQUIRED = ["series_id", "obs_date", "value"]
KEY_CHECK = "unique_series_date"


def cast_observations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.cast_observations(Tables(spark, root).landed_files)


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    return ingest.nan_to_null_rows(Tables(spark, root).landed_files)


def union_series(spark: SparkSession, root: str) -> DataFrame:
    return ingest.union_series(Tables(spark, root).landed_files)


def history_constraints(loaded: DataFrame) -> DataFrame:
    """Null and repeated-key checks of the rows a backfill would load."""
    return quality.enforce_constraints(loaded, REQUIRED, ["series_id", "obs_date"], KEY_CHECK)


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint report of the landed rows after quarantine; a failure refuses the whole load."""
    return history_constraints(ingest.loadable_history(Tables(spark, root).landed_files))


def enriched_history(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Loadable landed rows with period change, moving average and year."""
    loaded = ingest.loadable_history(landed)
    return metrics.enrich_history(loaded, registry, RECORDED_RUN.window_rows).select(
        *schemas.ENRICHED_HISTORY.fieldNames())


def backfill(landed: DataFrame, registry: DataFrame, out: str) -> dict[str, str]:
    """Validate, enrich and write the history twice: by year, and as the replaced table.

    The constraint checks run before any write and refuse the whole load on a
    failure; the table is replaced by a new committed version, so a refused or
    failed load leaves the former content in place. Rows with a bad date or value are
    set aside in the table ``quarantine`` first.
    """
    spark = landed.sparkSession
    paths = {"by_year": f"{out}/history_by_year", "table": f"{out}/history", "quarantine": f"{out}/quarantine"}
    replace_table(ingest.quarantined_history(landed), paths["quarantine"])
    quality.assert_constraints(history_constraints(ingest.loadable_history(landed)))
    enriched = enriched_history(landed, registry)
    write_year_partitioned(enriched, paths["by_year"])
    enriched_again = spark.read.schema(schemas.ENRICHED_HISTORY).parquet(paths["by_year"])
    replace_table(enriched_again.select(*schemas.ENRICHED_HISTORY.fieldNames()), paths["table"])
    return paths


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Landed files to the enriched history: the reloaded table, read back."""
    t = Tables(spark, root)
    paths = backfill(t.landed_files, t.series_registry, new_work_dir(spark, "backfill"))
    return read_current(spark, paths["table"], schemas.ENRICHED_HISTORY)


def parquet_year_sink(spark: SparkSession, root: str) -> DataFrame:
    """Enriched history written as year-partitioned Parquet, then read back."""
    t = Tables(spark, root)
    path = f"{new_work_dir(spark, 'by-year')}/history_by_year"
    enriched = enriched_history(t.landed_files, t.series_registry)
    write_year_partitioned(enriched, path)
    return spark.read.schema(schemas.ENRICHED_HISTORY).parquet(path).select(
        *schemas.ENRICHED_HISTORY.fieldNames())


def history_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed per series between the landed files and the history."""
    t = Tables(spark, root)
    landed = ingest.landed_rows(t.landed_files)
    return loads.history_revisions(ingest.loadable_history(t.landed_files), t.series_history,
                                   landed.select("series_id").distinct())


def backfill_monthly_mart(spark: SparkSession, root: str) -> DataFrame:
    """Backfill from the landed files, then rebuild the marts from the reloaded history."""
    from seriesmart.plans.history import build_marts

    t = Tables(spark, root)
    work = new_work_dir(spark, "backfill-marts")
    paths = backfill(t.landed_files, t.series_registry, work)
    history = read_current(spark, paths["table"], schemas.ENRICHED_HISTORY)
    roots = build_marts(history.select("series_id", "obs_date", "value", "year"),
                        t.series_registry, f"{work}/marts")
    return read_current(spark, roots["monthly_mart"])


def reload_history(spark: SparkSession, landed: DataFrame, registry: DataFrame,
                   table_root: str) -> DataFrame:
    """Replace the history table at ``table_root`` with the enriched landed rows, all or nothing."""
    quality.assert_constraints(history_constraints(ingest.loadable_history(landed)))
    replace_table(enriched_history(landed, registry), table_root)
    return read_current(spark, table_root, schemas.ENRICHED_HISTORY)


