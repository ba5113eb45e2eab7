"""Stream daily extracts into the observations table, each key stored once.

State lives in the target table, not in a state store: every micro-batch
appends the first arrival of each key that the table does not hold yet
(``foreachBatch`` + anti join), so a replayed batch inserts nothing and a
restart resumes from the checkpoint.  There is no watermark: a late key is
accepted at any age.  Runs are expected to arrive in run-date order.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart import schemas
from seriesmart.operators import ingest, marts, metrics
from seriesmart.operators.ingest import KEY
from seriesmart.session import new_work_dir, stored
from seriesmart.sinks import storage
from seriesmart.sinks.tables import AppendOnlyTable
from seriesmart.sources.tables import Tables, table_path

BATCH_AUDIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("incoming", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("ignored", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


METRICS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", schemas.VALUE_TYPE),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("moving_avg", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
])


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily extract rows read as a stream with the fixed schema.

    ``path`` is a folder of Parquet files, or a single Parquet file.
    """
    reader = spark.readStream.schema(schemas.DAILY_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


class StreamingLoad:
    """The per-batch work of the ingest stream, with optional mart refresh after each batch.

    Once ``merge_after`` loads lie beside the table, they are merged into it.
    """

    def __init__(self, spark: SparkSession, work: str, observations: DataFrame | None = None,
                 history: DataFrame | None = None, registry: DataFrame | None = None, merge_after: int = 100):
        self.spark = spark
        self.work = work
        self.table = AppendOnlyTable(spark, f"{work}/observations", observations)
        self.history = history
        self.registry = registry
        self.merge_after = merge_after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.history is not None:
            self.start_mart()   # with what was loaded before the batch
        rows = ingest.classify_snapshots(batch)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # A fresh load id per attempt: a replay adds only what earlier attempts had not stored.
        load_id = f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        (rows.filter(~F.col("valid")).drop("valid", "obs_date", "value")
         .write.mode("overwrite").parquet(f"{self.work}/quarantine/batch_id={batch_id}"))
        counts = self.table.load(rows.filter(F.col("valid")).drop("valid"), now, load_id)
        rejected = self.spark.read.parquet(f"{self.work}/quarantine/batch_id={batch_id}").count()
        inserted = self.table.read_loads(self.table.loads(f"batch-{batch_id:08d}-")).count()
        audit = self.spark.createDataFrame(
            [(batch_id, load_id, counts["incoming"], inserted, counts["incoming"] - inserted,
              rejected, now)], BATCH_AUDIT)
        audit.write.mode("overwrite").parquet(f"{self.work}/batch_audit/batch_id={batch_id}")
        if self.history is not None:
            self.refresh_mart(batch_id)
        if len(self.table.unmerged_loads()) >= self.merge_after:
            self.table.merge()

    def sums(self, name: str, rows: DataFrame) -> None:
        """Store the monthly sums of ``rows(series_id, obs_date, value)``, replacing an earlier attempt's."""
        labelled = marts.label_indicators(rows.withColumn("year", F.year("obs_date")), self.registry)
        marts.monthly_sums(labelled).write.mode("overwrite").parquet(f"{self.work}/monthly_sums/{name}")

    def start_mart(self) -> None:
        """Sum up once what the history and the daily rows hold before the first batch."""
        if not storage.exists(self.spark, f"{self.work}/monthly_sums/start/_SUCCESS"):
            self.sums("start", marts.combine_history_with_daily(self.history, self.table.read()))

    def refresh_mart(self, batch_id: int) -> None:
        """Add the sums of the batch's inserted rows that the history lacks; its values aren't read again.

        All attempts at a batch count, so a replay after a stop gives the same sums.
        """
        inserted = self.table.read_loads(self.table.loads(f"batch-{batch_id:08d}-"))
        self.sums(f"batch-{batch_id:08d}", inserted.join(self.history.select(*KEY), KEY, "left_anti"))

    def mart(self) -> DataFrame:
        """The monthly mart over history and daily rows; ``refreshed`` marks groups that batches touched."""
        self.start_mart()
        start = self.spark.read.parquet(f"{self.work}/monthly_sums/start")
        if len(storage.list_dirs(self.spark, f"{self.work}/monthly_sums")) == 1:
            return marts.mart_of_sums(start).withColumn("refreshed", F.lit(False))
        added = self.spark.read.schema(start.schema).parquet(f"{self.work}/monthly_sums/batch-*")
        touched = added.select(*marts.MART_KEY, F.lit(True).alias("touched")).distinct()
        return (marts.mart_of_sums(marts.merged_sums(start.unionByName(added))).join(touched, marts.MART_KEY, "left")
                .withColumn("refreshed", F.col("touched").isNotNull())
                .select("year_month", *marts.MART_KEY, *marts.FIGURES, "refreshed"))

    def audit(self) -> DataFrame:
        return self.spark.read.schema(BATCH_AUDIT).parquet(f"{self.work}/batch_audit")


class StreamingMetrics(StreamingLoad):
    """The ingest stream, which after each batch recomputes the metrics that its new rows change.

    Recomputed rows are stored by batch; all others keep the metrics they had. A late row
    changes the next row's change and the averages it enters, at any age.
    """

    def __init__(self, spark: SparkSession, work: str, observations: DataFrame, history: DataFrame, registry: DataFrame):
        super().__init__(spark, work, observations)
        self.past = history
        self.series = registry

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        self.refresh_metrics(batch_id)

    def refresh_metrics(self, batch_id: int) -> None:
        """Recompute around the rows that all attempts at the batch inserted, so a replay gives the same."""
        past = self.past.select(*KEY)
        fresh = self.table.read_loads(self.table.loads(f"batch-{batch_id:08d}-")).join(past, KEY, "left_anti").select(*KEY)
        fresh = stored(fresh, "fresh-rows")
        if not fresh.take(1):
            return
        touched = fresh.select("series_id").distinct()
        history, daily, streamed = (rows.join(touched, "series_id", "left_semi") for rows in
                                    (self.past, self.table.read(), self.table.read_loads(self.table.loads())))
        mark = F.lit(True)
        rows = (marts.combine_history_with_daily(history, daily)
                .join(streamed.select(*KEY, mark.alias("streamed")).distinct(), KEY, "left")
                .join(fresh.withColumn("fresh", mark), KEY, "left"))
        is_new = (F.col("origin") == "daily") & F.col("streamed").isNotNull()
        (metrics.refreshed_metrics(rows.withColumns({"is_new": is_new, "fresh": F.col("fresh").isNotNull()}), self.series)
         .select(*KEY, "value", "is_new", "moving_avg", "pct_change")
         .write.mode("overwrite").parquet(f"{self.work}/metrics/batch_id={batch_id}"))

    def changed_metrics(self) -> DataFrame:
        """Every row that the stream brought or whose metrics it changed, as last recomputed."""
        if not storage.list_dirs(self.spark, f"{self.work}/metrics"):
            return self.spark.createDataFrame([], METRICS)
        rows = self.spark.read.schema(T.StructType([*METRICS, T.StructField("batch_id", T.LongType())])).parquet(f"{self.work}/metrics")
        rest = [name for name in METRICS.names if name not in KEY]
        return rows.groupBy(*KEY).agg(F.max_by(F.struct(*rest), "batch_id").alias("last")).select(*KEY, "last.*")


def run_stream(spark: SparkSession, source: str, load: StreamingLoad,
               max_files_per_trigger: int | None = None) -> None:
    """Process everything available at ``source`` and stop (``availableNow`` trigger)."""
    query = (snapshot_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(load)
             .option("checkpointLocation", f"{load.work}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def incremental_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The observations table after streaming every daily extract into it."""
    t = Tables(spark, root)
    load = StreamingLoad(spark, new_work_dir(spark, "stream"), observations=t.observations)
    run_stream(spark, table_path(root, "daily_snapshots"), load)
    return load.table.read()


def mart_refresh_affected_groups(spark: SparkSession, root: str) -> DataFrame:
    """The monthly mart after streaming the daily extracts, with the groups that had to be recomputed marked."""
    t = Tables(spark, root)
    load = StreamingLoad(spark, new_work_dir(spark, "stream-marts"), observations=t.observations,
                         history=t.series_history, registry=t.series_registry)
    run_stream(spark, table_path(root, "daily_snapshots"), load)
    return load.mart()


def stream_metrics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The rows whose metrics the streamed daily extracts brought or changed."""
    t = Tables(spark, root)
    load = StreamingMetrics(spark, new_work_dir(spark, "stream-metrics"), t.observations, t.series_history, t.series_registry)
    run_stream(spark, table_path(root, "daily_snapshots"), load)
    return load.changed_metrics()


def stream_refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """The monthly mart kept current while the daily extracts stream in."""
    return mart_refresh_affected_groups(spark, root).drop("refreshed")


__all__ = ["StreamingLoad", "StreamingMetrics", "stream_metrics_refresh", "run_stream", "snapshot_stream", "incremental_ingest_stream",
           "mart_refresh_affected_groups", "stream_refresh_marts"]
