"""Table writers with replace-whole and append-only semantics.

* :func:`write_year_partitioned` replaces a Parquet copy partitioned by year.
* :func:`replace_table` writes a new version beside the old ones; readers use
  the newest *committed* version (one with Spark's ``_SUCCESS`` marker), so a
  failed or refused load leaves the former content in place.
* :class:`AppendOnlyTable` is the observations table: each load adds one folder
  holding only keys that were absent, beside the rows stored earlier. Merged loads
  lie in buckets by key, so later loads are held against them without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators.ingest import KEY
from seriesmart.operators.loads import rows_to_insert
from seriesmart.sinks import storage

VERSION_PREFIX = "version="
MERGED_PREFIX = "merged="
# What a merged copy holds: the loads by id, and whether the rows kept before the first load too.
MERGE_NOTE = "buckets int, with_stored boolean, loads array<string>"


def write_year_partitioned(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet partitioned by ``year``, replacing any earlier copy whole.

    Rows are gathered by year, so each year folder gets few files, and a year larger than
    one task should write is split over several.
    """
    (df.hint("rebalance", F.col("year")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("year").parquet(path))


def _version_name(prefix: str = VERSION_PREFIX) -> str:
    return f"{prefix}{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in storage.list_dirs(spark, root) if n.startswith(VERSION_PREFIX)]
    return [n for n in names if storage.exists(spark, f"{root}/{n}/_SUCCESS")]


def replace_table(df: DataFrame, root: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the table's new version; returns its path.

    The previous version stays readable until this one is committed, and is
    never overwritten, so a reader always sees one whole version.  Relational
    targets (``fmt='jdbc'``) are reloaded in place with ``truncate`` and
    ``batchsize`` options instead, which is not atomic.
    """
    if fmt == "jdbc":
        (df.write.format("jdbc").mode("overwrite").option("truncate", "true")
         .option("batchsize", "2000").options(**options).save())
        return options.get("dbtable", "")
    path = f"{root}/{_version_name()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{versions[-1]}")


class AppendOnlyTable:
    """The observations table: ``(series_id, obs_date, value, ingested_at)``, first write wins.

    ``stored`` holds the rows kept before, which stay where they are. Each load writes its
    own folder ``load_id=`` under ``path`` with the absent keys only, and counts once Spark
    has marked the folder as committed, so an interrupted load is as if it never ran.
    Safe with one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, stored: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stored = stored

    def loads(self, prefix: str = "", known: Collection[str] = ()) -> list[str]:
        """The committed loads whose id starts with ``prefix``, less the ``known`` ones."""
        names = [n.removeprefix("load_id=") for n in storage.list_dirs(self.spark, self.path)
                 if n.startswith(f"load_id={prefix}")]
        return [n for n in names if n not in known and storage.exists(self.spark, f"{self.path}/load_id={n}/_SUCCESS")]

    def read_loads(self, ids: list[str]) -> DataFrame:
        if not ids:
            return self.spark.createDataFrame([], schemas.OBSERVATIONS)
        return self.spark.read.schema(schemas.OBSERVATIONS).parquet(*[f"{self.path}/load_id={i}" for i in ids])

    def _merged(self) -> tuple[str, Row] | None:
        """Name and note of the newest complete merged copy."""
        names = [n for n in storage.list_dirs(self.spark, self.path) if n.startswith(MERGED_PREFIX)
                 and storage.exists(self.spark, f"{self.path}/{n}/note/_SUCCESS")]
        if not names:
            return None
        return names[-1], self.spark.read.schema(MERGE_NOTE).json(f"{self.path}/{names[-1]}/note").first()

    def _bucketed(self, name: str, buckets: int) -> str:
        """The catalog's name for a merged copy; only there does Spark learn of its buckets."""
        table = re.sub(r"\W", "_", name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.OBSERVATIONS)
        location = storage.qualified(self.spark, f"{self.path}/{name}/rows").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(KEY)}) "
                       f"SORTED BY (obs_date) INTO {buckets} BUCKETS LOCATION '{location}'")
        return table

    def unmerged_loads(self) -> list[str]:
        """The committed loads that no merged copy holds yet."""
        merged = self._merged()
        return self.loads(known=set(merged[1].loads) if merged else ())

    def parts(self) -> list[DataFrame]:
        """The table's rows as they lie: the merged copy in its buckets, the rows kept before, the loads since."""
        merged = self._merged()
        found = [] if merged is None else [self.spark.table(self._bucketed(merged[0], merged[1].buckets))]
        if self.stored is not None and not (merged and merged[1].with_stored):
            found.append(self.stored.select(*schemas.OBSERVATIONS.fieldNames()))
        since = self.loads(known=set(merged[1].loads) if merged else ())
        return found + [self.read_loads(since)] if since or not found else found

    def read(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.parts())

    def merge(self, buckets: int | None = None) -> None:
        """Copy all rows into one folder of ``buckets`` files, by key, which readers then take instead.

        Without merges every load adds a folder for each later one to list, open and shuffle.
        ``buckets`` is the number of shuffle partitions unless given; with fewer, Spark shuffles the
        stored rows of a later load after all. The copy counts once its
        note is written, so readers see all rows once, also after an interrupted merge. The
        merged folders stay, for whoever asks for a load by its id.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        merged = self._merged()
        rows = self.read()
        held = sorted({*(merged[1].loads if merged else ()), *self.unmerged_loads()})
        name = _version_name(MERGED_PREFIX)
        rows.repartition(buckets, *KEY).write.insertInto(self._bucketed(name, buckets))
        note = [(buckets, self.stored is not None or bool(merged and merged[1].with_stored), held)]
        self.spark.createDataFrame(note, MERGE_NOTE).write.json(f"{self.path}/{name}/note")

    def load(self, rows: DataFrame, run_ts, load_id: str | None = None,
             order: list[str] | None = None) -> dict:
        """Add the first arrival of every absent key; return the load's counts.

        Rows whose column ``valid`` is false are only counted, as ``rejected``. Only stored keys
        between the batch's first and last date are read. ``ignored`` is what was valid but
        not inserted, repeats within the load included. The inserted rows are counted while
        they are written.
        """
        load_id = load_id or f"load-{uuid.uuid4().hex[:12]}"
        kwargs = {} if order is None else {"order": order}
        valid = F.col("valid") if "valid" in rows.columns else F.lit(True)
        day = F.when(valid, F.col("obs_date"))
        incoming, rejected, first, last = rows.agg(F.count_if(valid), F.count_if(~valid), F.min(day), F.max(day)).first()
        target = self.parts()
        if first is not None:
            target = [part.filter(F.col("obs_date").between(F.lit(first), F.lit(last))) for part in target]
        written = Observation()
        (rows_to_insert(rows.filter(valid), target, run_ts, **kwargs).select(*schemas.OBSERVATIONS.fieldNames())
         .observe(written, F.count("*").alias("inserted")).write.parquet(f"{self.path}/load_id={load_id}"))
        inserted = written.get["inserted"]
        return {"load_id": load_id, "incoming": incoming, "inserted": inserted,
                "ignored": incoming - inserted, "rejected": rejected}
