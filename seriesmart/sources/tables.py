"""Stored tables, read with their explicit schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Relational sources (JDBC) are read through the same options Spark's JDBC
reader takes, split into parallel ranges on a numeric or date column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables under ``root`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str,
              lower: int, upper: int, partitions: int, **options) -> DataFrame:
    """Read a relational table in ``partitions`` parallel ranges of ``column``.

    Spark's range split covers values outside [lower, upper] in the first and
    last range, so no row is dropped or read twice.
    """
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
            .options(**options)
            .load())


class Tables:
    """The stored tables under one folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
