"""Declarative data-quality checks: not-null, unique and accepted values.

A check never changes data.  ``run_checks`` evaluates a list of checks over
named tables and reports one row per check:
``(table_name, column_name, check_name, failures, passed)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str                      # not_null | unique | accepted_values
    values: tuple[str, ...] = ()


# Indicator labels the fact table accepts, compared exactly.
ACCEPTED_INDICATORS = ("Selic", "Dolar", "IPCA")

STAGING_CHECKS = [
    Check("staging_selic", "obs_date", "not_null"),
    Check("staging_selic", "obs_date", "unique"),
    Check("staging_selic", "taxa_selic_pct", "not_null"),
    Check("staging_dolar", "obs_date", "not_null"),
    Check("staging_dolar", "obs_date", "unique"),
    Check("staging_ipca", "obs_date", "not_null"),
    Check("staging_ipca", "obs_date", "unique"),
]

MART_CHECKS = [
    Check("fact_indicators", "obs_date", "not_null"),
    Check("fact_indicators", "indicator", "not_null"),
    Check("fact_indicators", "value", "not_null"),
    Check("fact_indicators", "indicator", "accepted_values", ACCEPTED_INDICATORS),
    Check("monthly_mart", "year_month", "not_null"),
    Check("monthly_mart", "indicator", "not_null"),
    Check("monthly_mart", "avg_value", "not_null"),
    Check("date_dimension", "obs_date", "not_null"),
    Check("date_dimension", "obs_date", "unique"),
]

ALL_CHECKS = STAGING_CHECKS + MART_CHECKS


def _failures(table: DataFrame, column: str | None, checks: list[Check]) -> DataFrame:
    """The results of ``checks`` from one pass over ``table``, grouped by ``column`` if they compare its values."""
    value = [F.col(column).alias("value")] if column else []
    counts = [F.count_if(F.col(c.column_name).isNull()).alias(f"nulls{i}") for i, c in enumerate(checks)]
    failed = {"not_null": lambda i, c: F.coalesce(F.sum(f"nulls{i}"), F.lit(0)),
              "unique": lambda i, c: F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)),
              "accepted_values": lambda i, c: F.count_if(~F.col("value").isin(*c.values))}
    rows = ", ".join(f"'{c.table_name}', '{c.column_name}', '{c.check_name}', c{i}" for i, c in enumerate(checks))
    return (table.groupBy(*value).agg(F.count("*").alias("n"), *counts)
            .agg(*[failed[c.check_name](i, c).alias(f"c{i}") for i, c in enumerate(checks)])
            .selectExpr(f"stack({len(checks)}, {rows}) AS (table_name, column_name, check_name, failures)")
            .withColumn("passed", F.col("failures") == 0))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables``; an empty table passes every check.

    Failures are null rows, values on more than one row, and different values that aren't
    accepted. A table is read once for each column whose values are compared; its null
    counts come from the first of these passes.
    """
    parts = []
    for name in dict.fromkeys(c.table_name for c in checks):
        mine = [c for c in checks if c.table_name == name]
        compared = list(dict.fromkeys(c.column_name for c in mine if c.check_name != "not_null")) or [None]
        for column in compared:
            own = [c for c in mine if (column == compared[0] if c.check_name == "not_null" else c.column_name == column)]
            parts.append(_failures(tables[name], column, own))
    return reduce(DataFrame.unionByName, parts).select(*RESULT_COLUMNS)


def check_not_null(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, failures, passed)`` per column, all columns in one pass."""
    columns = columns or table.columns
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    rows = counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, failures)")
    return rows.select("column_name", F.col("failures").cast("bigint"),
                       (F.col("failures") == 0).alias("passed"))


def check_unique(table: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` (no null part) occurring on more than one row, with their count."""
    present = table
    for c in columns:
        present = present.filter(F.col(c).isNotNull())
    counted = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1)


def check_accepted_values(table: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact comparison), with their row count."""
    col = F.col(column)
    outside = table.filter(col.isNotNull() & ~col.isin(*values))
    return outside.groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


def enforce_constraints(rows: DataFrame, required: list[str], key: list[str],
                        key_check: str | None = None) -> DataFrame:
    """Constraint checks of a load: null counts of required columns and repeated keys.

    ``check_name`` is ``not_null_<column>``, and ``key_check`` (default
    ``unique_<key parts joined by _>``) counts key values on more than one row.
    """
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'not_null_{c}', `{c}`" for c in required)
    null_rows = nulls.selectExpr(f"stack({len(required)}, {stack}) AS (check_name, failures)")
    repeated = (rows.groupBy(*key).count()
                .agg(F.count_if(F.col("count") > 1).alias("failures"))
                .select(F.lit(key_check or "unique_" + "_".join(key)).alias("check_name"), "failures"))
    return (null_rows.unionByName(repeated)
            .select("check_name", F.col("failures").cast("bigint"),
                    (F.col("failures") == 0).alias("passed")))


class ConstraintViolation(RuntimeError):
    """A load was refused because a constraint check failed."""


def assert_constraints(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any check of ``report`` failed."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['failures']}" for r in failed)
        raise ConstraintViolation(f"load refused: {detail}")
