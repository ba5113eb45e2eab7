"""Nearest neighbours over parts that are split as the table grows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.llm import neighbours

SIZES = {"part_rows": 200, "sample": 800, "sample_part": 100}


def clustered(spark, count: int):
    """Made-up vectors in 60 clusters, which fill up as the table grows; every tenth is a copy of one vector."""
    random = np.random.default_rng(5)
    centres = random.normal(0, 4, (60, 12))
    points = centres[random.integers(len(centres), size=count)] + random.normal(0, 0.5, (count, 12))
    points[::10] = points[0]
    rows = [(i, p.tolist(), "x", True) for i, p in enumerate(points)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string, asks boolean")


@pytest.fixture(scope="module")
def tables(spark):
    return {count: clustered(spark, count) for count in (1_000, 12_000)}


def test_queries_visit_a_smaller_share_of_a_larger_table(spark, tables):
    shares = {}
    for count, (_, table) in tables.items():
        routed = neighbours.routed_vectors(table.select("vec_id", "embedding"), 7, **SIZES).cache()
        own = routed.filter("not asks")
        assert own.count() == own.select("vec_id").distinct().count() == count
        asked = routed.filter("asks").groupBy("part").agg(F.count("*").alias("queries"))
        met = own.groupBy("part").count().join(asked, "part").agg(F.sum(F.col("count") * F.col("queries"))).first()[0]
        shares[count] = met / count / len(range(0, count, 7))
    assert shares[12_000] < shares[1_000] / 2, shares


def test_neighbours_in_split_parts_are_found(tables):
    points, table = tables[12_000]
    found = {}
    for row in neighbours.nearest_neighbours(table, 101, **SIZES).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    assert set(found) == set(range(0, 12_000, 101))
    right = 0
    for query, rows in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        exact = np.sort(distance)[:10]
        rows = sorted(rows)
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [r[1:] for r in rows] == sorted((r[1:] for r in rows), key=lambda r: (r[1], r[0]))
        assert np.allclose([r[2] for r in rows], distance[[r[1] for r in rows]])
        right += sum(score <= exact[-1] + 1e-9 for _, _, score in rows)
    assert right / len(found) / 10 >= 0.9
