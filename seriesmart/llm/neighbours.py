"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is linked to its nearest neighbours and that graph is cut into
balanced parts that keep neighbours together. A small classifier learns the part from the
vector. It then places every vector, and sends a query to its most probable parts, where
all candidates are ranked by their exact distance. How many parts a query visits is the
fewest that find the wanted share of true neighbours in the sample. Large parts are split
again, each by a classifier fitted on its own vectors, so the number of parts grows with the
table, and the share that a query visits falls. Where a sample holds only a few vectors of each
cluster, their neighbours lie further apart than those in the table, and more parts are visited than needed.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.session import stored

NEIGHBOURS = 10
SAMPLE = 8_000            # vectors that the partition and the classifier are fitted on
SAMPLE_PART = 500         # sampled vectors per part
PART_ROWS = 50_000        # different vectors above which a part is split again
RECALL = 0.95             # share of true neighbours that the visited parts must hold in the sample
BLOCK = 5_000             # vectors compared at a time
_GRAPH = 10


def _nearest(points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` points nearest to each query, in blocks of queries."""
    norms, found = (points ** 2).sum(1), []
    for at in range(0, len(queries), 250):
        distance = norms - 2 * queries[at:at + 250] @ points.T
        found.append(np.argpartition(distance, min(k, len(points) - 1), 1)[:, :k].copy())  # not a view of the whole
    return np.concatenate(found)


def _centres(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Parts around ``count`` centres: distant points first, then a few rounds of averaging."""
    centres = points[random.integers(len(points), size=1)]
    gap = ((points - centres[0]) ** 2).sum(1)
    while len(centres) < count and gap.sum() > 0:
        tried = random.choice(len(points), 4, p=gap / gap.sum())
        gaps = [np.minimum(gap, ((points - points[i]) ** 2).sum(1)) for i in tried]
        best = int(np.argmin([g.sum() for g in gaps]))
        centres, gap = np.vstack([centres, points[tried[best]]]), gaps[best]
    for _ in range(15):
        part = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        centres = np.stack([points[part == c].mean(0) if (part == c).any() else centres[c] for c in range(len(centres))])
    return part


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, random: np.random.Generator,
                   rounds: int = 12) -> np.ndarray:
    """About ``parts`` parts of similar size that cut few links of the neighbour graph.

    Parts start around centres, and those above the size limit are halved along their widest
    direction. Then each point moves to the part that most of its neighbours are in, while
    that has room.
    """
    room = math.ceil(len(points) / parts * 1.5)
    start = _centres(points, parts, random)
    groups, waiting = [], [np.flatnonzero(start == c) for c in np.unique(start)]
    while waiting:
        group = waiting.pop()
        if len(group) <= room:
            groups.append(group)
            continue
        centred = points[group] - points[group].mean(0)
        axis = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
        order = group[np.argsort(centred @ axis, kind="stable")]
        waiting += [order[:len(order) // 2], order[len(order) // 2:]]
    parts, part = len(groups), np.zeros(len(points), int)
    for number, group in enumerate(groups):
        part[group] = number
    links = [[] for _ in points]
    for i, near in enumerate(graph):
        for j in near:
            if i != j:
                links[i].append(j)
                links[j].append(i)
    size = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        moved = 0
        for i, near in enumerate(links):
            votes = np.bincount(part[near], minlength=parts) if near else np.zeros(parts)
            best = int(np.where((size < room) | (np.arange(parts) == part[i]), votes, -1).argmax())
            if votes[best] > votes[part[i]]:
                size[part[i]] -= 1
                size[best] += 1
                part[i] = best
                moved += 1
        if moved < len(points) / 200:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives a vector's probable parts."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray
    visits: int = 1

    def _layer(self, vectors: np.ndarray) -> np.ndarray:
        x = np.maximum(np.c_[(vectors - self.mean) / self.scale, np.ones(len(vectors))] @ self.hidden, 0)
        return np.c_[x, np.ones(len(vectors))]

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, the best first."""
        return np.argsort(-(self._layer(vectors) @ self.output), 1, kind="stable")[:, :count]


def fit_router(points: np.ndarray, recall: float = RECALL, epochs: int = 40, sample_part: int = SAMPLE_PART) -> Router:
    """Cut the sample's neighbour graph into parts and learn to tell them apart."""
    random = np.random.Generator(np.random.PCG64(3))
    points = points.astype(float)
    parts = max(1, len(points) // sample_part)
    graph = _nearest(points, points, _GRAPH + 1) if parts > 1 else None
    part = balanced_parts(points, graph, parts, random) if parts > 1 else np.zeros(len(points), int)
    parts = int(part.max()) + 1
    router = Router(points.mean(0), float(points.std()) or 1.0,
                    random.normal(0, 1 / math.sqrt(points.shape[1] + 1), (points.shape[1] + 1, 128)),
                    np.zeros((129, parts)))
    if parts == 1:
        return router
    # A vector's target is where its neighbours are, not its own part alone.
    target = np.stack([np.bincount(part[near], minlength=parts) for near in graph]) / graph.shape[1]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (router.hidden, router.output)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(points)), max(1, len(points) // 256)):
            step += 1
            x = np.c_[(points[rows] - router.mean) / router.scale, np.ones(len(rows))]
            layer = router._layer(points[rows])
            score = layer @ router.output
            chance = np.exp(score - score.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ router.output[:-1].T) * (layer[:, :-1] > 0)
            for weight, slope, (first, second) in zip((router.hidden, router.output), (x.T @ back, layer.T @ error), moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                weight -= 0.003 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    placed = router.ranked(points, parts)
    home = placed[:, 0]
    found = (placed[:, :, None] == home[graph][:, None, :]).mean((0, 2)).cumsum()
    router.visits = int(min(parts, np.searchsorted(found, recall) + 1))
    return router


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` in double precision, without vectors that can't be compared.

    Left out are null, empty and all-zero vectors, those that hold a null or a number that
    isn't finite, and those whose length differs from that of most.
    """
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.filter(F.size("embedding") == (sizes[0]["n"] if sizes else 0))


ROUTED = "part long, vec_id long, embedding array<double>, asks boolean"


def _split_parts(rows: DataFrame, part_rows: int, sample: int, sample_part: int, recall: float) -> DataFrame:
    """``rows`` with every part of over ``part_rows`` different vectors split by a classifier of its own.

    A part's classifier is fitted in one task on about ``sample`` different vectors, chosen by their hash,
    and then applied to the part's rows in blocks. Copies of a vector can't be told apart and count once.
    """
    digest, scale = F.xxhash64("embedding"), 1 << 30
    large = stored(rows.filter("not asks").groupBy("part")
                   .agg(F.approx_count_distinct(digest).alias("different"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
                   .filter(F.col("different") > part_rows), "large-parts")
    chosen = (rows.filter("not asks").join(large, "part")
              .filter(F.pmod(digest, F.lit(scale)) < F.lit(sample * scale) / F.col("different"))
              .groupBy("part", digest.alias("digest")).agg(F.first("embedding").alias("embedding")))

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        router = fit_router(np.stack(own.sort_values("digest")["embedding"].to_numpy()), recall, sample_part=sample_part)
        return pd.DataFrame({"part": own["part"].iloc[:1], "router": [pickle.dumps(router)]})

    routers = stored(chosen.groupBy("part").applyInPandas(fit, "part long, router binary"), "routers")

    def place(own: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame({"part": [], "vec_id": [], "embedding": [], "asks": []})
        router = pickle.loads(fitted["router"].iloc[0])
        ranked = router.ranked(np.stack(own["embedding"].to_numpy()), router.visits)
        inner = [list(parts if asks else parts[:1]) for parts, asks in zip(ranked, own["asks"])]
        placed = own[["part", "vec_id", "embedding", "asks"]].assign(inner=inner).explode("inner")
        return placed.assign(part=_inner_part(placed["part"], placed["inner"].astype(int))).drop(columns="inner")

    in_blocks = rows.join(large, "part").withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks"))
    per_block = routers.join(large, "part").select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "router")
    split = (in_blocks.groupBy("part", "block").cogroup(per_block.groupBy("part", "block")).applyInPandas(place, ROUTED))
    return rows.join(large, "part", "left_anti").select(*split.columns).unionByName(split)


def _inner_part(part, inner):
    """The number of a part within a part; no two have the same, however deep they lie."""
    return part * 256 + inner + 1


def routed_vectors(vectors: DataFrame, queries_every: int, part_rows: int = PART_ROWS, sample: int = SAMPLE,
                   sample_part: int = SAMPLE_PART) -> DataFrame | None:
    """``(part, vec_id, embedding, asks)``: each vector once in its own part, and each query in every part it visits.

    None if there are no vectors. The wanted share of neighbours is spread over the levels of parts.
    """
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    if some.empty:
        return None
    levels = max(1, math.ceil(math.log(max(1, vectors.count() / part_rows), max(2, sample // sample_part))))
    recall = RECALL ** (1 / levels)
    router = vectors.sparkSession.sparkContext.broadcast(
        fit_router(np.stack(some["embedding"].to_numpy()), recall, sample_part=sample_part))

    def place(batches):
        for batch in batches:
            if len(batch):
                ranked = router.value.ranked(np.stack(batch["embedding"].to_numpy()), router.value.visits)
                yield batch.assign(parts=list(_inner_part(0, ranked.astype(np.int64))))

    placed = stored(vectors.mapInPandas(place, "vec_id long, embedding array<double>, parts array<long>"), "placed")
    own = placed.select(F.col("parts")[0].alias("part"), "vec_id", "embedding", F.lit(False).alias("asks"))
    asked = (placed.filter(F.pmod("vec_id", F.lit(queries_every)) == 0).dropDuplicates(["vec_id"])
             .select(F.explode("parts").alias("part"), "vec_id", "embedding", F.lit(True).alias("asks")))
    rows = own.unionByName(asked)
    for _ in range(levels - 1):
        rows = stored(_split_parts(rows, part_rows, sample, sample_part, recall), "split")
    return rows


def nearest_neighbours(rows: DataFrame, queries_every: int = 100, k: int = NEIGHBOURS, **sizes_of_parts: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``queries_every``; candidates are
    all rows but the query's own. ``score`` is the Euclidean distance, ties go to the
    smaller id. The rows and the queries of a part are compared in blocks of bounded size, and
    a block passes on only its ``k`` best per query, so a part with very many rows is no burden on one task.
    ``sizes_of_parts`` are those of :func:`routed_vectors`.
    """
    routed = routed_vectors(stored(usable_vectors(rows), "vectors"), queries_every, **sizes_of_parts)
    if routed is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    placed = routed.filter("not asks").drop("asks")
    asked = routed.filter("asks").select(F.col("part").alias("part"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    blocks = F.ceil(F.count("*") / BLOCK)
    sizes = stored(placed.groupBy("part").agg(blocks.alias("blocks"))
                   .join(asked.groupBy("part").agg(blocks.alias("query_blocks")), "part"), "parts")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    points = (placed.join(sizes, "part")
              .select("part", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks").alias("block"),
                      every("query_blocks").alias("query_block"), "vec_id", "embedding"))
    asked = (asked.join(sizes, "part")
             .select(F.col("part").alias("part"), every("blocks").alias("block"),
                     F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_block"), "query_id", "query"))
    group = ["part", "block", "query_block"]

    def compare(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(asked):
            ids, matrix = points["vec_id"].to_numpy(), np.stack(points["embedding"].to_numpy())
            for query_id, vector in zip(asked["query_id"], asked["query"]):
                score = np.sqrt(((matrix - vector) ** 2).sum(1))
                score[ids == query_id] = np.inf
                best = np.lexsort((ids, score))[:k]
                best = best[np.isfinite(score[best])]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = (points.groupBy(*group).cogroup(asked.groupBy(*group))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
