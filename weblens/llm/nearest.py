"""The greatest inner products of query vectors with all vectors, exactly.

The vectors form one large metric tree (see ``metric_tree``) whose upper page is
the only thing that every task knows:

1. Equal vectors are joined into one.  Of their ids, only as many are kept as a
   result can hold.
2. Routing objects, a bounded sample of the vectors, divide the others into
   regions by distance.  A region that is too large for a task is dealt over
   several trees by a hash.
3. Each query's result in the sample is a score that its true results reach at
   least.  It goes to the regions whose radius lets them reach that score, and
   streams through their trees in blocks.
4. The best of all trees are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.metric_tree import MetricTree, leading
from weblens.sources.workspace import checkpoint_dir

# Vectors in the sample that bounds the results from below.
SAMPLE = 4096
# Regions, the first of the sample being their routing objects, and vectors in each while there are fewer.
REGIONS, REGION_ROWS = 256, 4096
# About this many vectors at most are in a tree, which one task holds.
TREE_ROWS = 1 << 17


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as rows of doubles."""
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """``(x, ids)``: each vector once, with its ``keep`` least ids."""
    rank = F.dense_rank().over(Window.partitionBy("x").orderBy("vec_id"))
    return (vectors.select("x", "vec_id", rank.alias("rank")).where(F.col("rank") <= keep)
            .groupBy("x").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))


def with_regions(distinct: DataFrame, objects: np.ndarray) -> DataFrame:
    """Adds ``region``, the nearest of ``objects``, and the distance from it, ``apart``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (objects ** 2).sum(1) / 2
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                region = (half - x @ objects.T).argmin(1)
                apart = np.linalg.norm(x - objects[region], axis=1)
                yield pa.record_batch([*batch.columns, pa.array(region), pa.array(apart)], ["x", "ids", "region", "apart"])

    return distinct.mapInArrow(choose, "x array<long>, ids array<long>, region long, apart double")


def with_visits(queries: DataFrame, sample: np.ndarray, objects: np.ndarray, radius: np.ndarray,
                trees: list[list[int]], wanted: int) -> DataFrame:
    """Adds ``least``, which the ``wanted`` best scores reach, and the ``trees`` that may hold one of them."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                scores = x @ sample.T
                least = np.partition(scores, -wanted, axis=1)[:, -wanted] if len(sample) >= wanted else np.full(len(x), -np.inf)
                bound = x @ objects.T + np.linalg.norm(x, axis=1)[:, None] * radius
                visits = [[tree for region in np.flatnonzero(reached) for tree in trees[region]]
                          for reached in bound >= least[:, None] - 0.5]
                yield pa.record_batch([*batch.columns, pa.array(least), pa.array(visits, pa.list_(pa.int64()))],
                                      ["query", "x", "least", "trees"])

    return queries.mapInArrow(plan, "query long, x array<long>, least double, trees array<long>")


def search_trees(rows: DataFrame, wanted: int) -> DataFrame:
    """``(query, ids, score)``, the best of each tree.

    ``rows`` (``tree``, ``query``, ``x``, ``ids``, ``least``) has the vectors of each
    tree, without ``query``, before the queries that visit it.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, vectors, tree, ids = None, [], None, None
        for batch in batches:
            at, asks = batch.column("tree").to_numpy(), batch.column("query").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((at[1:] != at[:-1]) | (asks[1:] != asks[:-1])) + 1 if len(at) else []
            for begin, end in zip([0, *cuts], [*cuts, len(at)]):
                part = batch.slice(begin, end - begin)
                if part.num_rows and at[begin] != current:
                    current, vectors, tree = at[begin], [], None
                if part.num_rows and not asks[begin]:
                    vectors.append(part.select(["x", "ids"]))
                elif part.num_rows and (tree or vectors):
                    if tree is None:
                        held = pa.Table.from_batches(vectors).combine_chunks()
                        ids = held.column("ids").combine_chunks()
                        first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
                        tree, vectors = MetricTree(matrix(held.column("x").combine_chunks()), first), []
                    query, row, score = tree.search(matrix(part.column("x")), part.column("least").to_numpy(), wanted)
                    yield pa.record_batch([part.column("query").take(pa.array(query)), ids.take(pa.array(row)),
                                           pa.array(score.astype("int64"))], ["query", "ids", "score"])

    return rows.mapInArrow(search, "query long, ids array<long>, score long")


def greatest_products(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, the ``k`` greatest inner products.

    ``vectors`` has ``vec_id`` and ``x``, arrays of whole numbers of one length.  All
    rows but the query's own id are compared; ties go to the smaller id; fewer than
    ``k`` others give fewer rows.  Repeated rows count once and rows without an id
    take no part.  Scores are exact below 2 ** 53.  Runs when called, up to the
    search itself.
    """
    spark, wanted = vectors.sparkSession, k + 1  # one may be the query itself
    checkpoint_dir(spark)
    vectors = vectors.where("vec_id is not null")
    distinct = distinct_vectors(vectors, wanted).checkpoint()
    n = distinct.count()
    found = distinct.where(F.pmod(F.xxhash64("x"), F.lit(1 << 32)) <= (2 * SAMPLE << 32) // max(n, 1)).select("x").limit(SAMPLE).collect()
    sample = np.array([r.x for r in found or distinct.select("x").take(1)] or [[0]], float)
    objects = sample[:min(REGIONS, 1 + n // REGION_ROWS)]
    placed = with_regions(distinct, objects).checkpoint()
    regions = {r.region: r for r in placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect()}
    radius, trees, n_trees = np.full(len(objects), -np.inf), [[] for _ in objects], 0
    for region, r in sorted(regions.items()):
        radius[region], trees[region] = r.radius, list(range(n_trees, n_trees + 1 + r.n // TREE_ROWS))
        n_trees += len(trees[region])

    own = vectors.where(asks).select(F.col("vec_id").alias("query_id"), "x").distinct()
    queries = own.groupBy("x").agg(F.min("query_id").alias("query"))
    visits = with_visits(queries.select("query", "x"), sample, objects, radius, trees, wanted)
    first_tree = F.array(*[F.lit(t[0] if t else 0) for t in trees]).cast("array<long>")
    several = F.array(*[F.lit(max(1, len(t))) for t in trees]).cast("array<long>")
    region = F.col("region").cast("int")
    members = placed.select((F.get(first_tree, region) + F.pmod(F.xxhash64("x"), F.get(several, region))).alias("tree"),
                            F.lit(None).cast("long").alias("query"), "x", "ids", F.lit(None).cast("double").alias("least"))
    visitors = visits.select(F.explode("trees").alias("tree"), "query", "x", F.lit(None).cast("array<long>").alias("ids"), "least")
    rows = members.unionByName(visitors).repartition("tree").sortWithinPartitions("tree", F.asc_nulls_first("query"))
    scored = search_trees(rows, wanted).select("query", F.explode("ids").alias("vec_id"), "score")

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (scored.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= wanted)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b.vec_id != F.col("query_id")), 1, k)
    return (own.join(queries, "x").select("query_id", "query").join(best, "query")
            .select("query_id", F.posexplode(others).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score"))
