"""Mining sessions and hosts: frequent page sets, rules, similar hosts, communities, clusters.

* Frequent page sets and association rules use Spark MLlib's parallel
  FP-growth, which partitions the conditional pattern bases across tasks.
* Similar host pairs use prefix filtering for exact all-pairs Jaccard
  similarity (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
  Search", WWW 2007): with paths ordered rarest first, two sets with
  Jaccard >= t must share a path among the first ``n - ceil(t n) + 1`` of
  each, so only hosts of like size sharing such a *prefix* path early enough
  become candidates.  Most of those fall by a bitmap of each host's paths, which bounds what two hosts
  share from above (Sandes, Teodoro and Melo, "Bitmap Filter", 2020), before a row is shuffled; the
  others are verified exactly.  Nothing is sampled, so every qualifying pair is found.
* Host communities are connected components found by iterated minimum-label
  propagation with path shortcutting; each round is a join and an aggregate,
  and the labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.sources.workspace import checkpoint_dir

# -- frequent page sets -----------------------------------------------------------


@contextmanager
def _kept_pages(sessions: DataFrame) -> Iterator[DataFrame]:
    """The ``pages`` of all sessions, computed once for everything inside the block.

    FP-growth goes over them several times, the last time only when its results
    are read, so these must be checkpointed before the block ends.
    """
    checkpoint_dir(sessions.sparkSession)
    pages = sessions.select("pages").persist()
    try:
        yield pages
    finally:
        pages.unpersist()


def _fp_growth(pages: DataFrame, min_support: float, min_confidence: float):
    model = FPGrowth(itemsCol="pages", minSupport=min_support,
                     minConfidence=min_confidence).fit(pages)
    return model


def frequent_page_sets(sessions: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of paths contained in at least ``min_support`` of all sessions.

    ``n_sessions`` counts the sessions whose pages contain every item;
    ``support`` is that count over all sessions.
    """
    with _kept_pages(sessions) as pages:
        n = pages.count()
        found = _fp_growth(pages, min_support, 0.5).freqItemsets.checkpoint()
    return found.select(
        F.array_sort("items").alias("items"),
        F.col("freq").alias("n_sessions"),
        (F.col("freq") / F.lit(n)).alias("support"))


def page_association_rules(sessions: DataFrame, min_support: float = 0.01,
                           min_confidence: float = 0.5) -> DataFrame:
    """Rules "sessions with these paths also contain that path" over frequent page sets."""
    with _kept_pages(sessions) as pages:
        rules = _fp_growth(pages, min_support, min_confidence).associationRules.checkpoint()
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence", "lift", "support")


# -- similar hosts -----------------------------------------------------------------


# Columns ``bits0``, ``bits1``, ... of 64 bits each that make up a host's bitmap of paths.
BITMAP_WORDS = 4


def host_path_sets(hits: DataFrame, min_paths: int = 10) -> DataFrame:
    """``(host, path)`` for hosts with at least ``min_paths`` distinct paths.

    ``n`` is that count; each of the host's paths flips one bit of its bitmap
    ``bits0``, ``bits1``, ...
    """
    pairs = hits.select("host", "path").distinct()
    bit = f"pmod(xxhash64(path), {64 * BITMAP_WORDS})"
    words = [F.expr(f"bit_xor(if({bit} div 64 = {w}, shiftleft(1L, cast({bit} % 64 as int)), 0L))").alias(f"bits{w}")
             for w in range(BITMAP_WORDS)]
    sizes = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *words).where(F.col("n") >= min_paths)
    return pairs.join(sizes, "host")


def similar_host_pairs(hits: DataFrame, threshold: float = 0.6, min_paths: int = 10) -> DataFrame:
    """Pairs of hosts whose distinct path sets have Jaccard similarity >= ``threshold``.

    Returns ``(host_a, host_b, jaccard)`` with ``host_a < host_b`` and the
    exact similarity.
    """
    members = host_path_sets(hits, min_paths)
    rarity = members.groupBy("path").agg(F.count(F.lit(1)).alias("df"))
    ranked = members.join(rarity, "path").withColumn(
        "pos", F.row_number().over(Window.partitionBy("host").orderBy("df", "path")))
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + F.lit(1)
    # Similar sets differ in size by at most 1 / threshold, so their size bands are equal or neighbours.
    band = F.floor(F.log("n") / F.lit(max(1.0001 * math.log(1 / threshold), 1e-9)))
    bits = [f"bits{w}" for w in range(BITMAP_WORDS)]
    prefix = ranked.where(F.col("pos") <= prefix_len).select("host", "path", "n", "pos", *bits, band.alias("band"))
    a = prefix.alias("a")
    b = prefix.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))).alias("b")
    # At the first path two sets share, what they can have in common is what is left of the shorter rest.
    reachable = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos")) + 1
    needed = (F.col("a.n") + F.col("b.n")) * F.lit(threshold / (1 + threshold)) - F.lit(1e-6)
    # Bits that differ come from paths that only one of the two has.
    differing = sum(F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in bits)
    at_most = (F.col("a.n") + F.col("b.n") - differing) / F.lit(2)
    candidates = (a.join(b, (F.col("a.path") == F.col("b.path")) & (F.col("a.band") == F.col("b.band"))
                         & (F.col("a.host") < F.col("b.host")) & (reachable >= needed) & (at_most >= needed))
                  .select(F.col("a.host").alias("host_a"), F.col("b.host").alias("host_b"))
                  .distinct())
    # Verify row by row: count the paths each candidate pair shares, no path arrays.
    sizes = members.select("host", "n").distinct()
    paths_a = members.select(F.col("host").alias("host_a"), "path")
    paths_b = members.select(F.col("host").alias("host_b"), "path")
    shared = (candidates.join(paths_a, "host_a").join(paths_b, ["host_b", "path"])
              .groupBy("host_a", "host_b").agg(F.count(F.lit(1)).alias("common")))
    scored = (shared
              .join(sizes.select(F.col("host").alias("host_a"), F.col("n").alias("na")), "host_a")
              .join(sizes.select(F.col("host").alias("host_b"), F.col("n").alias("nb")), "host_b")
              .select("host_a", "host_b",
                      (F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).alias("jaccard")))
    return scored.where(F.col("jaccard") >= F.lit(threshold))


# -- communities ---------------------------------------------------------------------


def shared_behaviour_edges(sessions: DataFrame, min_pages: int = 2) -> DataFrame:
    """Edges ``(src, dst)`` linking hosts that share an identical page set of ``min_pages``+ paths.

    Each host of a page set is linked to the set's smallest host (a star), so
    the edge count stays linear in the number of (page set, host) pairs.
    """
    members = sessions.where(F.size("pages") >= min_pages).select("pages", "host").distinct()
    hub = members.groupBy("pages").agg(F.min("host").alias("hub"))
    star = members.join(hub, "pages").where(F.col("host") != F.col("hub")).select(
        F.col("host").alias("src"), F.col("hub").alias("dst"))
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node.

    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours, then jumps to its label's label.  The
    loop ends when a round changes nothing, which always happens because
    labels only decrease.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels, edges.src == labels.node).select(
            F.col("dst").alias("node"), F.col("label"))
        best = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = best.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "before"), "node").where(
            F.col("label") != F.col("before")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def behaviour_host_components(sessions: DataFrame, min_pages: int = 2) -> DataFrame:
    """Communities of hosts linked by sharing an identical multi-page session.

    Every host with a session gets a row; ``component`` is the smallest host
    of its connected component (itself when it has no link).
    """
    checkpoint_dir(sessions.sparkSession)
    nodes = sessions.select(F.col("host").alias("node")).distinct()
    # Every round reads the edges, so the sessions behind them are built only once.
    edges = shared_behaviour_edges(sessions, min_pages).checkpoint()
    return connected_components(nodes, edges).select(
        F.col("node").alias("host"), "component")


# -- clusters ------------------------------------------------------------------------


def host_behaviour_clusters(sessions: DataFrame, k: int = 8, seed: int = 7,
                            num_features: int = 1 << 16) -> DataFrame:
    """Cluster hosts by what their sessions contain.

    A host is described by the paths of its sessions, each weighted by the
    number of its sessions containing it, plus one token per page set it
    shows.  Tokens are hashed into ``num_features`` slots and counted before a
    host's slots are gathered into a sparse vector.  Weighted by inverse document
    frequency and normalised, the vectors are grouped by k-means.  Returns
    ``(host, cluster, n_sessions)``.
    """
    tokens = sessions.select(
        "host",
        F.explode(F.concat(F.col("pages"),
                           F.array(F.concat(F.lit("set:"), F.array_join("pages", " "))))).alias("token"))
    slot = F.pmod(F.xxhash64("token"), F.lit(num_features)).cast("int")
    counted = tokens.groupBy("host", slot.alias("slot")).agg(F.count(F.lit(1)).cast("double").alias("tf"))

    @F.udf(VectorUDT())
    def sparse(slots):
        return Vectors.sparse(num_features, [(s["slot"], s["tf"]) for s in slots])

    checkpoint_dir(sessions.sparkSession)
    vectors = counted.groupBy("host").agg(F.collect_list(F.struct("slot", "tf")).alias("slots")).select(
        "host", sparse("slots").alias("tf")).checkpoint()
    counts = sessions.groupBy("host").agg(F.count(F.lit(1)).alias("n_sessions"))
    model = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(vectors)
    clusters = model.transform(vectors).select("host", F.col("cluster").cast("int"))
    return clusters.join(counts, "host")
