"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint has a bit for each position that most of a text's word shingles
have set in their hash.  Distinct fingerprints are compared with the help of
Hamming distances to fixed vantage points: by the triangle inequality, two
fingerprints within ``radius`` bits lie within ``radius`` of each other in their
distance to any vantage point too.

* The distances over the two halves of the bits assign each fingerprint to one
  shard.  It is looked up in every shard that its distances may reach, so no pair
  across a boundary is lost.
* Inside a shard a tree splits the fingerprints further, one block of bits per
  level.  Blocks don't overlap, so what a branch already costs is taken off the
  distance that is left.

Equal texts share a fingerprint and count once.  Each task passes on links that
connect what it found, not all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.operators.mining import connected_components
from weblens.sources.workspace import checkpoint_dir

SEED = 42
# Pairs of fingerprints compared at a time.
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it set.

    Shingles are runs of ``shingle`` words in lower case (ASCII letters only),
    repeats included; a shorter text is one shingle, and one without words has
    no bit set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], ">u8")
    counts = np.zeros(64, int)
    for at in range(0, len(hashes), 50_000):
        counts += np.unpackbits(hashes[at:at + 50_000].view("uint8").reshape(-1, 8), axis=1).sum(0, dtype=int)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint as a signed long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], "uint64")
            yield pa.record_batch([batch.column(0), pa.array(found.view("int64"))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hash_texts, f"doc_id {kind}, fingerprint long")


def near_pairs(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(query, point)`` of all pairs within ``radius`` bits."""

    def compare(p: np.ndarray, q: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, PAIRS_AT_ONCE // len(p))
        for at in range(0, len(q), step):
            part = q[at:at + step]
            near = np.bitwise_count(queries[part][:, None] ^ points[p][None, :]) <= radius
            a, b = np.nonzero(near)
            if len(a):
                yield part[a], p[b]

    def descend(p: np.ndarray, q: np.ndarray, left: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``left``: by how many bits each query may still differ in the blocks below."""
        if not len(p) or not len(q):
            return
        if block == 8 or len(p) * len(q) <= PAIRS_AT_ONCE // 8:
            yield from compare(p, q)
            return
        shift = np.uint64(8 * block)
        ring = np.bitwise_count((points[p] >> shift) & np.uint64(255)).astype(int)
        reach = np.bitwise_count((queries[q] >> shift) & np.uint64(255)).astype(int)
        for distance in range(9):
            after = left - np.abs(reach - distance)
            yield from descend(p[ring == distance], q[after >= 0], after[after >= 0], block + 1)

    yield from descend(np.arange(len(points)), np.arange(len(queries)), np.full(len(queries), radius), 0)


def connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower ``labels`` until linked positions share one."""
    while (apart := labels[a] != labels[b]).any():
        a, b = a[apart], b[apart]
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def links_in_shard(shard: pa.Table, radius: int) -> pa.Table:
    """``(src, dst)``: each linked fingerprint of a shard with one that stands for its group there."""
    prints = shard.column("fingerprint").to_numpy().view("uint64")
    own = shard.column("own").to_numpy(zero_copy_only=False)
    known, where = np.unique(prints, return_inverse=True)
    points, labels = np.unique(where[own]), np.arange(len(known))
    for a, b in near_pairs(known[points], known, radius):
        labels = connect(labels, a, points[b])
    linked = np.flatnonzero(labels != np.arange(len(known)))
    return pa.table({"src": known[linked].view("int64"), "dst": known[labels[linked]].view("int64")})


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints within ``radius`` bits, directly or by others."""
    high = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    low = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))
    steps = range(-radius, radius + 1)
    # Of two shards, the later one is searched by the fingerprints of the earlier one.
    offsets = [(a, b) for a in steps for b in steps if abs(a) + abs(b) <= radius and (a, b) >= (0, 0)]
    reached = prints.select("fingerprint", high.alias("high"), low.alias("low"), F.explode(F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in offsets])).alias("offset"))
    shards = reached.select("fingerprint", (F.col("high") + F.col("offset.a")).alias("ring"),
                            (F.col("low") + F.col("offset.b")).alias("low_ring"),
                            ((F.col("offset.a") == 0) & (F.col("offset.b") == 0)).alias("own"))
    return shards.groupBy("ring", "low_ring").applyInArrow(
        lambda shard: links_in_shard(shard, radius), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the least ``doc_id`` that links of ``radius`` bits lead to.

    Texts without words have fingerprint zero, which links like any other.
    Repeated rows get a row each.  A row without an id joins a group but does not
    name it; a group of such rows alone has no ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle).checkpoint()
    groups = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = near_links(groups.select("fingerprint"), radius).distinct().checkpoint()
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = connected_components(both.select(F.col("src").alias("node")).distinct(), both)
    grouped = groups.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return hashed.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The document with the least id of each group, all columns.

    Of repeated rows one stays.  Rows without an id all stay, as nothing tells
    them apart.
    """
    chosen = near_duplicate_groups(docs.where("doc_id is not null"), shingle, radius).where(
        "doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
