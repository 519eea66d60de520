"""Fingerprint documents so that similar texts differ in few bits, and find near fingerprints.

Every pair of neighbouring words is hashed to 64 bits.  Each bit votes for or
against with the pair's length as its weight, since long words tell texts apart
better than short ones; the fingerprint holds the majorities.

Near fingerprints come from block tables: with the 64 bits cut into
``radius + 2`` blocks, two fingerprints within ``radius`` bits agree in at least
two whole blocks.  One table per choice of two blocks, keyed by their bits, thus
holds every near pair, and only fingerprints with equal keys are compared.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64

# Word pairs with their weights.  The array around them makes Spark evaluate them once.
TERMS = """
transform(array(split({text}, '[ \\\\n\\\\t\\\\r]+')), words ->
  transform(words, (word, i) -> struct(
    xxhash64(word, get(words, i + 1)) AS hash,
    CAST(length(word) + coalesce(length(get(words, i + 1)), 0) AS bigint) AS weight)))
"""
# For each k below 32, the weight of the terms with bit k set, and in the upper half that with bit k + 32 set.
VOTES = """
transform({terms}, terms -> struct(
  aggregate(terms, 0L, (sum, t) -> sum + t.weight) AS total,
  transform(sequence(0, 31), k ->
    aggregate(terms, 0L, (sum, t) -> sum + (shiftrightunsigned(t.hash, k) & 4294967297L) * t.weight)) AS votes))[0]
"""
MAJORITIES = """
transform(array({votes}), v -> aggregate(
  transform(v.votes, (sum, k) ->
    shiftleft(CAST(2 * (sum & 4294967295L) > v.total AS bigint), k)
    | shiftleft(CAST(2 * shiftrightunsigned(sum, 32) > v.total AS bigint), k + 32)),
  0L, (bits, bit) -> bits | bit))[0]
"""


def simhash(text: str) -> Column:
    """The fingerprint of the text in column ``text``, as a signed long; null and empty texts have no bit set."""
    terms = TERMS.format(text=f"coalesce({text}, '')")
    return F.expr(MAJORITIES.format(votes=VOTES.format(terms=terms)))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprint columns agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once per choice of two blocks: ``(table, key, fingerprint)``."""
    n = radius + 2
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [sum(1 << b for b in range(a, e)) for a, e in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    return prints.select("fingerprint", F.posexplode(keys).alias("table", "key"))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All ``(query, fingerprint)`` that differ in at most ``radius`` bits, equal ones included.

    Both inputs have a column ``fingerprint``; repeats and nulls in it don't matter.
    """
    wanted = block_tables(queries.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "query")
    known = block_tables(prints.select("fingerprint").distinct(), radius)
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    return wanted.join(known, ["table", "key"]).where(near).select("query", "fingerprint").distinct()
