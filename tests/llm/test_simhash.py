import random

import xxhash
from pyspark.sql import functions as F

from weblens.llm.simhash import likeness, near_fingerprints, simhash


def test_bits_are_weighted_majorities(make_docs):
    texts = ["one", "the long words win over a the a", "é ü\nß", "a " * 3000 + "end"]
    rows = make_docs(enumerate(texts)).select("text", simhash("text").alias("f")).collect()
    for text, found in rows:
        words = text.split()
        total, votes = 0, [0] * 64
        for i, word in enumerate(words):
            h = xxhash.xxh64_intdigest(word.encode(), 42)
            after = words[i + 1] if i + 1 < len(words) else None
            if after is not None:  # Spark chains the hashes of several columns
                h = xxhash.xxh64_intdigest(after.encode(), h)
            weight = len(word) + len(after or "")
            total += weight
            votes = [v + weight * (h >> b & 1) for b, v in enumerate(votes)]
        assert found % 2 ** 64 == sum(1 << b for b, v in enumerate(votes) if 2 * v > total)


def test_similar_texts_have_near_fingerprints(make_docs):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    other = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    docs = make_docs([(1, " ".join(words))]).select(
        simhash("text").alias("a"), F.lit(" ".join(words[:280] + other[:20])).alias("x"), F.lit(" ".join(other)).alias("y"))
    near, far = docs.select("a", simhash("x").alias("b"), simhash("y").alias("c")).select(
        likeness("a", "b"), likeness("a", "c")).first()
    assert near > 0.8 > 0.7 > far


def test_block_tables_find_every_near_pair(spark):
    draw = random.Random(9)
    prints = [draw.getrandbits(64) for _ in range(150)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) for p in prints for _ in range(3)]
    signed = [(p - 2 ** 64 if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed + signed[:5] + [(None,)], "fingerprint long")
    for radius in (0, 3):
        got = {tuple(r) for r in near_fingerprints(table.where("fingerprint % 3 = 0"), table, radius).collect()}
        assert got == {(a, b) for (a,) in signed for (b,) in signed
                       if abs(a) % 3 == 0 and ((a ^ b) % 2 ** 64).bit_count() <= radius}


def test_odd_rows(odd_docs, make_docs):
    rows = odd_docs.select("text", simhash("text").alias("f")).collect()
    assert all(r.f == 0 for r in rows if not r.text) and len({r.f for r in rows if r.text == "a"}) == 1
    assert make_docs([]).select(simhash("text")).count() == 0
