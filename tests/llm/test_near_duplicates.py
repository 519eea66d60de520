import random
import re

import numpy as np
import xxhash

from weblens.llm.near_duplicates import as_hex, connect, keep_one_per_group, near_duplicate_groups, near_pairs


def brute_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(d for (d, _), h in zip(rows, group) if h == g) for g in group}
    return {(d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, group)}


def test_groups_equal_brute_force(make_docs):
    draw = random.Random(7)
    rows = [(1000, None), (1001, ""), (1002, "one Two"), (1003, "ONE two"), (1004, "É é"), (1005, "a b c d")]
    for i in range(60):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(draw.randrange(5, 200))]
        for copy in range(draw.randrange(1, 6)):
            rows.append((len(rows), " ".join(words)))
            words = [w if draw.random() > 0.01 else "new" for w in words]
    got = near_duplicate_groups(make_docs(rows)).select("doc_id", as_hex("fingerprint"), "component_id").collect()
    assert {tuple(r) for r in got} == brute_groups(rows) and len(got) == len(rows)


def test_tree_finds_every_near_pair():
    draw = np.random.default_rng(1)
    points = draw.integers(0, 2 ** 64, 3000, "uint64")
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, n, False)) for n in draw.integers(0, 8, 3000)], "uint64")
    queries = points ^ flips
    found = {(int(a), int(b)) for q, p in near_pairs(points, queries, 4) for a, b in zip(q, p)}
    near = np.bitwise_count(queries[:, None] ^ points[None, :]) <= 4
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(near))}


def test_links_connect_whole_chains():
    labels = connect(np.arange(8), np.array([6, 5, 4, 1]), np.array([5, 4, 3, 7]))
    assert labels.tolist() == [0, 1, 2, 3, 3, 3, 3, 1]


def test_one_document_of_each_group_stays(make_docs, odd_docs):
    docs = make_docs([(5, "a b c"), (4, "a b c"), (4, "a b c"), (9, "something else"), (None, "a b c")])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c"), (4, "a b c"), (9, "something else")]
    assert keep_one_per_group(make_docs([])).count() == 0
    assert near_duplicate_groups(odd_docs).count() == odd_docs.count()
