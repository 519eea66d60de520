import random
from collections import Counter

from weblens.llm.repeats import cut_repeats, drop_repeats, joined_spans


def brute_cut(texts, length):
    """Kept bytes and removed spans by looking at every string of every text."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(r, gone) if not g), len(r), sum(gone), spans))
    return out


def words(draw, n):
    return "".join(draw.choice("abcdefgh éß") for _ in range(n))


def corpus(draw, length):
    passages = [words(draw, n) for n in (length - 20, length, length + 1, 2 * length, 3 * length)]
    texts = [None, "", "x" * (length - 1), "xy" * length, words(draw, length)]
    for _ in range(60):
        text = words(draw, draw.randrange(200))
        for _ in range(draw.randrange(4)):
            p = draw.choice(passages)
            a = draw.choice([0, 0, draw.randrange(len(p) // 2)])
            text += p[a:len(p) - draw.choice([0, 0, 1, a])] + words(draw, draw.randrange(150))
        texts.append(text)
    return texts + texts[-3:] + ["same text " * 40] * 5 + ["ab" * 300 + words(draw, 50) + "ab" * 90]


def test_equals_brute_force(make_docs):
    for length in (40, 129, 400):
        texts = corpus(random.Random(length), length)
        got = {r.row.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
               for r in cut_repeats(make_docs(enumerate(texts)).repartition(5), length).collect()}
        expected = brute_cut(texts, length)
        assert len(got) == len(texts)
        assert all(got[i] == e for i, e in enumerate(expected))


def test_documents_keep_their_columns(make_docs):
    passage = words(random.Random(2), 500)
    docs = make_docs([(1, "one é" + passage), (2, passage + "é two"), (3, "alone"), (3, "alone"), (None, None)])
    left = drop_repeats(docs)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.n_chars) for r in left.collect()) == Counter(
        [(1, "one é", 5), (2, "é two", 5), (3, "alone", 5), (3, "alone", 5), (None, None, None)])
    assert drop_repeats(make_docs([])).count() == 0


def test_odd_rows(odd_docs):
    got = cut_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in got)


def test_spans_that_touch_are_one():
    import numpy as np

    first, last = joined_spans(np.array([9, 1, 4, 20]), np.array([12, 3, 6, 21]))
    assert (first.tolist(), last.tolist()) == ([1, 9, 20], [6, 12, 21])
