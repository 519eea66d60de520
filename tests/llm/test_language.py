import random

import numpy as np
from pyspark.sql import functions as F

from weblens.llm import sampling
from weblens.llm.language import identify_languages, learn_languages, separate

SYLLABLES = {  # invented languages, close within each family
    "de": "ein sch ung ich er en ver zu", "nl": "een sch ing ij er en ver te",
    "es": "que cion ar los el de ado ra", "it": "che zione are gli il di ato ra",
}


def sentence(draw, lang):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randrange(1, 4))) for _ in range(60))


def test_held_out_accuracy(make_docs):
    draw = random.Random(2)
    langs = list(SYLLABLES)
    docs = make_docs([(i, sentence(draw, langs[i % 4])) for i in range(600)]).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, langs)), (F.col("doc_id") % 4 + 1).cast("int")))
    model = learn_languages(docs.where("doc_id < 400"))
    rows = identify_languages(docs.where("doc_id >= 400").drop("lang"), model).collect()
    assert sum(r.lang_pred == langs[r.doc_id % 4] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(odd_docs, make_docs):
    model = learn_languages(odd_docs)
    rows = identify_languages(odd_docs.select("doc_id", "text"), model).collect()
    assert len(rows) == odd_docs.count() and {r.lang_pred for r in rows} == {"en", "und"}
    untaught = learn_languages(make_docs([]))
    assert {r.lang_pred for r in identify_languages(odd_docs, untaught).collect()} == {"und"}
    assert identify_languages(make_docs([]), model).count() == 0


def test_machine_separates_what_can_be_separated():
    x = np.random.default_rng(0).normal(size=(200, 5))
    y = np.where(x @ [1, -2, 0.5, 0, 1] > 0, 1.0, -1.0)
    w = separate(x / np.linalg.norm(x, axis=1, keepdims=True), y, shrink=1e-5)
    assert (np.sign(x / np.linalg.norm(x, axis=1, keepdims=True) @ w[:-1] + w[-1]) == y).mean() > 0.97


def test_a_language_of_any_size_is_learned():
    assert sampling.threshold(10 / 10 ** 12) > 0
