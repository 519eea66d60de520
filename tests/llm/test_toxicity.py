import random

import pytest
from pyspark.sql import functions as F

from weblens.llm import sampling, toxicity
from weblens.llm.toxicity import (ToxicityModel, drop_toxic_documents, fold, learn_toxicity, score_toxicity,
                                  shares_to_learn_from)


def invented(draw, toxic):
    words = ["".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(draw.randrange(40, 200))]
    if toxic:  # made-up insults stand in for real ones
        for _ in range(3 + len(words) // 40):
            words.insert(draw.randrange(len(words)), draw.choice(["zorgface", "blimp0", "grubling"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(make_docs):
    draw = random.Random(1)
    docs = make_docs([(i, invented(draw, i % 5 == 0)) for i in range(1000)])
    return docs.withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))


def test_held_out_accuracy(labelled):
    model = learn_toxicity(labelled, labelled.where("doc_id < 700"))
    scored = score_toxicity(labelled.where("doc_id >= 700"), model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored) >= 0.97 * len(scored)
    clean = drop_toxic_documents(labelled.drop("toxic"), model)
    assert clean.columns == labelled.columns[:-1] and 780 <= clean.count() <= 820


def test_disguised_spellings_fold_alike():
    assert fold("ZоrgFace, ｚorg​fàce zorgf4ce") == " zorgface zorgface zorgface "  # Cyrillic o first


def test_exceptions_cancel_the_entry_inside_them():
    model = ToxicityModel({" trash": 5.0}, [" trash can "], (-3.0, 1.0, 1.0))
    assert model.score("the trash can is full") == model.score("the bin is full") < model.score("you trash")


def test_odd_rows(odd_docs, make_docs, labelled):
    untaught = learn_toxicity(labelled, labelled.where("toxic = 0"))
    assert score_toxicity(odd_docs, untaught).where("score < 0.5").count() == odd_docs.count()
    model = ToxicityModel({" trash": 5.0}, [], (-3.0, 1.0, 1.0))
    assert score_toxicity(odd_docs, model).where("score is not null").count() == odd_docs.count()
    assert score_toxicity(make_docs([]), model).count() == 0


def test_rare_toxic_documents_are_learned_from(make_docs, monkeypatch):
    monkeypatch.setattr(toxicity, "LABELLED_SAMPLE", 200)
    draw = random.Random(2)
    docs = make_docs([(i, invented(draw, i % 100 == 0)) for i in range(3000)])
    model = learn_toxicity(docs, docs.withColumn("toxic", (F.col("doc_id") % 100 == 0).cast("int")))
    found = {r.doc_id for r in score_toxicity(docs, model).where("score >= 0.5").collect()}
    assert len(found & set(range(0, 3000, 100))) >= 27 and len(found) <= 40


def test_a_sample_of_any_table_has_both_kinds():
    clean, toxic = shares_to_learn_from(10 ** 12, 50)
    assert toxic == 1 and 0 < int(sampling.HASH_RANGE * clean)
    assert shares_to_learn_from(5_000, 1_000) == (1, 1)


def test_only_labels_are_shuffled(labelled):
    docs = labelled.select("doc_id", "text")
    sample, _ = toxicity.labelled_sample(docs, labelled.where("doc_id < 10"))
    assert sample.count() == 10
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
