import random

import corpus_pipeline
from pyspark.sql import functions as F


VOCABULARY = ["".join(random.Random(i).choices("aeioulnrst", k=2 + i % 7)) for i in range(400)]


def prose(draw, n=160):
    words = draw.choices(VOCABULARY, k=n)
    return " ".join(w + "." if i % 11 == 10 else w for i, w in enumerate(words))


def test_each_stage_drops_what_it_is_for(spark, scratch, make_docs):
    """All texts are made up; invented insults stand in for real ones."""
    draw = random.Random(4)
    insults = lambda text: " ".join(w + " zorgface" * (i % 20 == 0) for i, w in enumerate(text.split()))
    texts = {i: prose(draw) for i in range(300)}
    toxic = set(range(0, 100, 4))
    texts |= {i: insults(texts[i]) for i in toxic}
    texts |= {400: None, 401: "", 402: "too short", 403: texts[1].upper().replace(" ", "!! ")}
    texts |= {410: texts[101], 411: texts[101], 412: texts[102] + " end"}  # copies, the last but one exact
    passage = prose(draw, 60)
    texts |= {i: f"{texts[i]} {passage} {prose(draw)}" for i in (201, 202)}
    docs = make_docs(texts.items()).withColumns({"source-url": F.lit("a"), "row": F.lit(1)})
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")

    kept, left = docs, [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch).checkpoint()
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert stage(spark, docs.limit(0), scratch).count() == 0
    gone = [before - after for before, after in zip(left, left[1:])]
    assert gone == [toxic, {400, 401, 402, 403}, {410, 411, 412}, set()]
    after = {r.doc_id: r.text for r in kept.collect()}
    assert passage[20:] not in after[201] and passage[20:] not in after[202]
    assert {i for i in after if after[i] != texts[i]} == {201, 202}

    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left[-1]
