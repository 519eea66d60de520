"""Turn a table of raw documents into packed training sequences.

Toxic documents and documents of poor quality go, one document of each group of
near copies stays, passages that repeat across documents are cut, and the rest is
packed.  Each stage reads the whole result of the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.llm import near_duplicates, packing, quality, repeats, toxicity
from weblens.llm.queries import END_ID, documents, vocabulary
from weblens.sources.tables import table_path
from weblens.sources.workspace import scratch_path

# Fifty short words; longer ones make a shorter passage enough.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the table ``labels`` does not find toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic_documents(docs, toxicity.learn_toxicity(docs, labels))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link within 4 bits."""
    return near_duplicates.keep_one_per_group(docs, shingle=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of about 50 words or more that occur elsewhere too."""
    return repeats.drop_repeats(docs, length=PASSAGE_BYTES)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), END_ID, window=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
