"""The corpus operations over a folder of Parquet tables, one function per query.

Each takes ``(spark, tables_dir)`` and reads the whole ``documents`` table.
Vocabularies come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import (byte_bpe, language, near_duplicates, ngram_lm, packing, quality, repeats, token_counts,
                         toxicity, whitening)
from weblens.llm.nearest import greatest_products
from weblens.llm.vectors import whole_vectors
from weblens.sources.tables import table_path

# The end-of-document token of the packed sequences.
END_ID = 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_totals_by_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps and cuts, over every document."""
    return token_counts.context_limits(
        token_counts.length_histogram(documents(spark, tables_dir), vocabulary("word_bpe_49k.json")))


def in_part(part: int, parts: int) -> Column:
    """Whether a document falls in one of ``parts`` fixed, even parts, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out from learning."""
    docs, labels, held_out = documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")), in_part(0, 5)
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept."""
    return quality.judge_documents(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once each repeated passage of 400 bytes or more is cut."""
    return repeats.cut_repeats(documents(spark, tables_dir).select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its fingerprint."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir)).select(
        "doc_id", near_duplicates.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs, held_out = documents(spark, tables_dir), in_part(1, 3)
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    coded = byte_bpe.encode_documents(documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth of them is held out from learning."""
    docs, held_out = documents(spark, tables_dir), in_part(1, 5)
    return ngram_lm.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vec_id, x)`` of the usable embeddings, in 256ths."""
    return whole_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner products, for every fiftieth id against all others."""
    return greatest_products(embeddings(spark, tables_dir), F.col("vec_id") % 50 == 0, k=5)


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, each scaled to variance one; a row per component."""
    vectors = embeddings(spark, tables_dir)
    model = whitening.learn_whitening(vectors, wanted=4)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
