"""Identify a text's language: first its family, then the language within it.

Texts are described by hashed byte trigrams of their letters.  Languages of
different families differ in many trigrams, those of one family in few, so each
step has its own linear support vector machines, one for every two classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.sampling import drawn, threshold

# Families of common languages, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl no nb nn sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Indic": "as bn gu hi mr ne or pa sa si ur",
    "Turkic": "az ba kk ky tr tt ug uz",
    "Uralic": "et fi hu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
# About this many labelled documents at most are learned from, evenly over the languages.
LABELLED_SAMPLE = 4_000
FEATURES = 4096
UNKNOWN = "und"

# Bytes of ASCII letters and of other characters stay, all else separates words.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def describe(text: str | None) -> np.ndarray | None:
    """Square roots of the trigram counts, scaled to length one; None for a text without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    words = b" ".join(text.lower().encode().translate(LETTERS).split())
    codes = np.frombuffer(b"  " + words + b" ", "uint8").astype("uint32")
    grams = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    found = np.sqrt(np.bincount(grams, minlength=FEATURES)).astype("float32")
    return found / np.linalg.norm(found)


def separate(x: np.ndarray, y: np.ndarray, rounds: int = 300, shrink: float = 1e-3) -> np.ndarray:
    """A linear support vector machine for ``y`` of 1 and -1: squared hinge loss, by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x))]).astype("float32")
    y = y.astype("float32")
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype("float32")  # both sides count alike
    w = before = np.zeros(x.shape[1], "float32")
    for step in range(rounds):
        ahead = w + np.float32(step / (step + 3)) * (w - before)
        short = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - np.float32(0.2) * (np.float32(shrink) * ahead - 2 * (weight * y * short) @ x)
    return w


@dataclass
class PairwiseSvm:
    """One machine for every two classes; each class's share is its mean confidence over its pairs."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseSvm:
        classes = sorted(set(labels.tolist()))
        weights = [separate(x[(labels == a) | (labels == b)],
                            np.where(labels[(labels == a) | (labels == b)] == a, 1.0, -1.0))
                   for a, b in combinations(classes, 2)]
        return cls(classes, np.array(weights, "float32").reshape(len(weights), x.shape[1] + 1))

    def best(self, x: np.ndarray) -> tuple[str, float]:
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-4 * (self.weights[:, :-1] @ x + self.weights[:, -1])))
        share = dict.fromkeys(self.classes, 0.0)
        for (a, b), p in zip(combinations(self.classes, 2), sure):
            share[a] += p
            share[b] += 1 - p
        found = max(self.classes, key=share.get)
        return found, float(share[found] / (len(self.classes) - 1))


@dataclass
class LanguageModel:
    families: PairwiseSvm | None
    within: dict[str, PairwiseSvm]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1; ``und`` and 0 for a text without a letter."""
        x = describe(text)
        if x is None or self.families is None:
            return UNKNOWN, 0.0
        family, sure = self.families.best(x)
        language, surer = self.within[family].best(x)
        return language, sure * surer


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``); rows without language or letters are left out.

    About ``LABELLED_SAMPLE`` documents at most are used, chosen by a hash of their id.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel(None, {})
    each = max(1, LABELLED_SAMPLE // len(counts))
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & drawn("doc_id", F.lit(threshold(each / n))))

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang.as_py(), x.tobytes()) for text, lang in zip(*batch.columns) if (x := describe(text.as_py())) is not None]
            yield pa.record_batch([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.binary())], ["lang", "x"])

    rows = labelled.where(wanted).select("text", "lang").mapInArrow(describe_all, "lang string, x binary").collect()
    if not rows:
        return LanguageModel(None, {})
    x = np.stack([np.frombuffer(r.x, "float32") for r in rows])
    languages = np.array([r.lang for r in rows], object)
    families = np.array([FAMILY_OF.get(r.lang, r.lang) for r in rows], object)
    return LanguageModel(PairwiseSvm.fit(x, families),
                         {f: PairwiseSvm.fit(x[families == f], languages[families == f]) for f in set(families)})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, repeated ones too; only the text is looked at.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
