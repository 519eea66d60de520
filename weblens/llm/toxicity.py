"""Score documents for toxicity with a weighted lexicon.

Texts are folded first: look-alike letters, digits and signs that stand in for
letters, accents and case all become plain letters, so that disguised spellings
match.  An Aho-Corasick automaton then finds every lexicon entry in one pass.
Entries match at the start of a word, which also catches inflected and compound
forms.  Exception phrases cancel an entry inside them.  The weights that match,
relative to the text's length, give the score.

The lexicon, the exceptions and the score's curve are learned from labelled
documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.sampling import drawn, threshold
from weblens.sources.workspace import checkpoint_dir

# At most this many labelled documents are learned from.
LABELLED_SAMPLE = 20_000
# The lexicon has at most this many entries and as many exceptions, those that tell most about most documents.
LEXICON_SIZE = 5_000
# Word beginnings of these lengths are tried as entries, beside whole words.
STEM_LENGTHS = range(4, 8)
# An entry is in at least this share of the toxic documents,
LEAST_SUPPORT = 0.01
# and its share of their words is this many times that elsewhere, as a natural logarithm.
LEAST_WEIGHT = 2.0

# Cyrillic and Greek letters, signs and digits, each above the Latin letter it stands in for.
LOOKALIKES = dict(zip("асԁеԍһіјкмноорԛѕтυѵԝхуαβεηικνορτχ" "013457@$!",
                      "acdeghijkmhoopqstuvwxyabenikvoptx" "oieastasi"))


def fold_table() -> dict[int, str | None]:
    """What ``str.translate`` does to each character of a lower-case text."""
    table: dict[int, str | None] = {ord(a): b for a, b in LOOKALIKES.items()}
    for code in range(0xC0, 0x250):  # accented Latin letters
        table[code] = unicodedata.normalize("NFD", chr(code))[0]
    for code in range(0xFF01, 0xFF5F):  # full-width forms of ASCII
        table[code] = chr(code - 0xFEE0).lower()
    table |= dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])  # invisible
    table[ord("l")] = "i"  # as 1 stands for either
    return table


FOLDS = fold_table()


def fold(text: str | None) -> str:
    """A text's words in plain letters, with a space before each word and after the last."""
    words = (text or "").lower().translate(FOLDS).split()
    return f" {' '.join(w.strip('.,;:?()[]\"') for w in words)} "


@dataclass
class ToxicityModel:
    """Entries with their weights, exception phrases, and the curve from weight to score."""

    entries: dict[str, float]
    exceptions: list[str]
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __post_init__(self):
        self.automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}  # each worker builds its own

    def matches(self, folded: str) -> Iterator[tuple[int, int, float]]:
        """``(start, end, weight)`` of every match; exceptions have weight 0."""
        if self.automaton is None:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for entry, weight in (self.entries | dict.fromkeys(self.exceptions, 0.0)).items():
                self.automaton.add_word(entry, (len(entry), weight))
            self.automaton.make_automaton()
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(folded):
                yield end + 1 - length, end + 1, weight

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight of all matches, and that weight per word, both on a log scale."""
        folded = fold(text)
        found = list(self.matches(folded))
        excused = [(start, end) for start, end, weight in found if not weight]
        best: dict[int, float] = {}  # a word counts with its heaviest entry only
        for start, end, weight in found:
            if not any(a <= start and end <= b for a, b in excused):
                best[start] = max(weight, best.get(start, 0.0))
        total = sum(best.values())
        return math.log1p(total), math.log1p(1000 * total / folded.count(" "))

    def score(self, text: str | None) -> float:
        bias, by_total, by_length = self.curve
        total, relative = self.features(text)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, bias + by_total * total + by_length * relative))))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on two features, by Newton's method with a little shrinkage."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 1e-2 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def terms(folded: str) -> Counter:
    """How often a document has each candidate entry: its words, and the beginnings of longer words."""
    found = Counter()
    for word, n in Counter(folded.split()).items():
        found[f" {word} "] += n
        for length in STEM_LENGTHS:
            if len(word) >= length:
                found[f" {word[:length]}"] += n
    return found


def count_terms(sample: DataFrame, find) -> DataFrame:
    """Documents and occurrences of every term, among toxic and among clean documents.

    ``find`` gives the counts of a folded text's terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, uses = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*batch.columns):
                found = find(fold(text.as_py()))
                docs[toxic.as_py()].update(found.keys())
                uses[toxic.as_py()].update(found)
        keys = list(docs[0].keys() | docs[1].keys())
        for at in range(0, len(keys), 50_000):
            part = keys[at:at + 50_000]
            yield pa.record_batch(
                [pa.array(part), *[pa.array([c[k] for k in part], pa.int64()) for c in (*docs, *uses)]],
                ["term", "clean_docs", "toxic_docs", "clean_uses", "toxic_uses"])

    counted = sample.select("text", "toxic").mapInArrow(
        count, "term string, clean_docs long, toxic_docs long, clean_uses long, toxic_uses long")
    return counted.groupBy("term").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])


def shares_to_learn_from(clean: int, toxic: int) -> tuple[float, float]:
    """The share of the clean and of the toxic documents to use: half the sample each, or what the other kind leaves."""
    half = LABELLED_SAMPLE / 2
    return (min(1.0, max(half, LABELLED_SAMPLE - toxic) / max(1, clean)),
            min(1.0, max(half, LABELLED_SAMPLE - clean) / max(1, toxic)))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """``(text, toxic)`` of a bounded sample, and the shares of clean and toxic documents in it.

    The sample is drawn from the labels alone.  It has ``LABELLED_SAMPLE`` ids or few
    more, so every task can hold them, and no text of another document is moved.
    """
    labels = (labels.where("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    there = {r.toxic: r.docs for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("docs")).collect()}
    shares = shares_to_learn_from(there.get(0, 0), there.get(1, 0))
    clean_below, toxic_below = (F.lit(threshold(share)) for share in shares)
    ids = labels.where(drawn("doc_id", F.when(F.col("toxic") == 1, toxic_below).otherwise(clean_below)))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic"), shares


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    About ``LABELLED_SAMPLE`` documents at most are used, chosen by a hash of their
    id.  Rare toxic documents are all used, and the curve allows for their larger
    share.  A document that was labelled both ways is toxic.  Null and empty texts
    count as texts without words.  Without documents of both kinds nothing scores
    above one half.
    """
    checkpoint_dir(docs.sparkSession)
    sample, shares = labelled_sample(docs, labels)
    sample = sample.checkpoint()  # read several times below
    words = F.size(F.split("text", " ")).cast("long")
    size = {r.toxic: r for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("docs"), F.sum(words).alias("words")).collect()}
    if len(size) < 2:
        return ToxicityModel({}, [], (-1.0, 0.0, 0.0))
    clean, toxic = size[0], size[1]

    weight = F.log((F.col("toxic_uses") + 0.5) / toxic.words) - F.log((F.col("clean_uses") + 0.5) / clean.words)
    found = (count_terms(sample, terms).withColumn("weight", weight)
             .where((F.col("toxic_docs") >= max(2, LEAST_SUPPORT * toxic.docs)) & (F.col("weight") >= LEAST_WEIGHT))
             .orderBy(F.desc(F.col("weight") * F.col("toxic_docs")), "term").limit(LEXICON_SIZE).collect())
    entries = {r.term: r.weight for r in found}
    matcher = ToxicityModel(entries, [])

    def phrases(folded: str) -> Counter:
        """Each matched word with the word before it, and with the word after it."""
        found = Counter()
        for start in {start for start, _, _ in matcher.matches(folded)}:
            end = folded.index(" ", start + 1)
            if start:
                found[folded[folded.rindex(" ", 0, start):end + 1]] += 1
            if end + 1 < len(folded):
                found[folded[start:folded.index(" ", end + 1) + 1]] += 1
        return found

    # Phrases that clean documents use, and at least as often as toxic ones do.
    excused = (count_terms(sample, phrases)
               .where((F.col("clean_docs") >= max(3, clean.docs / 1000)) & (weight <= 0))
               .orderBy(F.desc("clean_docs"), "term").limit(LEXICON_SIZE).collect())
    model = ToxicityModel(entries, [r.term for r in excused])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([model.features(t.as_py()) for t in batch.column(0)], float).reshape(-1, 2)
            yield pa.record_batch([*map(pa.array, features.T), batch.column(1)], ["total", "relative", "toxic"])

    measured = np.array(sample.select("text", "toxic").mapInArrow(
        measure, "total double, relative double, toxic int").collect(), float)
    bias, *slopes = fit_curve(measured[:, :2], measured[:, 2])
    model.curve = (bias - math.log(shares[1] / shares[0]), *slopes)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts get the score of a text without a match."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that score below one half.

    Null and empty texts stay unless the model finds even those toxic; repeated
    rows are treated alike.
    """
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py()) < 0.5 for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
