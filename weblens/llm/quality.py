"""Judge document quality by weak supervision instead of requiring every rule to pass.

Each rule votes good, bad or abstains.  Rules differ in how often they are
right, which expectation-maximisation estimates from how they agree, without any
labelled document.  A document's quality is its posterior probability of being
good given its votes.  Every kind of fault is looked for by two or three rules,
so a rule that the others do not bear out counts for little and rejects nothing.

The estimate needs only how many documents show each combination of votes.
That table covers every document and has at most 3 ** (number of rules) rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
# Words per window when looking for repeated passages.
WINDOW = 5
GOOD, BAD, ABSTAIN = "g", "b", "-"


class TextCounts(NamedTuple):
    """What the rules look at, counted over a whole text."""

    n_words: int  # runs of characters other than ASCII white space
    word_chars: int  # code points in words
    n_symbols: int  # characters of SYMBOLS
    n_dup_lines: int  # lines with a word that equal an earlier line
    n_repeat_words: int  # words in windows of five that the text holds twice or more
    n_capitals: int  # of the ASCII letters
    n_letters: int  # ASCII letters
    n_exclamations: int
    n_full_stops: int
    n_lines: int  # lines with a word
    n_stutters: int  # words equal to the one before


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), "int64", len(words)).view("uint64")
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, "uint64")
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    # Each window adds the words that the one before it does not cover.
    return int(np.minimum(np.diff(starts, prepend=-WINDOW), WINDOW).sum())


def count_text(text: str | None) -> TextCounts:
    """A null text counts as an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    in_words = b"".join(words)
    codes = np.frombuffer(in_words, "uint8")
    capitals = int(((codes >= ord("A")) & (codes <= ord("Z"))).sum())
    small = int(((codes >= ord("a")) & (codes <= ord("z"))).sum())
    return TextCounts(
        n_words=len(words), word_chars=int(((codes & 0xC0) != 0x80).sum()),  # bytes that begin a character
        n_symbols=sum(raw.count(s) for s in SYMBOLS), n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(words), n_capitals=capitals, n_letters=capitals + small,
        n_exclamations=raw.count(b"!"), n_full_stops=raw.count(b"."), n_lines=len(lines),
        n_stutters=sum(map(eq, words, words[1:])))


def fails_base(c: TextCounts) -> bool:
    """Too short to judge, or more than a fifth of it repeats itself."""
    return c.n_words < 10 or 100 * c.n_repeat_words > 20 * c.n_words


# The kind of fault that each rule looks for: symbols, repeats, capitals, shouting, or no prose.
KINDS = np.array([0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4])


def votes(c: TextCounts) -> str:
    """One letter per rule, in the order of ``KINDS``."""
    words, sentences = max(c.n_words, 1), c.n_full_stops + 1
    # What is counted, against what; good up to the first share, bad above the second.
    faults = [
        (c.n_symbols, words, 0.02, 0.1),
        (c.n_symbols, c.word_chars, 0.004, 0.03),
        (c.n_symbols, sentences, 0.2, 1),
        (c.n_repeat_words, words, 0.05, 0.2),
        (c.n_stutters, words, 0.05, 0.2),
        (c.n_dup_lines, c.n_lines, 0.1, 0.4),
        (c.n_capitals, c.n_letters, 0.15, 0.3),
        (c.n_capitals, words, 1, 3),
        (c.n_exclamations, words, 0.02, 0.1),
        (c.n_exclamations, sentences, 0.5, 2),
    ]
    prose = [
        (3 * words <= c.word_chars <= 12 * words, not 2 * words <= c.word_chars <= 20 * words),
        (words <= 60 * c.n_full_stops <= 20 * words, words > 200 * sentences),
    ]
    return "".join([GOOD if n <= fine * of else BAD if n > fault * of else ABSTAIN for n, of, fine, fault in faults]
                   + [GOOD if good else BAD if bad else ABSTAIN for good, bad in prose])


def estimate_quality(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The posterior probability of being good for each combination of votes.

    ``patterns`` has the number of documents by combination.  Documents are good or
    have one of the faults in ``KINDS``, as junk mostly shows one only.  These classes
    are fitted by expectation-maximisation, where the chance of each rule's vote depends
    on the class alone and abstaining says nothing.

    What a rule's votes are worth is estimated from the classes that the *other* rules
    give its documents.  If its own vote took part, a rule would bear out itself, and
    any group that it alone faults could become a class of bad documents.
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    n = np.array([patterns[k] for k in keys], float)[:, None, None]
    says_bad, says_good = (np.array([[x == v for x in k] for k in keys], float)[:, :, None] for v in (BAD, GOOD))
    # Likelihoods by combination, rule left out, and class; good is the last class.
    of_kind = np.append(KINDS[:, None] == np.arange(KINDS.max() + 1), np.zeros((len(KINDS), 1)), 1)
    found = (says_bad * of_kind).sum(1, keepdims=True) - says_bad * of_kind
    chance = np.where(found > 0, 1, 0.0001)
    chance[:, :, -1] = 0.1
    chance /= chance.sum(2, keepdims=True)
    for _ in range(rounds):
        bad, good = (n * chance * says_bad).sum(0), (n * chance * says_good).sum(0)
        # Half a made-up document per vote keeps chances off zero.
        accuracy = (bad + 0.5) / (bad + good + 1)
        worth = says_bad * np.log(accuracy) + says_good * np.log(1 - accuracy)
        size = np.log((n * chance).sum(0).mean(0) + 0.5)
        total = size + worth.sum(1, keepdims=True)
        before, chance = chance, softmax(total - worth)
        if np.abs(chance - before).max() < 1e-9:
            break
    return dict(zip(keys, softmax(total)[:, 0, -1].tolist()))


def softmax(logs: np.ndarray) -> np.ndarray:
    """Shares along the last axis in proportion to ``exp(logs)``."""
    shares = np.exp(logs - logs.max(-1, keepdims=True))
    return shares / shares.sum(-1, keepdims=True)


def learn_quality(docs: DataFrame) -> dict[str, float]:
    """``estimate_quality`` over the votes on every document; tasks send counts only."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique([votes(count_text(t.as_py())) for t in batch.column(0)], return_counts=True)
            yield pa.record_batch([pa.array(found.astype(object), pa.string()), pa.array(n, pa.int64())], ["votes", "n"])

    counted = docs.select("text").mapInArrow(count_votes, "votes string, n long")
    return estimate_quality({r.votes: r.n for r in counted.groupBy("votes").agg(F.sum("n").alias("n")).collect()})


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``TextCounts``, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    A document is kept if it passes the base rule and is more likely good than
    bad.  Null and empty texts fail the base rule.  Repeated rows get a row each,
    other columns are not read, and an empty table gives no rows.
    """
    quality = learn_quality(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_text(t.as_py()) for t in batch.column(1)]
            failed = [fails_base(c) for c in counts]
            good = [quality[votes(c)] for c in counts]
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * len(TextCounts._fields)
            kept = [g >= 0.5 and not f for g, f in zip(good, failed)]
            yield pa.record_batch(
                [batch.column(0), *columns, pa.array(failed, pa.bool_()), pa.array(good, pa.float64()), pa.array(kept, pa.bool_())],
                ["doc_id", *TextCounts._fields, "base_failed", "quality", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{name} long" for name in TextCounts._fields)
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {fields}, base_failed boolean, quality double, kept boolean")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``judge_documents`` keeps."""
    quality = learn_quality(docs)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (count_text(t.as_py()) for t in batch.column(at))
            yield batch.filter(pa.array([not fails_base(c) and quality[votes(c)] >= 0.5 for c in counts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
