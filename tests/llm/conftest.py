"""Small tables of documents for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from ``(doc_id, text)`` rows, with the usual further columns."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


# Invented texts: empty, null, repeated, odd characters, lone marks and a very long one.
ODD_TEXTS = [None, "", " ", "a", "a", "Ünïcode ́ İS ΣΑΣ ﬁ 12½", "<|endoftext|> x<|EndOfText|>", "\x00\x1c\x85\xa0|",
             "日本語 한글 text.,", "one two three four five " * 20_000]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Odd texts under unique ids, then a repeated row and rows without an id."""
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (None, "no id"), (None, None)]
    return make_docs(rows)
