"""Token ids of whole texts from a ``tokenizers`` file that drops white space.

Such a vocabulary never joins characters across white space, so a text's ids
are those of its space-separated words in turn.  Words repeat, and looking one
up is many times faster than encoding it again.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache
from sys import getsizeof

# What a worker process remembers of words may take so many bytes; beyond that it starts afresh.
REMEMBERED_BYTES = 128 << 20
# What an entry takes beside its word and ids.
ENTRY_BYTES = 104


class Remembered(dict):
    """Words with their ids, in ``limit`` bytes of memory at most (``REMEMBERED_BYTES`` if none is given)."""

    def __init__(self, limit: int | None = None):
        super().__init__()
        self.limit, self.held = limit or REMEMBERED_BYTES, 0

    def __setitem__(self, word: bytes | str, ids: bytes) -> None:
        self.held += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
        if self.held > self.limit:
            self.clear()
            self.held = 0
        else:
            super().__setitem__(word, ids)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokens:
    """Encodes texts to little-endian unsigned 32-bit ids, as the library does."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = dict(enumerate(byte_alphabet()))
        self.known = Remembered()

    def _encode_word(self, word: bytes) -> bytes:
        """A word of letters goes straight to the merges, past the library's normaliser and splitter."""
        core = word.rstrip(b".,")
        text = core.decode()
        lower = text.lower()
        if not lower.isalpha() or "Σ" in text or not unicodedata.is_normalized("NFC", text):
            return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        merged = self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))
        ids = array("I", [token.id for token in merged]).tobytes()
        return ids + self._word(word[len(core):]) if len(core) < len(word) else ids

    def _word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._encode_word(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The id bytes of a text; a null text has none."""
        words = (text or "").encode()
        if b"<|" not in words:  # special tokens are matched before lower-casing
            words = words.lower()
        words = words.split()
        ids = list(map(self.known.get, words))
        if None in ids:
            ids = map(self._word, words)
        return b"".join(ids)


@lru_cache(maxsize=4)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One encoder per worker process and file, so that its memory lasts across tasks."""
    return WordTokens(tokenizer_file)
