"""Exact byte-level BPE in linear time, and its decoding.

Merging pair by pair is not needed to find what BPE would produce: a sequence of
tokens is its result exactly if every two neighbours are what BPE makes of their
joint bytes.  The encoder takes the longest token at each position, found by an
Aho-Corasick automaton, and steps back to a shorter one where neighbours do not
go together.  Which pairs do is kept in a table that fills as pairs are met.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weblens.llm.word_tokens import Remembered, byte_alphabet

# How byte-level vocabularies cut a text into pieces that are encoded one by one.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word with the white space before it: no piece reaches past its end.  \x1c-\x1f are not white space here.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Bytes of words, and short pairs of tokens, that a worker process remembers; each memory starts afresh beyond it.
REMEMBERED_BYTES = 256 << 20
REMEMBERED_PAIRS = 500_000


class ByteBpe:
    """Encodes and decodes with a byte-level ``tokenizers`` file, with the library's results."""

    def __init__(self, tokenizer_file: str):
        import ahocorasick
        import regex

        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        code = {c: b for b, c in enumerate(byte_alphabet())}
        self.ids = {bytes(code[c] for c in token): i for token, i in stored["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.ranks = {(bytes(code[c] for c in a), bytes(code[c] for c in b)): r for r, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces = regex.compile(PIECES)
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:  # bytes as the characters of the same codes
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t in self.ids}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.known = Remembered(REMEMBERED_BYTES)
        # All tokens end to end, and where each begins.
        tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.offsets = np.append(0, np.cumsum(lengths))
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(lengths))), "uint8")

    def merged(self, text: bytes) -> list[bytes]:
        """Byte pair encoding by its definition: the earliest merge first, until none applies."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def go_together(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves these two tokens side by side."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) > REMEMBERED_PAIRS:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ids and len(piece) < 3:
            return [self.ids[piece]]
        longest = {}
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - len(token)] = token  # later matches end later
        chosen, at, token, dead = [], 0, longest[0], set()
        while at < len(piece):
            while token and (at + len(token) in dead or chosen and not self.go_together(chosen[-1], token)):
                token = self.shorter[token]
            if token:
                chosen.append(token)
                at += len(token)
                token = longest.get(at)
            else:  # nothing fits here, so the token before must end elsewhere
                dead.add(at)
                before = chosen.pop()
                at -= len(before)
                token = self.shorter[before]
        return [self.ids[t] for t in chosen]

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            found = array("I")
            for piece in self.pieces.findall(word):
                found.extend(self.encode_piece(piece.encode()))
            ids = self.known[word] = found.tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; a null text has none.  Special tokens in the text get their own ids."""
        text = text or ""
        out, at = [], 0
        for match in self.split_special.finditer(text):
            out += map(self._word, WORDS.findall(text[at:match.start()]))
            out.append(array("I", [self.special[match[0]]]).tobytes())
            at = match.end()
        out += map(self._word, WORDS.findall(text[at:] if at else text))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids, through the offset table; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").astype("int64")
        starts, lengths = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        before = np.cumsum(lengths) - lengths
        where = np.repeat(starts - before, lengths) + np.arange(lengths.sum())
        return self.bytes[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_file: str) -> ByteBpe:
    """One encoder per worker process and file, so that what it remembers lasts across tasks."""
    return ByteBpe(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: each whole text's ids as little-endian unsigned 32-bit integers, and their text.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows
    get a row each; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(tokenizer_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [coder.encode(t.as_py()) for t in batch.column(1)]
                yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                                      ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")
