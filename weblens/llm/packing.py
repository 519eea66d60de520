"""Pack documents into fixed-size training sequences with little padding.

Documents are encoded, closed with an end token and placed by best-fit
decreasing: the longest piece first, each into the fullest window that still
takes it.  A segment tree over remaining capacities finds that window.  What is
longer than a window is first cut into full windows, and only its rest is placed.

Every task packs its own part of the table in blocks of a bounded number of
tokens, so nothing is shuffled and no key can be hot.  Windows that a block
leaves too empty are packed again with the next block.  Pieces that fill no window
then either are laid end to end and cut, as padding would waste more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from weblens.llm.word_tokens import word_tokens

# Tokens that a task holds before it packs them: 64 MB of ids.
BLOCK_TOKENS = 16_000_000
# A window at least this full is closed; emptier ones are packed again.
FULL_ENOUGH = 0.995
# Sequence ids of one task start at its number times this.
IDS_PER_TASK = 1 << 40


class Piece(NamedTuple):
    """A run of one document's ids: from ``start`` on, ``doc_tokens`` ids in the document."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at:])


class CapacityTree:
    """Open windows by remaining capacity, with the tightest fit found in logarithmic time."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)  # windows below each node
        self.at: defaultdict[int, list[int]] = defaultdict(list)

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, window: int, capacity: int) -> None:
        self.at[capacity].append(window)
        self._count(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(window, capacity)`` with the least capacity of ``need`` or more."""
        node = need + self.leaves
        if not self.open[node]:
            # Up to the first subtree on the right that has a window, then down its left side.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.at[capacity].pop(), capacity


def best_fit_decreasing(pieces: Iterable[Piece], window: int) -> list[list[Piece]]:
    """Place pieces of at most ``window`` ids into windows, longest first, each where it fits tightest."""
    tree, windows = CapacityTree(window), []
    for piece in sorted(pieces, key=lambda p: -p.length):
        found = tree.take_tightest(piece.length)
        if found is None:
            found = len(windows), window
            windows.append([])
        number, capacity = found
        windows[number].append(piece)
        if capacity > piece.length:
            tree.add(number, capacity - piece.length)
    return windows


def filled(windows: list[Piece]) -> int:
    return sum(p.length for p in windows)


def split_to_powers_of_two(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Lay pieces end to end and cut them into full windows, then into ever smaller powers of two.

    Such sequences need no padding.
    """
    rest, left = list(reversed(pieces)), filled(pieces)
    while left:
        size = min(window, 1 << (left.bit_length() - 1))
        sequence, left, room = [], left - size, size
        while room:
            piece = rest.pop()
            if piece.length > room:
                piece, after = piece.cut(room)
                rest.append(after)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def pack_pieces(documents: Iterable[Piece], window: int, block_tokens: int = BLOCK_TOKENS) -> Iterator[list[Piece]]:
    """Sequences of at most ``window`` ids that hold each id of the documents exactly once."""
    fresh: list[Piece] = []
    waiting: list[Piece] = []  # packed once, into windows that stayed too empty
    held = 0

    def pack_block() -> Iterator[list[Piece]]:
        """Emit what is full enough.  Of the other windows, fresh pieces wait on and the rest is cut to fit."""
        nonlocal fresh, waiting
        again, emptier = set(map(id, waiting)), []
        for w in best_fit_decreasing(waiting + fresh, window):
            if filled(w) >= FULL_ENOUGH * window:
                yield w
            else:
                emptier += w
        fresh, waiting = [], [p for p in emptier if id(p) not in again]
        yield from split_to_powers_of_two([p for p in emptier if id(p) in again], window)

    room = block_tokens
    for document in documents:
        while document.length >= window:
            full, document = document.cut(window)
            yield [full]
        if document.length:
            fresh.append(document)
            held += document.length
        if held >= room:
            yield from pack_block()
            held, room = 0, block_tokens - min(filled(waiting), block_tokens // 2)
    yield from pack_block()
    yield from split_to_powers_of_two(waiting, window)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pack whole texts into sequences of at most ``window`` ids; one row per piece of a document.

    ``tokenizer_file`` is a ``tokenizers`` file that drops white space.  Returns
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` in the sequence
    and ``ids`` (little-endian unsigned 32-bit).  A null or empty text is one end
    token.  Repeated rows are packed again each; other columns are not read.  An
    empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_file)

        def documents() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(*batch.columns):
                    ids = encoder.encode(text.as_py()) + end
                    yield Piece(doc_id.as_py(), 0, len(ids) // 4, ids)

        first = TaskContext.get().partitionId() * IDS_PER_TASK
        rows = []
        for number, sequence in enumerate(pack_pieces(documents(), window)):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, p.doc_tokens, first + number, offset, p.ids))
                offset += p.length
            if len(rows) >= 2000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    id_type = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    types = [id_type, *[pa.int64()] * 5, pa.binary()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        pack_task, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
