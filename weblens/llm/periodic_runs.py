"""Find and collapse passages of a text that repeat over and over, word for word.

A *run* is a stretch of words in which each word equals the one ``period`` words
before it, which holds its smallest period at least twice and which no
neighbouring word extends.  Crawled pages are full of them: menus, counters, text
that a template repeats, output of a generator that got stuck.

Runs come from the suffixes of the text that begin alike.  Suffixes are joined
into classes in the manner of Kruskal, those with the longest common beginning
first.  Each class keeps its positions in order.  When a join makes two positions
neighbours that are no farther apart than their suffixes agree, the words between
them repeat: this pair is the beginning of a run, unless the word before continues
it.  Each run shows up once, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Positions in a block of a class; adding one moves at most twice as many.
BLOCK = 1024
RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class PositionClass:
    """Positions in ascending order, in blocks."""

    def __init__(self, position: int):
        self.blocks = [[position]]
        self.size = 1

    def __iter__(self) -> Iterator[int]:
        for block in self.blocks:
            yield from block

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Take in a new position; returns its neighbours below and above."""
        blocks = self.blocks
        at = max(0, bisect_right(blocks, position, key=itemgetter(0)) - 1)
        block = blocks[at]
        i = bisect_left(block, position)
        below = block[i - 1] if i else None
        above = block[i] if i < len(block) else blocks[at + 1][0] if at + 1 < len(blocks) else None
        block.insert(i, position)
        self.size += 1
        if len(block) > 2 * BLOCK:
            blocks[at:at + 1] = [block[:BLOCK], block[BLOCK:]]
        return below, above

    def join(self, smaller: PositionClass) -> Iterator[tuple[int, int]]:
        """Take in all positions of another class; gives the pairs of both that are now neighbours."""
        last = upper = None
        for position in smaller:
            if upper is not None and upper < position:
                yield last, upper
            below, upper = self.add(position)
            if below is not None and below != last:
                yield below, position
            last = position
        if upper is not None:
            yield last, upper


def holds_a_repeat(words: np.ndarray, length: int) -> bool:
    """Whether some ``length`` words may occur twice; only a hash is looked at, so it may be wrong about yes."""
    n = len(words) - length + 1
    if n < 2:
        return False
    hashes = np.zeros(n, "uint64")
    for i in range(length):
        hashes = (hashes ^ words[i:i + n].view("uint64")) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each suffix with the next one in sorted order, and how many words both begin with.

    Suffixes are ranked by their first 1, 2, 4, ... words; those that nothing
    else begins like have their final rank and are left alone.
    """
    n = len(words)
    rank, levels, size = np.full(n + 1, -1), [], 1
    shared, first, second = np.arange(n), np.zeros(n, int), words
    while len(shared):
        order = np.lexsort((second, first))
        shared, first, second = shared[order], first[order], second[order]
        new_first = np.append(True, first[1:] != first[:-1])
        new = new_first | np.append(True, second[1:] != second[:-1])
        index = np.arange(len(shared))
        begins = np.maximum.accumulate(np.where(new, index, 0))
        rank[shared] = first + begins - np.maximum.accumulate(np.where(new_first, index, 0))
        levels.append(rank.copy())
        alone = new & np.append(new[1:], True)
        shared = shared[~alone]
        first, second = rank[shared], rank[np.minimum(shared + size, n)]
        size *= 2
    order = np.argsort(rank[:n])
    a, b = order[:-1], order[1:]
    alike = np.zeros(len(a), int)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level]
        at, to = np.minimum(a + alike, n), np.minimum(b + alike, n)
        alike += (1 << level) * ((same[at] == same[to]) & (at < n) & (to < n))
    return a, b, alike


def find_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``least`` words or more, by start, then period."""
    known: dict = {}
    ids = np.array(list(map(known.setdefault, words, count())), "int64")
    # A run's first and second period begin alike for half its length or more.
    least_alike = max(1, (least + 1) // 2)
    if not holds_a_repeat(ids, least_alike):
        return []
    a, b, alike = suffix_neighbours(ids)
    pairs = np.flatnonzero(alike >= least_alike)
    pairs = pairs[np.argsort(-alike[pairs], kind="stable")]
    above: dict[int, int] = {}  # towards each class's representative
    classes: dict[int, PositionClass] = {}

    def representative(i: int) -> int:
        while (up := above.get(i, i)) != i:
            above[i] = above.get(up, up)
            i = up
        return i

    found = []
    for i, j, length in zip(a[pairs].tolist(), b[pairs].tolist(), alike[pairs].tolist()):
        i, j = representative(i), representative(j)
        larger, smaller = (classes.pop(k, None) or PositionClass(k) for k in (i, j))
        if larger.size < smaller.size:
            i, j, larger, smaller = j, i, smaller, larger
        above[j], classes[i] = i, larger
        for start, again in larger.join(smaller):
            period = again - start
            if period <= length and period + length >= least and (not start or words[start - 1] != words[again - 1]):
                found.append((start, period + length, period))
    return sorted(found, key=itemgetter(0, 2))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run repeats: of each run its first period stays, unless another run repeats it."""
    if not runs:
        return words
    start, length, period = np.array(runs).T
    change = np.zeros(len(words) + 1, int)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists the runs of at least ``least`` words as ``(start, length,
    period)``, counted in words from 0.  ``collapsed`` is the text without what
    they repeat, its words joined by single spaces.  Words are separated by ASCII
    white space.  Null and empty texts have no run and collapse to an empty text;
    repeated rows get a row each; other columns are not read; an empty table gives
    no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = find_runs(words, least)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(without_repeats(words, found)))
            yield pa.record_batch([batch.column(0), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(collapsed, pa.binary())],
                                  ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
