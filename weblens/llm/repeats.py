"""Cut passages that also occur elsewhere in the corpus, byte for byte.

A byte goes if some string of ``length`` bytes over it starts anywhere else too,
in the same document or another.  That is what a suffix array of the corpus
shows: such strings are suffixes that share their first ``length`` bytes with a
neighbour in sorted order.  Sorting every suffix would move the corpus many
times over, so most are settled before:

1. The strings that start in a document fall into *runs* that share an anchor,
   the least of the short grams inside them.  Equal strings have equal anchors, so
   a run whose anchor occurs once in the corpus has no repeated string.
2. A run that occurs elsewhere as a whole is repeated as a whole.
3. What is left lies at the edges of passages.  Those suffixes are partitioned by
   sampled splitters on their leading bytes, and each bucket is sorted and
   compared neighbour by neighbour.

Copies of a passage are counted where they are found before anything is
shuffled, so a passage in a third of all documents loads no single task.  Texts
are told apart by a 64-bit hash, and strings by their leading bytes and a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.sources.workspace import scratch_path

# Suffixes that a task compares before it passes them on: about 250 MB.
SUFFIXES_AT_ONCE = 4_000_000
RUN_COLUMNS = "text_key long, anchor long, stretch long, first long, last long, n long"
SUFFIX_COLUMNS = "text_key long, lead int, digest long, first long, more long, n long"
SPAN_COLUMNS = "text_key long, first long, last long"


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive bytes, put together from windows of powers of two."""
    a, b = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFF51AFD7ED558CCD)

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left[:len(right)] * a + right * b
        return mixed ^ (mixed >> np.uint64(32))

    power, size = (codes.astype("uint64") + np.uint64(1)) * a, 1
    whole, covered = None, 0
    while True:
        if length & size:
            whole = power if whole is None else joined(whole, power[covered:])
            covered += size
        if covered == length:
            return whole[:len(codes) - length + 1]
        power, size = joined(power, power[size:]), 2 * size


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: the starts of all strings of ``length`` bytes, by their common anchor.

    Anchors are half as long as the strings: longer ones would make more runs,
    shorter ones leave more to sort at the edges of passages.
    """
    grams = window_hashes(np.frombuffer(raw, "uint8"), length // 2)
    # The leftmost gram with the least upper half of its hash.
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="uint64")
    at = least_ahead(keys, length - length // 2 + 1) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.diff(at, prepend=at[:1] + np.uint64(1)))
    last = np.append(first[1:] - 1, len(at) - 1)
    return grams[at[first].astype("int64")].view("int64"), first, last


def joined_spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or touch."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    opens = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1)) if len(first) else np.zeros(0, int)
    return first[opens], reach[np.append(opens[1:] - 1, len(first) - 1)] if len(first) else first


def batch_of(names: str, columns: list) -> pa.RecordBatch:
    fields = [f.split() for f in names.split(", ")]
    return pa.record_batch([pa.array(c, pa.int32() if kind == "int" else pa.int64()) for c, (_, kind) in zip(columns, fields)],
                           [name for name, _ in fields])


def runs_of(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text; those found twice in one text are settled here and leave one run as evidence.

    Settled spans have no anchor and ``n`` 0.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns):
                raw = text.as_py().encode()
                if len(raw) < length:
                    continue
                anchor, first, last = find_runs(raw, length)
                stretch = np.array([xxhash.xxh64_intdigest(raw[a:b + length]) for a, b in zip(first, last)], "uint64").view("int64")
                _, where, which, n = np.unique(np.stack([anchor, stretch]), axis=1, return_index=True,
                                               return_inverse=True, return_counts=True)
                again = n[which.reshape(-1)] > 1
                yield batch_of(RUN_COLUMNS, [np.full(len(n), key.as_py()), anchor[where], stretch[where],
                                             first[where], last[where], n])
                if again.any():
                    a, b = joined_spans(first[again], last[again])
                    nothing = [None] * len(a)
                    yield batch_of(RUN_COLUMNS, [np.full(len(a), key.as_py()), nothing, nothing, a, b, np.zeros(len(a), int)])

    return texts.where("row.text is not null").select("text_key", "row.text").mapInArrow(find, RUN_COLUMNS)


def edge_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The suffixes that start in the given runs: their leading bytes and a hash of their first ``length`` bytes.

    ``texts`` has ``text_key``, ``row`` with the text in it, and ``runs``.  Suffixes that a task meets
    twice are settled and leave one as evidence, so the result has each at most
    once per task and block.
    """

    def compare(found: list) -> Iterator[pa.RecordBatch]:
        key, lead, digest, at = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((digest, lead))
        key, lead, digest, at = key[order], lead[order], digest[order], at[order]
        begins = np.append(True, (lead[1:] != lead[:-1]) | (digest[1:] != digest[:-1]))
        where = np.flatnonzero(begins)
        n = np.diff(np.append(where, len(at)))
        by_text = np.argsort(order[where])  # neighbours in a text compress well
        yield batch_of(SUFFIX_COLUMNS, [c[where][by_text] for c in (key, lead, digest, at)] + [np.zeros(len(n), int), n[by_text]])
        again = np.repeat(n > 1, n)
        if again.any():
            key, at = key[again], at[again]
            order = np.lexsort((at, key))
            key, at = key[order], at[order]
            opens = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (at[1:] > at[:-1] + 1)))
            ends = at[np.append(opens[1:] - 1, len(at) - 1)]
            # Spread over the buckets by their own starts; they only pass through.
            yield batch_of(SUFFIX_COLUMNS, [key[opens], key[opens] >> 32, at[opens], at[opens], ends - at[opens], np.zeros(len(opens), int)])

    def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, done = [], 0, None
        for batch in batches:
            for key, text, runs in zip(batch.column("text_key"), batch.column("row").field("text"), batch.column("runs")):
                key = key.as_py()
                if key == done:  # a copy of the text before
                    continue
                done, raw = key, text.as_py().encode()
                for run in runs.as_py():
                    first, last = run["first"], run["last"]
                    codes = np.frombuffer(raw[first:last + length], "uint8")
                    n = last - first + 1
                    lead = np.lib.stride_tricks.sliding_window_view(codes, 4)[:n].copy().view(">i4").reshape(-1)
                    found.append((np.full(n, key), lead.astype("int32"), window_hashes(codes, length).view("int64"),
                                  np.arange(first, last + 1)))
                    held += n
                if held >= SUFFIXES_AT_ONCE:
                    yield from compare(found)
                    found, held = [], 0
        if found:
            yield from compare(found)

    return texts.mapInArrow(list_suffixes, SUFFIX_COLUMNS)


def repeated_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of suffixes and keep those that equal a neighbour; settled spans pass."""
    rows = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    if not rows:
        return
    key, lead, digest, first, more, n = np.concatenate(rows, axis=1)
    order = np.lexsort((n == 0, digest, lead))
    key, lead, digest, first, more, n = (c[order] for c in (key, lead, digest, first, more, n))
    same = (lead[1:] == lead[:-1]) & (digest[1:] == digest[:-1]) & (n[1:] > 0) & (n[:-1] > 0)
    repeated = np.append(same, False) | np.append(False, same) | (n != 1)
    yield batch_of(SPAN_COLUMNS, [c[repeated] for c in (key, first, first + more)])


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(text_key, spans)``: for each text, where its strings start that occur elsewhere too.

    ``texts`` has ``text_key`` and ``row``, a struct with ``text``.  It is shuffled
    in the same form here and by the caller, so Spark does that once.
    """
    spark = texts.sparkSession
    path = scratch_path(spark, "runs")
    runs_of(texts, length).write.parquet(path)  # read several times below
    runs = spark.read.parquet(path)
    anchored = runs.where("anchor is not null")
    shared = anchored.groupBy("anchor").agg(F.sum("n").alias("uses")).where("uses > 1").select("anchor")
    path = scratch_path(spark, "shared-runs")
    anchored.join(shared, "anchor", "left_semi").write.parquet(path)  # few of all runs, so what follows shuffles little
    candidates = spark.read.parquet(path)
    stretches = candidates.groupBy("anchor", "stretch").agg(
        F.sum("n").alias("uses"), F.min(F.struct("text_key", "first", "last")).alias("one"))
    # Where an anchor has runs that differ, one of each kind has its suffixes compared.
    several = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    edges = (stretches.join(several, "anchor", "left_semi").select("one.*")
             .groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    suffixes = edge_suffixes(texts.join(edges, "text_key").select("text_key", "row", "runs"), length)
    at_edges = suffixes.repartitionByRange("lead", "digest").mapInArrow(
        repeated_in_bucket, SPAN_COLUMNS)
    whole = candidates.join(stretches.where("uses > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
    spans = (whole.select("text_key", "first", "last").unionByName(at_edges)
             .unionByName(runs.where("anchor is null").select("text_key", "first", "last")))
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte of ``text`` that a repeated string of ``length`` bytes covers.

    Strings are judged on the input, so all copies of a passage go.  Returns for
    each row ``row`` (a struct of its columns), ``kept`` (the bytes left, joined),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (of removed bytes in a row).  A null
    text is empty.  A repeated row counts as another document, so a long enough
    text in it is cut whole.  An empty table gives no rows.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    texts = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    marked = texts.join(repeated_spans(texts, length), "text_key", "left").select("row", "row.text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode()
                spans = spans.as_py() or []
                first, last = joined_spans(np.array([s["first"] for s in spans], int),
                                           np.array([s["last"] for s in spans], int) + length - 1)
                parts = [raw[a:b] for a, b in zip([0, *(last + 1)], [*first, len(raw)])]
                kept = b"".join(parts)
                out.append((kept, len(raw), len(raw) - len(kept), len(first)))
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch([batch.column(0), pa.array(columns[0], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                                  ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType(docs.select(F.struct("*").alias("row")).schema.fields).add("kept", T.BinaryType())
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, T.LongType())
    return marked.mapInArrow(cut, schema)


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents with repeated passages cut from ``text``, and ``n_chars`` counted anew if there is one.

    A character that a cut leaves incomplete becomes U+FFFD.  Documents of which
    nothing is left stay, with an empty text.
    """
    cut = F.col("n_removed") > 0
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    changed = {"text": left, "n_chars": F.length(left)}
    return cut_repeats(docs, length).select([
        F.when(cut, changed[c].cast(docs.schema[c].dataType)).otherwise(F.col("row")[c]).alias(c) if c in changed
        else F.col("row")[c].alias(c) for c in docs.columns])
