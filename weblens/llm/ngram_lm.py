"""Score texts with exact counts of all words and word pairs.

The probability of a word mixes what follows the word before it with how common
it is at all.

No worker has to hold the counts.  Texts are gathered in chunks.  A chunk sends
each distinct word and pair once to the part of the key space that it belongs to,
together with how often the chunk's learning texts hold it.  That part adds up
the counts of all chunks and answers each.  Parts and chunks have a bounded
size, so larger corpora only have more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.sources.workspace import checkpoint_dir

# A chunk is closed once it has this many tokens.
CHUNK_TOKENS = 2_000_000
# The key space is cut into parts that get the keys of about this many tokens, and into this many at least.
PART_TOKENS = 8_000_000
LEAST_PARTS = 64
# The weight of the word before.
PAIR_WEIGHT = 0.3
# Stands for the end of a text; words hold no line breaks.
END = b"\n"
WORD, PAIR = 0, 1


def mix(a: np.ndarray, b: int) -> np.ndarray:
    """A hash of 64-bit numbers, another one for each ``b``."""
    b = np.asarray([b], "uint64")
    mixed = (a ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xFF51AFD7ED558CCD) + b * np.uint64(0xC4CEB9FE1A85EC53)
    mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word in lower case (ASCII letters only), then one for the end of the text."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, [*words, END]), "uint64", len(words) + 1)


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: all first bytes, then all second ones, and so on."""
    return len(values).to_bytes(8, "little") + pa.compress(
        values.astype("<u8").view("uint8").reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    raw = packed.as_buffer()
    size = int.from_bytes(raw[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(raw[8:], 8 * size, "zstd"), "uint8").reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8")[:, 0]


def code_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Whole texts in chunks, one row each.

    ``words`` has the hashes of the chunk's words, the most frequent first, and
    ``codes`` each token's place there.  ``sizes`` and ``learned`` have a number per
    text; ``n_learned`` of the ``n_tokens`` tokens are to learn from.
    """
    most = CHUNK_TOKENS

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, rows, held = TaskContext.get().partitionId() << 32, [], 0

        def close() -> pa.RecordBatch:
            ids, texts, learn = zip(*rows)
            distinct, where, n = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            order = np.argsort(-n)
            place = np.empty(len(order), "int64")
            place[order] = np.arange(len(order))
            sizes, learn = np.array(list(map(len, texts))), np.array(learn)
            packed = [pa.array([pack(v)]) for v in (distinct[order], place[where], sizes, learn)]
            return pa.record_batch(
                [pa.array([chunk]), pa.array([ids], pa.list_(id_type)), *packed, pa.array([len(where)]), pa.array([int(sizes @ learn)])],
                ["chunk", "ids", "words", "codes", "sizes", "learned", "n_tokens", "n_learned"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text, learn in zip(*batch.columns):
                rows.append((doc_id.as_py(), word_hashes(text.as_py()), learn.as_py()))
                held += len(rows[-1][1])
                if held >= most:
                    yield close()
                    chunk, rows, held = chunk + 1, [], 0
        if rows:
            yield close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).cast("int").alias("learned")).mapInArrow(
        code, f"chunk long, ids array<{kind}>, words binary, codes binary, sizes binary, learned binary, "
              "n_tokens long, n_learned long")


def distinct_pairs(words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a word and the one before it, in order, and each token's place among them.

    Every text closes with the end that the next one's first word follows, so one
    step back is always the word before.
    """
    return np.unique(np.roll(mix(words, 1)[codes], 1) ^ mix(words, 2)[codes], return_inverse=True)


def count_keys(coded: DataFrame, parts: int) -> DataFrame:
    """How often the learning texts of all chunks hold each word and pair of a chunk.

    One row per chunk, kind and part of the key space, with the counts ``n`` in the
    order of the keys.  ``distinct`` adds up to the number of keys learned.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *packed in zip(*batch.columns):
                words, codes, sizes, learned = map(unpack, packed)
                learning = np.repeat(learned, sizes.astype("int64")).astype(bool)
                order = np.argsort(words)
                pairs, where = distinct_pairs(words, codes)
                rows = []
                for kind, keys, n in (
                        (WORD, words[order], np.bincount(codes[learning].astype("int64"), minlength=len(words))[order]),
                        (PAIR, pairs, np.bincount(where[learning], minlength=len(pairs)))):
                    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                    edges = np.searchsorted(part, np.arange(parts + 1, dtype="uint64"))
                    rows += [(chunk.as_py(), kind, p, pack(keys[a:b]), pack(n[a:b]))
                             for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["chunk", "kind", "part", "keys", "n"])

    def add_up(rows: pa.Table) -> pa.Table:
        keys = [unpack(k) for k in rows.column("keys")]
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(where, np.concatenate([unpack(n) for n in rows.column("n")]), len(distinct)).astype("int64")
        answers = np.split(total[where], np.cumsum(list(map(len, keys)))[:-1])
        return rows.select(["chunk", "kind", "part"]).append_column("n", pa.array(map(pack, answers), pa.binary())).append_column(
            "distinct", pa.array([np.count_nonzero(total)] + [0] * (len(keys) - 1), pa.int64()))

    return coded.select("chunk", "words", "codes", "sizes", "learned").mapInArrow(
        send, "chunk long, kind long, part long, keys binary, n binary").groupBy("kind", "part").applyInArrow(
        add_up, "chunk long, kind long, part long, n binary, distinct long")


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """The log10 probability of every whole text, each with its end.

    The words and word pairs of the rows where ``learned`` holds are counted, all of
    them.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens`` (tokens learned from), ``base_score`` (from word counts alone)
    and ``score`` (with the word before).  A null text is empty.  Repeated rows get a
    row each.
    """
    checkpoint_dir(docs.sparkSession)
    coded = code_texts(docs, learned).checkpoint()
    n_tokens, tokens = (n or 0 for n in coded.agg(F.sum("n_tokens"), F.sum("n_learned")).first())
    counted = count_keys(coded, max(LEAST_PARTS, n_tokens // PART_TOKENS)).checkpoint()
    distinct = counted.where(F.col("kind") == WORD).agg(F.sum("distinct").alias("words")).first().words or 0
    spread = tokens + 0.5 * (distinct + 1)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words, codes, sizes = (unpack(texts.column(c)[0]) for c in ("words", "codes", "sizes"))
        found: tuple[list, list] = [], []
        for row in counts.select(["kind", "part", "n"]).sort_by([("kind", "ascending"), ("part", "ascending")]).to_batches():
            for kind, n in zip(row.column(0), row.column(2)):
                found[kind.as_py()].append(unpack(n))
        by_word = np.empty(len(words))
        by_word[np.argsort(words)] = np.concatenate(found[WORD])
        pair = np.concatenate(found[PAIR])[distinct_pairs(words, codes)[1]]
        alone = by_word[codes]
        before = np.roll(alone, 1)
        likely = (alone + 0.5) / spread
        weight = np.where(before > 0, PAIR_WEIGHT, 0)
        chance = weight * pair / np.maximum(before, 1) + (1 - weight) * likely
        starts = (np.cumsum(sizes) - sizes).astype("int64")
        known, base, whole = (np.add.reduceat(v, starts) for v in ((alone > 0).astype("int64"), np.log10(likely), np.log10(chance)))
        return pa.table({
            "doc_id": texts.column("ids").combine_chunks().flatten(), "n_tokens": sizes.astype("int64"), "n_known": known,
            "train_tokens": np.full(len(sizes), tokens), "base_score": base, "score": whole})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return coded.select("chunk", "ids", "words", "codes", "sizes").groupBy("chunk").cogroup(
        counted.select("chunk", "kind", "part", "n").groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
