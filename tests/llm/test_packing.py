from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from weblens.llm import word_tokens
from weblens.llm.packing import CapacityTree, Piece, pack_documents, pack_pieces

WINDOW = 64


def test_each_id_lies_in_exactly_one_piece(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_documents(docs, path, 2, WINDOW).collect()
    expected = {r.doc_id: [*Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids, 2]
                for r in docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    got = {d: np.frombuffer(b"".join(p.ids for p in sorted(ps, key=lambda p: p.start)), "<u4").tolist()
           for d, ps in by_doc.items()}
    assert got == expected
    assert all(p.doc_tokens == len(expected[p.doc_id]) for p in pieces)
    for ps in by_sequence.values():
        ps.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in ps])
        assert [p.offset for p in ps] == [0, *ends[:-1]] and ends[-1] <= WINDOW


def test_little_padding(make_docs, tokenizer_dir):
    docs = make_docs([(i, "word " * (1 + i * 37 % 150)) for i in range(2000)]).coalesce(2)
    used = pack_documents(docs, f"{tokenizer_dir}/word_bpe_49k.json", 2, WINDOW).groupBy("sequence_id").sum("length")
    lengths = [r[1] for r in used.collect()]
    padding = sum(WINDOW - n for n in lengths if n & (n - 1))
    assert padding < 0.01 * sum(lengths)


def test_repeated_rows_and_missing_ids_are_packed_too(odd_docs, tokenizer_dir):
    pieces = pack_documents(odd_docs, f"{tokenizer_dir}/word_bpe_49k.json", 2, WINDOW)
    assert pieces.where("start = 0").count() == odd_docs.count()


def test_empty_table(make_docs, tokenizer_dir):
    assert pack_documents(make_docs([]), f"{tokenizer_dir}/word_bpe_49k.json", 2).count() == 0


def test_tree_finds_the_tightest_window():
    tree = CapacityTree(100)
    for window, capacity in enumerate([100, 7, 30, 30, 55]):
        tree.add(window, capacity)
    assert tree.take_tightest(8)[1] == 30
    assert tree.take_tightest(7) == (1, 7)
    assert tree.take_tightest(7)[1] == 30
    assert tree.take_tightest(56) == (0, 100)
    assert tree.take_tightest(56) is None


def test_lengths_that_combine_badly_do_not_pile_up():
    read = 0

    def documents():
        nonlocal read
        for i in range(2000):
            read += 40
            yield Piece(i, 0, 40, bytes(4 * 40))

    packed = most_held = 0
    for sequence in pack_pieces(documents(), WINDOW, block_tokens=4000):
        most_held = max(most_held, read - packed)
        packed += sum(p.length for p in sequence)
    assert packed == read == 80_000 and most_held <= 1.5 * 4000 + 40


def test_very_long_words_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED_BYTES", 5_000)
    known = word_tokens.Remembered()
    for i in range(200):
        known[bytes(i)] = bytes(40)
        assert sum(len(word) + len(ids) for word, ids in known.items()) <= 5_000
