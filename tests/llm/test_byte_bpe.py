import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from weblens.llm.byte_bpe import byte_bpe, encode_documents
from weblens.llm.word_tokens import Remembered


def test_every_row_as_the_library_does(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = encode_documents(odd_docs, path).collect()
    expected = [library.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(expected)
    assert sorted(r.decoded for r in rows) == sorted(r.text or "" for r in odd_docs.collect())


def test_any_text_as_the_library_does(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library, coder = Tokenizer.from_file(path), byte_bpe(path)
    bits = st.sampled_from(["the", "ing", "lle", "'s", "'re", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "é", "日本", "12½", "!!",
                            "<|endoftext|>", "ation", "aaaa", "ш", "́", " "])

    @settings(max_examples=1500, deadline=None)
    @given(st.one_of(st.lists(bits, max_size=20).map("".join), st.text(max_size=40)))
    def check(text):
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text

    check()


def test_empty_table(make_docs, tokenizer_dir):
    assert encode_documents(make_docs([]), f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0


def test_long_words_do_not_fill_the_memory():
    known = Remembered(limit=10_000)
    for i in range(1000):
        known[f"{i}" * 200] = b"ids"
        assert sum(map(len, known)) < 10_000
    known["word"] = b"ids"
    assert known["word"] == b"ids"
