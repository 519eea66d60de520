import pytest
from tokenizers import Tokenizer

from weblens.llm.token_counts import context_limits, length_histogram


def test_every_limit_against_brute_force(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    encode = Tokenizer.from_file(path).encode
    lengths = [len(encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect()]
    rows = context_limits(length_histogram(odd_docs, path)).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.n_docs == lengths.count(r.length)
        assert r.docs_at_least == sum(n >= r.length for n in lengths)
        assert r.tokens_at_least == sum(n for n in lengths if n >= r.length)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.total_tokens == sum(lengths)
        assert r.quantile == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))


def test_empty_table(make_docs, tokenizer_dir):
    assert context_limits(length_histogram(make_docs([]), f"{tokenizer_dir}/word_bpe_49k.json")).count() == 0
