"""Preparing text corpora for language-model training.

Each module holds one operation on a ``documents`` table (``doc_id``, ``text``
and any further columns): ``packing``, ``token_counts``, ``toxicity``,
``language``, ``repeats``, ``byte_bpe``, ``quality``, ``ngram_lm``, ``simhash``,
``near_duplicates`` and ``periodic_runs``.  ``whitening`` and ``nearest`` work on
``embeddings`` (``vec_id``, ``embedding``).  ``queries`` applies them to a folder of Parquet tables.
"""
