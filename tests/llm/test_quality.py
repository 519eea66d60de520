import random
import re
from collections import Counter

from weblens.llm.quality import count_text, estimate_quality, judge_documents, keep_good_documents


def brute_counts(text):
    """Words, code points, symbols, repeated lines and repeated words, by definition."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) for j in range(5) if windows[tuple(words[i:i + 5])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_counts_match_their_definitions():
    draw = random.Random(5)
    texts = [None, "", "a", "\x85 \x1c\n\xa0\r\nb", "é# ü\n\n \né# ü"]
    texts += ["".join(draw.choice(["a", "b", "é", " ", " ", "\n", "|", "日"]) for _ in range(draw.randrange(300)))
              for _ in range(200)]
    for text in texts:
        assert count_text(text)[:5] == brute_counts(text)


def prose(draw):
    words = ["".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(120)]
    return " ".join(w + "." if i % 11 == 10 else w for i, w in enumerate(words))


def test_one_kind_of_junk_is_enough_to_reject(make_docs):
    # Invented junk: shouting, symbols after each word, and one word over and over.
    draw = random.Random(3)
    good = [prose(draw) for _ in range(150)]
    junk = [t.upper().replace(" ", "!! ") for t in good[:6]] + [t.replace(" ", "### ") for t in good[6:12]]
    junk += ["spam " * 90] * 3
    docs = make_docs(enumerate(good + junk))
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == set(range(len(good)))
    filtered = keep_good_documents(docs)
    assert filtered.columns == docs.columns and {r.doc_id for r in filtered.collect()} == kept


def test_a_rule_that_no_other_bears_out_rejects_nothing():
    clean, symbols, shouting = "g" * 12, "bbb" + "g" * 9, "g" * 6 + "bbbbgg"
    for scale in (1, 1000):
        for alone in ("ggggggb-gggg", "ggggggbggggg", "ggbggggggggg"):
            quality = estimate_quality({clean: 950 * scale, alone: 50 * scale})
            assert quality[clean] > 0.9 and quality[alone] > 0.9
        # It still counts for nothing beside junk that other rules agree on.
        quality = estimate_quality({clean: 900 * scale, "ggggbggggggg": 50 * scale, symbols: 30 * scale, shouting: 20 * scale})
        assert [q > 0.5 for q in map(quality.get, (clean, "ggggbggggggg", symbols, shouting))] == [True, True, False, False]


def test_clean_text_with_many_capitals_stays(make_docs):
    draw = random.Random(8)
    plain = [prose(draw) for _ in range(950)]
    # Made-up text with an acronym for every third word: over 30 % capitals, not shouted.
    acronyms = [" ".join(w.upper() if i % 3 == 0 else w for i, w in enumerate(prose(draw).split())) for _ in range(50)]
    assert judge_documents(make_docs(enumerate(plain + acronyms))).where("kept").count() == 1000


def test_odd_rows(odd_docs, make_docs):
    rows = judge_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert not any(r.kept for r in rows if r.n_words < 10)
    assert judge_documents(make_docs([])).count() == 0 and keep_good_documents(make_docs([])).count() == 0


def test_without_documents_nothing_is_estimated():
    assert estimate_quality({}) == {}
