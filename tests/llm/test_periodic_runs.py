from hypothesis import given, settings
from hypothesis import strategies as st

from weblens.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def runs_by_definition(words, least):
    """Every maximal stretch with its smallest period, by trying all periods."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period - i), period)  # the smallest comes first
            i = max(i + 1, j)
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.lists(st.sampled_from("abc"), min_size=1, max_size=6),
       st.integers(0, 8), st.sampled_from([2, 5, 12]))
def test_runs_are_those_of_the_definition(before, stretch, times, least):
    words = before + stretch * times + before[::-1]
    assert find_runs(words, least) == [(s, n, p) for s, n, p in runs_by_definition(words, least)]


def test_only_the_first_period_of_a_run_stays():
    words = "home news menu one two one two one two one two one two one two end".split()
    runs = find_runs(words)
    assert runs == [(3, 12, 2)]
    assert " ".join(without_repeats(words, runs)) == "home news menu one two end"


def test_odd_rows(odd_docs):
    rows = periodic_runs(odd_docs.withColumnRenamed("lang", "runs")).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].collapsed == by_id[1].collapsed == by_id[2].collapsed == ""
    assert by_id[9].collapsed == "one two three four five"
    assert [tuple(run) for run in by_id[9].runs] == [(0, 100_000, 5)]
    assert all(not r.runs for r in rows if r.doc_id != 9)
    assert periodic_runs(odd_docs.limit(0)).collect() == []
