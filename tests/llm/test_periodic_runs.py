"""Runs and Lyndon arrays against their definitions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm import periodic_runs as P


def periodic(word, q):
    return all(word[i] == word[i + q] for i in range(len(word) - q))


def brute_runs(words, min_words, min_periods):
    found = set()
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            run = words[start:end]
            if len(run) >= max(min_words, min_periods * q) and not any(periodic(run, p) for p in range(1, q)):
                found.add((start, len(run), q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=14))
def test_lyndon_lengths(letters):
    ranks = [sorted(set(letters)).index(x) for x in letters]

    def lyndon(word):
        return all(word < word[k:] for k in range(1, len(word)))

    assert P.lyndon_lengths(ranks) == [
        max(n for n in range(1, len(ranks) - i + 1) if lyndon(ranks[i:i + n])) for i in range(len(ranks))]


LOOPED = st.builds(lambda head, loop, n, tail: head + (loop * 60)[:n] + tail,
                   st.lists(st.sampled_from("abc"), max_size=20),
                   st.lists(st.sampled_from("abcde"), min_size=1, max_size=12), st.integers(0, 60),
                   st.lists(st.sampled_from("abc"), max_size=20))


@settings(max_examples=300, deadline=None)
@given(st.lists(LOOPED, max_size=3).map(lambda parts: sum(parts, [])),
       st.sampled_from([(24, 3), (2, 2), (9, 4)]))
def test_runs(words, limits):
    assert [tuple(r) for r in P.find_runs(words, *limits).tolist()] == brute_runs(words, *limits)


def test_collapsing(spark):
    loop = "the cat sat " * 10
    long = " ".join(str(i) for i in range(30_000))
    rows = [(1, f"so\t{loop}down"), (2, None), (3, ""), (4, " \n "), (5, long), (5, long), (6, "a\u00a0b " * 23),
            (7, "a\u00a0b " * 24), (None, "x " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in P.collapse_runs(docs).collect()))
    assert got == sorted([
        (1, [(1, 30, 3)], "so the cat sat down"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], long), (5, [], long),
        (6, [], " ".join(["a\u00a0b"] * 23)), (7, [(0, 24, 1)], "a\u00a0b"), (0, [(0, 50_000, 1)], "x")])
    assert P.collapse_runs(docs.limit(0)).collect() == []


def test_digests_name_the_run_of_most_periods(spark):
    text = "a b " * 13 + "- " + "c d e " * 8 + "- " + "f g " * 13
    row = P.run_digests(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")) \
        .orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 0, 26, 2, 13000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)
