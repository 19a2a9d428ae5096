"""Line and near-duplicate removal against brute-force versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import line_dedup, near_dups

SCHEMA = "doc_id long, text string, key string, hash int, row int"


def rows(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in texts], schema)


def without_repeats(texts, least):
    """Deletes every window of enough words that occurred earlier, line by line."""
    seen, out = {}, []
    docs = [(i, (t or "").split("\n")) for i, t in texts]
    spans = []
    for i, lines in docs:
        full = [n for n, line in enumerate(lines) if line.split()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                part = full[a:b + 1]
                words = [len(lines[n].split()) for n in part]
                if sum(words) >= least and min(sum(words[1:]), sum(words[:-1])) < least:
                    spans.append((tuple(" ".join(lines[n].split()) for n in part), i, part[0], part[-1]))
    for content, i, first, last in sorted(spans, key=lambda s: s[1:]):
        seen.setdefault(content, (i, first, last))
    gone = set()
    for content, i, first, last in spans:
        at = seen[content]
        if at != (i, first, last):
            start = max(first, at[2] + 1) if at[0] == i else first
            gone |= {(i, n) for n in range(start, last + 1)}
    for i, lines in docs:
        out.append((i, "\n".join(x for n, x in enumerate(lines) if (i, n) not in gone)))
    return out


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(3)
    pool = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randint(1, 5))) for _ in range(9)]
    texts = [(i, "\n".join(rng.choice([*pool, ""]) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    got = line_dedup.remove_repeated_lines(rows(spark, texts), min_words=8)
    assert got.columns == ["doc_id", "text", "key", "hash", "row"]
    assert sorted((r.doc_id, r.text) for r in got.collect()) == without_repeats(texts, 8)


def test_line_dedup_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [(1, f"a\n{passage}"), (2, f"{passage}\nb"), (3, None), (4, ""), (None, passage), (2, f"{passage}\nb")]
    got = line_dedup.remove_repeated_lines(rows(spark, texts), count_col="n").collect()
    found = sorted(((r.doc_id is None, r.doc_id, r.text, r.n) for r in got), key=str)
    # The null id comes first, so its copy of the passage stays.
    assert found == sorted([(False, 1, "a", 1), (False, 2, "b", 1), (False, 2, "b", 1), (False, 3, None, 0),
                            (False, 4, "", 0), (True, None, passage, 0)], key=str)
    assert line_dedup.remove_repeated_lines(rows(spark, [])).count() == 0


def aligned(a, b):
    """Similarity by the full table of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b):
            corner, row[j + 1] = row[j + 1], corner + 1 if x == y else max(row[j + 1], row[j])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_banded_alignment_is_exact_above_the_threshold():
    rng = random.Random(1)
    for _ in range(400):
        values = rng.choice([3, 40, 2000])
        a = [rng.randrange(values) for _ in range(rng.randint(1, 80))]
        b = [x for x in a if rng.random() > 0.05]
        b = (b[3:] + b[:3] if rng.random() < 0.2 else b) or [1]
        exact = aligned(a, b)
        found = near_dups.similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert (found >= 0.8) == (exact >= 0.8)
        assert exact < 0.8 or abs(found - exact) < 1e-12


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        words = [f"g{rng.randrange(3000)}" for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 8)):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    marks = [near_dups.shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:  # spreads the smallest id along all links
        for i in range(len(texts)):
            for j in range(i):
                if near_dups.similarity(marks[i], marks[j]) >= 0.8:
                    parent[i] = parent[j] = min(parent[i], parent[j])
        if all(parent[p] == p for p in parent):
            break
    got = near_dups.near_duplicates(rows(spark, list(enumerate(texts)))).collect()
    assert {r.doc: r.class_id for r in got} == dict(enumerate(parent))


def test_near_duplicates_odd_rows(spark):
    texts = [(5, "one two"), (3, "one two"), (3, "one two"), (7, None), (6, ""), (None, "alone"), (9, "x " * 4000)]
    docs = rows(spark, texts)
    got = sorted(((r.doc, r.class_id) for r in near_dups.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (7, 6), (6, 6), (None, None), (9, 9)], key=str)
    kept = near_dups.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 6, 9, None]
    assert near_dups.drop_near_duplicates(rows(spark, [])).count() == 0


def test_unrelated_texts_stay_under_null_and_repeated_ids(spark):
    texts = [(None, "red apples"), (None, "red  apples"), (None, "green pears"), (None, None),
             (4, "blue plums"), (4, "white grapes"), (4, "white grapes"), (6, "white  grapes")]
    kept = near_dups.drop_near_duplicates(rows(spark, texts)).collect()
    found = sorted((" ".join((r.text or "").split()), r.doc_id) for r in kept)
    assert found == [("", None), ("blue plums", 4), ("green pears", None), ("red apples", None),
                     ("white grapes", 4)]


@pytest.mark.parametrize("broadcast_rows", [near_dups.BROADCAST_ROWS, 0])
def test_crowded_buckets(spark, monkeypatch, broadcast_rows):
    """A passage in many unlike texts makes no pairs of them; near copies of one text stay together."""
    monkeypatch.setattr(near_dups, "BROADCAST_ROWS", broadcast_rows)
    compared = []
    candidates = near_dups._candidates

    def counted(members, leaders):
        led = leaders.select("entry", F.col("root").alias("led"))
        compared.append(members.join(led, "entry").where("root != led").count())
        return candidates(members, leaders)

    monkeypatch.setattr(near_dups, "_candidates", counted)
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage, base, rows = words(80), words(400), {}
    for i in range(300):
        rows[i] = words(25) + passage + words(25)
    for i in range(300, 600):  # four words of 400 changed: 0.9 of the base's shingles, 0.82 of another copy's
        copy = list(base)
        for at in rng.sample(range(400), 4):
            copy[at] = f"x{i}-{at}"
        rows[i] = copy
    for i in range(600, 700):  # little but the passage
        rows[i] = passage + words(3)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], "doc_id long, text string")
    got = {r.doc: r.class_id for r in near_dups.near_duplicates(docs).collect()}
    assert all(got[i] == i for i in range(300))
    assert {got[i] for i in range(300, 600)} == {300} and {got[i] for i in range(600, 700)} == {600}
    assert sum(compared) < 100 * len(rows)


def test_entries_of_one_text_are_not_stored(spark, monkeypatch):
    """Texts that crowd in a few entries don't make the tables hold every entry of every text."""
    sizes, stored = [], near_dups.stored

    def counted(df):
        sizes.append((out := stored(df)).count())
        return out

    monkeypatch.setattr(near_dups, "stored", counted)
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage = words(80)
    texts = [(passage if i < 70 else words(80)) + words(3) for i in range(400)]
    docs = rows(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    got = {r.doc: r.class_id for r in near_dups.near_duplicates(docs).collect()}
    assert got == {i: 0 if i < 70 else i for i in range(400)}
    assert max(sizes) < 330 * near_dups.SKETCH_ENTRIES
