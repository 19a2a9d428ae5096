"""Exact duplicates against plain grouping, and the filters behind them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm import common
from vitrine.llm import exact_dedup as X

COUNTS = st.sampled_from([1, 2, 3, 17, 5000, 10**9])


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 2**14 - 1), COUNTS, max_size=60), st.sampled_from([14, 40, 64]))
def test_filter_keeps_every_count(entries, bits):
    values = np.array(sorted(entries), np.uint64) << np.uint64(bits - 14)
    counts = np.array([entries[k] for k in sorted(entries)], np.int64)
    built = X.QuotientFilter.build(values, counts, bits)
    got = X.QuotientFilter.from_bytes(built.to_bytes()).entries()
    assert got[0].tolist() == values.tolist() and got[1].tolist() == counts.tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 300), COUNTS, max_size=40), min_size=1, max_size=4))
def test_merged_filters_add_their_counts(parts):
    total = defaultdict(int)
    for part in parts:
        for value, count in part.items():
            total[value] += count
    merged = X.merge([X.QuotientFilter.build(np.array(sorted(p), np.uint64),
                                             np.array([p[k] for k in sorted(p)], np.int64), 20)
                      for p in parts], 20).entries()
    assert dict(zip(*(m.tolist() for m in merged), strict=True)) == total


def test_fingerprints_split_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(X, "FINGERPRINTS_PER_RANGE", 16)
    monkeypatch.setattr(X, "ROWS_PER_FILTER", 32)
    values = [-2**63, -2**63, -1, -1, -1, 0, 5, 2**62, 2**62] + [k * 2**53 + 1 for k in range(-300, 300)]
    table = spark.createDataFrame([(v,) for v in values], "p long").repartition(3)
    found = X.repeated_fingerprints(table, len(values))
    assert sorted(r[0] for r in found.collect()) == [-2**63, -1, 2**62]


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_copies_match_grouping_by_text(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(common, "BROADCAST_ROWS", broadcast_rows)
    texts = ["a", "a ", "A", "", None, "é", "é", "x" * 200_000, "x" * 200_000, "x" * 199_999 + "y"]
    rows = [(i, t, "clash") for i, t in enumerate(texts * 3 + ["hot"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    got = [tuple(r) for r in X.exact_duplicates(docs).collect()]
    assert len(got) == len(rows) and set(got) == expected


def test_one_row_stays_where_ids_repeat_or_are_null(spark):
    rows = [(7, "a"), (7, "a"), (3, "a"), (None, "b"), (None, "b"), (None, "c"), (1, "b")]
    got = X.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text_sha256[:4], r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:4], i, i, n) for t, i, n in (("a", 7, 3), ("b", 1, 3), ("c", 0, 1)))


def test_empty_table(spark):
    assert X.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
