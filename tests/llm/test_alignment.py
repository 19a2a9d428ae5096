"""The alignment of near duplicates against a plain dynamic program."""

import random

import numpy as np

from vitrine.llm.near_dups import SIMILARITY, binned, shingles, similarity, sketch


def plain_similarity(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
    return row[-1] / (len(a) + len(b) - row[-1])


def edited_pairs(seed=3, number=400):
    """Pairs with few and many distinct shingles, the second with some edits."""
    rng = np.random.default_rng(seed)
    for _ in range(number):
        values = rng.integers(0, 2**64, rng.choice([1, 2, 5, 200]), np.uint64)
        a = rng.choice(values, rng.integers(1, 90))
        b = a.copy()
        for _ in range(rng.integers(0, 9)):
            at = rng.integers(0, len(b) + 1)
            b = np.insert(b, at, rng.choice(values)) if rng.random() < 0.5 else np.delete(b, at - 1)
            b = b if len(b) else a.copy()
        yield a, b


def test_alignment_decides_like_the_plain_program():
    for a, b in edited_pairs():
        expected = plain_similarity(a.tolist(), b.tolist())
        assert (similarity(a, b) >= SIMILARITY) == (expected >= SIMILARITY)


def test_bins_never_rule_out_similar_texts():
    for a, b in edited_pairs(seed=4):
        x, y = (np.frombuffer(binned(s), np.uint8).astype(int) for s in (a, b))
        if plain_similarity(a.tolist(), b.tolist()) >= SIMILARITY:
            most = (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
            assert abs(x - y).sum() <= most


def test_similar_short_texts_share_an_entry():
    rng = random.Random(6)
    texts = []
    for length in range(5, 21):
        for vocabulary in (2, 4, 1000):
            words = [f"w{rng.randrange(vocabulary)}" for _ in range(length)]
            if vocabulary == 4:
                words = (words[:4] * 5)[:length]  # a phrase said again and again
            texts += [words, words[1:], words[:-1], words[2:], words[1:-1], ["new", *words],
                      [*words, "new"], ["new", *words[1:]], ["new", *words[:-1]]]
    found = [shingles(" ".join(words)) for words in texts if 5 <= len(words) <= 20]
    entries = [set(sketch(x).tolist()) for x in found]
    similar = 0
    for i, a in enumerate(found):
        for j in range(i):
            if plain_similarity(a.tolist(), found[j].tolist()) >= SIMILARITY:
                similar += 1
                assert entries[i] & entries[j]
    assert similar > 500
