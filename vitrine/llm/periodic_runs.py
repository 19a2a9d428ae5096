"""Finding stretches of text that repeat one phrase over and over.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that no neighbouring word extends. Generators stuck in a loop, broken
scrapers and padded pages leave such runs behind; all but the first period of
each can be dropped.

Every run holds its period's Lyndon rotation, as the longest Lyndon word that
starts there under some order of the words or under its reverse. So two Lyndon
arrays name all roots that runs can have. They come from the first phase of
Baier's suffix sorter, which moves each suffix behind its group until the group's
common prefix is the suffix's longest Lyndon prefix. How far a root's period holds
to both sides is a longest common extension, found for all roots at once by
bisection over prefix hashes.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 24
MIN_PERIODS = 3
RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"
# Two primes below 2^31 with a base each: products fit into 64 bits.
HASHES = ((2147483647, 1103515245), (2147483629, 1664525013))


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    ``ranks`` are the letters, numbered 0, 1, ... in their order without gaps.
    Groups of suffixes are handled from the greatest down. Each suffix of a group
    looks for the nearest place to its left that is still in a lower group. Such a
    place takes the group's prefix behind its own, as often as it was found, and
    moves to a new group right above the one it leaves.
    """
    count = max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(count)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group = list(ranks)
    size = [1] * count
    below = list(range(-1, count - 1))
    above = list(range(1, count + 1))
    lower = list(range(-1, len(ranks) - 1))  # where to look next, left of a handled place
    handled = bytearray(len(ranks))
    lengths = [0] * len(ranks)
    current = count - 1
    while current >= 0:
        suffixes = [i for i in members[current] if group[i] == current]
        members[current] = []
        width = size[current]
        for i in suffixes:
            handled[i] = 1
            lengths[i] = width
        found: dict[int, int] = {}
        for i in suffixes:
            j = lower[i]
            while j >= 0 and handled[j]:
                j = lower[j]
            while i >= 0 and handled[i]:  # shorten the way for later searches
                lower[i], i = j, lower[i]
            if j >= 0:
                found[j] = found.get(j, 0) + 1
        moves = defaultdict(list)
        for j, times in found.items():
            moves[times, group[j]].append(j)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, upper = len(size), above[old]
            size.append(size[old] + times * width)
            members.append(moves[times, old])
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper < len(below):
                below[upper] = new
        current = below[current]
    return lengths


class Extensions:
    """How many words agree from two places on, forwards or backwards."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.sums, self.powers = [], []
        for prime, base in HASHES:
            powers = np.ones(1, np.uint64)
            step = np.uint64(base)
            while len(powers) <= self.n:
                powers = np.concatenate([powers, powers * step % np.uint64(prime)])
                step = step * step % np.uint64(prime)
            terms = (words.astype(np.uint64) + np.uint64(1)) * powers[:self.n] % np.uint64(prime)
            self.sums.append(np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
                             % np.uint64(prime))
            self.powers.append(powers)

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` on equal those from ``b`` > ``a`` on."""
        same = np.ones(len(a), bool)
        for (prime, _), sums, powers in zip(HASHES, self.sums, self.powers, strict=True):
            p = np.uint64(prime)
            first = (sums[a + length] + p - sums[a]) % p * powers[b - a] % p
            same &= first == (sums[b + length] + p - sums[b]) % p
        return same

    def _longest(self, most: np.ndarray, equal) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = equal(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._longest(self.n - b, lambda size: self._equal(a, b, size))

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same for the words before both places."""
        return self._longest(a, lambda size: self._equal(a - size, b - size, size))


def runs_of(words: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``min_words`` words and
    ``min_periods`` periods, by start, then period."""
    _, ranks = np.unique(words, return_inverse=True)
    places = np.arange(len(words))
    roots = []
    for order in (ranks, ranks.max(initial=0) - ranks):
        roots.append(np.stack([places, np.array(lyndon_lengths(order.tolist()), np.int64)], 1))
    start, period = np.unique(np.concatenate(roots), axis=0).T
    inside = start + period < len(words)
    start, period = start[inside], period[inside]
    extensions = Extensions(ranks)
    left = extensions.backwards(start, start + period)
    length = left + period + extensions.forwards(start, start + period)
    found = np.stack([start - left, length, period], 1)
    found = np.unique(found[length >= np.maximum(min_words, min_periods * period)], axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repetitive_parts(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """Parts [start, end) of a text that hold all its runs.

    A run of n words and period q has n - q - k + 1 places where k words equal those
    one period on. With k a third of ``min_words``, every k words of a run occur
    once more in it, so a run can't reach over k words that are unique. Parts are
    cut again at what is unique in them until nothing changes.
    """
    gram = max(min_words // 3, 1)
    if min_periods < 3 or min_words < 3:
        return [(0, len(words))]
    weights = np.random.default_rng(7).integers(1, 2**63, gram, np.uint64) | np.uint64(1)
    hashes = sum((words[k:len(words) - gram + 1 + k].astype(np.uint64) + np.uint64(1)) * weights[k]
                 for k in range(gram)) if len(words) >= min_words else np.zeros(0, np.uint64)
    parts, done = [(0, len(hashes))], []
    while parts:
        low, high = parts.pop()
        if high - low + gram - 1 < min_words:
            continue
        _, place, count = np.unique(hashes[low:high], return_inverse=True, return_counts=True)
        single = np.flatnonzero(count[place] == 1)
        if not len(single):
            done.append((low, high + gram - 1))
            continue
        cuts = np.concatenate([[-1], single, [high - low]])
        wide = np.flatnonzero(np.diff(cuts) > 1)
        parts += [(low + int(cuts[i]) + 1, low + int(cuts[i + 1])) for i in wide]
    return sorted(done)


def find_runs(words: list[str], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of a text, as ``runs_of`` gives them."""
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for low, high in repetitive_parts(ids, min_words, min_periods):
        found.append(runs_of(ids[low:high], min_words, min_periods) + [low, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words without those that a run holds after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(depth[:-1]) == 0
    return " ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs",
                  collapsed_col: str = "collapsed", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """The input rows with the runs of each text and the text without repeats.

    ``runs_col`` is an array of (start, length, period) in words from 0, by start,
    then period, of at least ``min_words`` words and ``min_periods`` (2 or more)
    periods. ``collapsed_col`` holds the kept words with one space between them.
    Both replace columns of those names. A null or empty text has no runs and
    collapses to an empty one. Rows are independent of each other, so repeated
    rows give repeated results and an empty table an empty one.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    @F.pandas_udf(RUNS_TYPE)
    def collapse(texts: pd.Series) -> pd.DataFrame:
        runs, kept = [], []
        for text in texts:
            words = WORD.findall(text or "")
            found = find_runs(words, min_words, min_periods)
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found.tolist()])
            kept.append(collapsed(words, found))
        return pd.DataFrame({"runs": runs, "text": kept})

    # One call a row, although two columns are taken from its result.
    found = docs.withColumn("_found", collapse(F.col(text_col)))
    return found.withColumns({runs_col: F.col("_found.runs"), collapsed_col: F.col("_found.text")}) \
        .drop("_found")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the one of most periods (ties: the
    first, then the shortest period), and digests of all runs and of the kept text."""
    found = collapse_runs(docs.select(id_col, text_col), text_col)
    top = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("_top", top).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("_top.length * 1000 div _top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
