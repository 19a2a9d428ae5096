"""Packing tokenised documents into as few fixed-length sequences as possible.

The method is linear grouping. Long pieces are put in groups of equal number by
length and rounded up to the longest of their group, which leaves few sizes.
For these, a linear program over configurations (how many pieces of each size
share a sequence) says how often to use each. Actual pieces take the places of
the rounded ones, and short pieces go where they fit best.

Pieces of equal length are interchangeable, so all of this works on the number
of pieces of each length: one row for each of at most ``capacity`` lengths
reaches the driver. The plan goes back as runs of equal sequences, and each
piece finds its place in it by its rank among all pieces in order of length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import keyed, read
from vitrine.llm.tokens import token_ids
from vitrine.operators.ranking import with_positions
from vitrine.session import saved

CAPACITY = 2048
GROUPS = 48
SHORT = 4  # pieces up to this fraction of a sequence are short
END_ID = 0


def _fullest(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The configuration of the greatest worth that fits, by dynamic programming."""
    best, taken = np.zeros(capacity + 1), []
    for size, value in zip(sizes, worth, strict=True):
        grown, count = best.copy(), np.zeros(capacity + 1, np.int64)
        for n in range(1, capacity // size + 1):
            tried = best[:capacity + 1 - n * size] + n * value
            better = tried > grown[n * size:] + 1e-12
            grown[n * size:][better], count[n * size:][better] = tried[better], n
        best = grown
        taken.append(count)
    counts, left = np.zeros(len(sizes), np.int64), capacity
    for i in reversed(range(len(sizes))):
        counts[i] = taken[i][left]
        left -= counts[i] * sizes[i]
    return best[capacity], counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                   passes: int = 3000) -> list[tuple[int, np.ndarray]]:
    """How often (whole numbers, rounded down) to use which configuration.

    Column generation: prices from the current basis, the best new configuration
    at these prices, exchange, until none saves anything. Each pass has a valid
    solution, so stopping after ``passes`` only costs a little room.
    """
    basis = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(basis)
    for _ in range(passes):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, column = _fullest(sizes, np.maximum(prices, 0), capacity)
        if worth <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * change, 0)
        used[out], basis[:, out] = ratios[out], column
    return [(int(n + 1e-6), basis[:, i].round().astype(int)) for i, n in enumerate(used) if n >= 1]


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Runs (number of sequences, lengths in each) that hold all pieces.

    ``counts[n]`` is the number of pieces of length ``n``.
    """
    left = counts.astype(np.int64).copy()
    open_runs = defaultdict(list)  # by free room

    def add(number: int, lengths: tuple[int, ...]) -> None:
        if number:
            open_runs[capacity - sum(lengths)].append((number, lengths))

    add(int(left[capacity]), (capacity,))
    left[capacity] = 0
    long = np.arange(capacity // SHORT + 1, capacity)
    total = int(left[long].sum())
    if total:
        # Group g holds the pieces with ranks from bounds[g] up, by length.
        ends = np.cumsum(left[long])
        groups = np.unique(np.searchsorted(ends, np.arange(1, GROUPS + 1) * total / GROUPS))
        sizes = long[groups]
        demand = np.diff(np.r_[0, ends[groups]])
        lows = np.r_[long[0], sizes[:-1] + 1]
        for number, config in configurations(sizes, demand, capacity):
            slots = [g for g, n in enumerate(config) for _ in range(n)][::-1]
            while number:
                lengths, need = [], defaultdict(int)
                for i, g in enumerate(slots):
                    # The longest piece left in the slot's group; in the last
                    # slot, the longest that fits into what rounding has left.
                    most = sizes[g] if i + 1 < len(slots) else capacity - sum(lengths)
                    have = [n for n in range(most, lows[g] - 1, -1) if left[n] > need.get(n, 0)]
                    if not have:
                        break
                    lengths.append(int(have[0]))
                    need[have[0]] += 1
                if len(lengths) < len(slots):
                    break
                run = min(number, *(int(left[n]) // k for n, k in need.items()))
                for n, k in need.items():
                    left[n] -= run * k
                add(run, tuple(lengths))
                number -= run

    for length in range(capacity - 1, 0, -1):  # best fit, longest first
        number = int(left[length])
        while number:
            room = min((r for r, runs in open_runs.items() if r >= length and runs), default=None)
            if room is None:
                each = min(capacity // length, number)
                add(number // each, (length,) * each)
                number %= each
                continue
            have, lengths = open_runs[room].pop()
            each = min(room // length, number)
            run = min(have, number // each)
            add(have - run, lengths)
            add(run, lengths + (length,) * each)
            number -= run * each
    return [run for runs in open_runs.values() for run in runs]


def _places(runs: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, ...]:
    """For stretches of ranks by length: first rank, its sequence, the offset."""
    stretches, sequence = [], 0
    for number, lengths in runs:
        offset = 0
        for length in lengths:
            stretches.append((length, number, sequence, offset))
            offset += length
        sequence += number
    length, number, first, offset = np.array(sorted(stretches), np.int64).reshape(-1, 4).T
    return np.cumsum(number) - number, first, offset


def tokenised_pieces(rows: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc``, ``piece``, ``start``, ``length``, ``ids_crc32`` of ``keyed`` rows.

    A document's ids end with END_ID. Only a document longer than ``capacity`` is
    cut; its first piece takes what the full ones leave.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*token_ids(ranks_path, text), END_ID], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    out.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop])))
            found = pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids_crc32"])
            found.insert(0, "doc", batch["doc"].to_numpy()[found.pop("row")])
            yield found

    # Ids as text: pandas turns whole numbers with nulls among them into floats.
    return rows.select(F.col("doc").cast("string"), "text").mapInPandas(
        cut, "doc string, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A null or empty text is a document of END_ID only. Every row is packed, so a
    repeated row takes room each time. Other columns are ignored.
    """
    pieces = saved(tokenised_pieces(keyed(docs, id_col, text_col), ranks_path, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most capacity rows
        counts[length] = number
    firsts, sequences, offsets = _places(plan(counts, capacity))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("position").to_numpy() - 1
            at = np.searchsorted(firsts, rank, "right") - 1
            yield batch.assign(sequence_id=sequences[at] + rank - firsts[at], offset=offsets[at])

    ranked = with_positions(pieces, ["length", "doc", "piece"]).drop("group_size")
    ranked = ranked.select(*pieces.columns, "position")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")
    return packed.withColumn("doc", F.col("doc").cast(docs.schema[id_col].dataType)) \
        .withColumnRenamed("doc", id_col)


def packed_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of CAPACITY tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read(spark, folder, "documents").select("doc_id", "text"), ranks)
