"""Exact deduplication through counting quotient filters.

Every partition counts the fingerprints of its texts in quotient filters, one for
each range of fingerprints. A filter keeps a fingerprint's leading bits by place
and only the rest, the remainder, in a slot. The filters of a range hold their
remainders in order, so they merge without loss and in one pass. A text with many
copies takes one entry of each partition's filter, however many they are.

Only texts whose fingerprint has a count above one are compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import hinted, read
from vitrine.session import saved

FINGERPRINTS_PER_RANGE = 1 << 20
ROWS_PER_FILTER = 1 << 20


class QuotientFilter:
    """Fingerprints below 2^``bits`` and their counts.

    Slots hold the remainders of each quotient next to each other and in order (a
    run), at the quotient's own slot or as soon after it as there is room. Three bits
    a slot keep the places: ``occupied`` marks quotients that have a run, ``ends`` the
    last slot of a run, and ``counter`` the slots that hold not a remainder but a
    digit of the count, less one, of the remainder before them.
    """

    def __init__(self, bits: int, quotient_bits: int, slots: np.ndarray, occupied: np.ndarray,
                 ends: np.ndarray, counter: np.ndarray):
        self.bits, self.quotient_bits, self.slots = bits, quotient_bits, slots
        self.occupied, self.ends, self.counter = occupied, ends, counter

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """From distinct fingerprints in ascending order (uint64) and their counts."""
        quotient_bits = min(max(len(fingerprints).bit_length(), 1), bits - 1)
        digit = bits - quotient_bits
        base = np.uint64((1 << digit) - 1)
        left, digits = (counts - 1).astype(np.uint64), []
        while (left > 0).any():
            digits.append((left > 0, left & base))
            left = left >> np.uint64(digit)
        width = 1 + sum((used.astype(np.int64) for used, _ in digits), np.zeros(len(counts), np.int64))
        quotient = (fingerprints >> np.uint64(digit)).astype(np.int64)
        # Each entry starts at its quotient, or where the entries before it end.
        before = np.cumsum(width) - width
        place = np.maximum.accumulate(quotient - before) + before if len(width) else before
        slots = np.zeros(max(1 << quotient_bits, int((place + width).max(initial=0))), np.uint64)
        occupied, ends, counter = (np.zeros(len(slots), bool) for _ in range(3))
        slots[place] = fingerprints & base
        for k, (used, value) in enumerate(digits, start=1):
            slots[place[used] + k] = value[used]
            counter[place[used] + k] = True
        occupied[quotient] = True
        last = np.append(quotient[1:] != quotient[:-1], True)[:len(quotient)]
        ends[(place + width - 1)[last]] = True
        return cls(bits, quotient_bits, slots, occupied, ends, counter)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints in ascending order and their counts."""
        digit = self.bits - self.quotient_bits
        quotients, ends = np.flatnonzero(self.occupied), np.flatnonzero(self.ends)
        # A run starts at its quotient or right behind the run before it.
        starts = np.maximum(quotients, np.append(-1, ends[:-1])[:len(ends)] + 1)
        size = ends - starts + 1
        run = np.repeat(np.arange(len(ends)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + starts[run]
        head = ~self.counter[place]
        fingerprints = (quotients[run[head]].astype(np.uint64) << np.uint64(digit)) | self.slots[place[head]]
        entry = np.cumsum(head) - 1
        nth = np.arange(len(place)) - np.flatnonzero(head)[entry] if len(place) else place
        counts = np.ones(len(fingerprints), np.uint64)
        np.add.at(counts, entry[~head], self.slots[place[~head]] << (
            (nth[~head] - 1) * digit).astype(np.uint64))
        return fingerprints, counts.astype(np.int64)

    def to_bytes(self) -> bytes:
        """Slots in as many whole bytes as a remainder needs, and the packed bits."""
        width = (self.bits - self.quotient_bits + 7) // 8
        head = np.array([self.bits, self.quotient_bits, len(self.slots)], "<i8").tobytes()
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
        return head + slots + b"".join(np.packbits(b).tobytes() for b in (
            self.occupied, self.ends, self.counter))

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, quotient_bits, n = np.frombuffer(data, "<i8", 3).tolist()
        width, packed = (bits - quotient_bits + 7) // 8, (n + 7) // 8
        slots = np.zeros((n, 8), np.uint8)
        slots[:, :width] = np.frombuffer(data, np.uint8, n * width, 24).reshape(n, width)
        marks = [np.unpackbits(np.frombuffer(data, np.uint8, packed, 24 + n * width + k * packed), count=n)
                 .astype(bool) for k in range(3)]
        return cls(bits, quotient_bits, slots.reshape(-1).view("<u8").astype(np.uint64), *marks)


def merge(filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
    """One filter with the fingerprints of all and the sums of their counts."""
    entries = [f.entries() for f in filters]
    fingerprints = np.concatenate([e[0] for e in entries])
    order = np.argsort(fingerprints, kind="stable")  # merges the sorted parts
    fingerprints, counts = fingerprints[order], np.concatenate([e[1] for e in entries])[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[:len(fingerprints)])
    totals = np.add.reduceat(counts, first) if len(first) else counts
    return QuotientFilter.build(fingerprints[first], totals, bits)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values (``print``) that a one-column table of ``rows`` longs has more than once."""
    range_bits = max(math.ceil(math.log2(max(rows, 1) / FINGERPRINTS_PER_RANGE)), 0)
    bits = 64 - range_bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def filters() -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            ranges = (values >> np.uint64(bits)).astype(np.int64) if range_bits else np.zeros(len(values), np.int64)
            cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
            inner = values & np.uint64((1 << bits) - 1)
            return pd.DataFrame({"part": ranges[cuts], "filter": [
                QuotientFilter.build(v, c, bits).to_bytes()
                for v, c in zip(np.split(inner, cuts[1:]), np.split(counts, cuts[1:]), strict=True)]})

        for batch in batches:
            held.append(batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64))
            size += len(batch)
            if size >= ROWS_PER_FILTER:
                yield filters()
                held, size = [], 0
        if size:
            yield filters()

    def repeats(parts: pd.DataFrame) -> pd.DataFrame:
        merged = merge((QuotientFilter.from_bytes(f) for f in parts["filter"]), bits)
        values, counts = merged.entries()
        values = values[counts > 1] | np.uint64(int(parts["part"].iloc[0]) << bits)
        return pd.DataFrame({"print": values.view(np.int64)})

    return (fingerprints.mapInPandas(count, "part long, filter binary")
            .groupBy("part").applyInPandas(repeats, "print long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are duplicates if their texts have the same bytes; a null text counts as an
    empty one. The row with the greatest id of each group is kept (null ids are the
    smallest). If rows of a group agree in that id too, just one of them is kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = saved(docs.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"),
                              F.xxhash64(text).alias("_print"), F.sha2(text, 256).alias("text_sha256")))
    repeated = saved(repeated_fingerprints(light.select("_print"), light.count()))
    n_repeated = repeated.count()
    # Copies meet in the map tasks first, so that a much repeated text isn't shuffled whole.
    texts = docs.select(F.xxhash64(text).alias("print"), text.alias("text")) \
        .join(hinted(repeated, n_repeated), "print", "left_semi").groupBy("print", "text") \
        .agg(F.count("*").alias("copies")).where("copies > 1")
    verified = texts.select(F.col("print").alias("_print"), F.sha2("text", 256).alias("text_sha256"))
    groups = light.join(hinted(repeated.withColumnRenamed("print", "_print"), n_repeated), "_print", "left_semi") \
        .groupBy("_print", "text_sha256") \
        .agg(F.max(F.struct(F.col(id_col).alias("id"), "_row")).alias("_keep"), F.count("*").alias("_size"))
    groups = saved(groups.join(verified, ["_print", "text_sha256"]))
    single = F.col("_keep").isNull()
    return light.join(hinted(groups, n_repeated), ["_print", "text_sha256"], "left").select(
        id_col, F.when(single, F.col(id_col)).otherwise(F.col("_keep.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("_keep._row") == F.col("_row"))).alias("kept"), "text_sha256")


def document_copies(spark, folder: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return exact_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
