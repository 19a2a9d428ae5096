"""Near-duplicate documents by Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred so far. For each of several hash functions, the sketch takes
the few shingles with the smallest hashes and keeps them in the order of the
text. Two texts agree in such an entry the more often, the fewer edits lie
between them. Texts that agree in an entry share a bucket and are candidates.
Short texts have too few shingles in common for that, so their entries take fewer
and disregard the order.
Unlike texts can meet in a bucket because of one passage that many texts hold. The
texts of crowded buckets are therefore sketched again with their common shingles
last in every order, so that they meet by what sets them apart.
Counts of their shingles in a few bins rule most unlike pairs out for certain; a
banded alignment of the shingles decides on the rest.

No bucket is expanded into all its pairs. In each round a bucket names a few
leaders, who are aligned with its members of other classes. Classes are then
merged, and rounds go on until each bucket has one class or all its members
have led. Thus no candidate link between classes is left out, and large groups
of copies, which merge in the first round, cost one alignment a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from vitrine.llm.common import BROADCAST_ROWS, hinted, keyed, numbered_documents, read
from vitrine.session import stored

SIMILARITY = 0.8
SHINGLE_WORDS = 5
SKETCH_ENTRIES = 48
ENTRY_SHINGLES = 7
SHORT_SHINGLES = 32  # texts of up to so many shingles are short
SHORT_ENTRY_SHINGLES = 4  # similar texts of fewer shingles have all in common
CROWDED = 64  # texts in a bucket; a shingle that more of these texts hold is common
BINS = 256
LEADERS = 512  # a bucket, in the second round; each later one has eight times as many
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, (2, SKETCH_ENTRIES), np.uint64) * 2 + 1


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the text's runs of ``words`` words, in order.

    A shorter text has one shingle of all its words, an empty one none.
    """
    tokens = text.split()
    ids: dict[str, int] = {}
    places = np.fromiter((ids.setdefault(t, len(ids)) for t in tokens), np.int64, len(tokens))
    if not len(places):
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(list(ids), object), categorize=False)[places]
    size = min(words, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _labelled(hashes: np.ndarray) -> np.ndarray:
    """Mixes into each hash how often it occurred before."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    nth = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.r_[starts, len(hashes)]))
    out = np.empty_like(hashes)
    out[order] = ordered + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return out


def order_minhash(labelled: np.ndarray, most: int = ENTRY_SHINGLES, ordered: bool = True,
                  last: np.ndarray | None = None) -> np.ndarray:
    """One number per hash function: its ``most`` smallest labelled shingles, in text
    order or, if not ``ordered``, as a set. Those marked in ``last`` come after all others."""
    size = min(most, len(labelled))
    out = np.arange(SKETCH_ENTRIES, dtype=np.uint64) + np.uint64(0 if ordered else SKETCH_ENTRIES)
    at_once = max(1, 2_000_000 // max(1, len(labelled)))  # bounds the memory of long texts
    for i in range(0, SKETCH_ENTRIES if size else 0, at_once):
        some = slice(i, i + at_once)
        mixed = labelled * _MULTIPLIERS[0, some, None]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MULTIPLIERS[1, some, None]
        if last is not None:
            mixed = (mixed >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63))
        smallest = np.sort(np.argpartition(mixed, size - 1, axis=1)[:, :size], axis=1)
        taken = labelled[smallest] if ordered else np.sort(labelled[smallest], axis=1)
        for column in taken.T:
            out[some] = (out[some] ^ column) * np.uint64(0x9E3779B97F4A7C15)
            out[some] ^= out[some] >> np.uint64(31)
    return out


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The entries by which a text finds its near duplicates."""
    return _entries(_labelled(hashes))


def _entries(labelled: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    """The sketch of labelled shingles.

    Two short texts meet in entries for short texts. A text that is similar to a
    longer one has at least ``SIMILARITY`` times as many shingles, so only from
    there on does a text need the other entries.
    """
    parts = []
    if len(labelled) <= SHORT_SHINGLES:
        parts.append(order_minhash(labelled, SHORT_ENTRY_SHINGLES, ordered=False, last=last))
    if len(labelled) >= int(SHORT_SHINGLES * SIMILARITY):
        parts.append(order_minhash(labelled, last=last))
    return np.concatenate(parts)


def binned(hashes: np.ndarray) -> bytes:
    """How many shingles fall in each of BINS bins, 255 standing for more."""
    counts = np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=BINS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _mask(places: list[int], length: int) -> int:
    """A number whose bits are set at ``places``."""
    bits = np.zeros(length, np.uint8)
    bits[places] = 1
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles as a share of all: common / (len(a) + len(b) - common).

    ``common`` is the longest common subsequence. At ``least`` or more, texts
    differ in so few shingles that the alignment can't leave a narrow diagonal
    band; only the band is computed, and results below ``least`` may be too low.
    """
    n, m = len(a), len(b)
    if not n or not m:
        return float(n == m)
    if min(n, m) < least * max(n, m):
        return 0.0
    if n == m and (a == b).all():
        return 1.0
    # Shingles labelled by occurrence: no alignment has more in common than these.
    _, in_a, in_b = np.intersect1d(_labelled(a), _labelled(b), assume_unique=True,
                                   return_indices=True)
    if len(in_a) * (1 + least) < least * (n + m) - 1e-9:
        return 0.0
    if (np.diff(in_b[np.argsort(in_a)]) > 0).all():  # nothing has moved
        return len(in_a) / (n + m - len(in_a))
    band = int((n + m) * (1 - least) / (1 + least)) + 1
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b.tolist()):
        places.setdefault(x, []).append(j)
    # Looking up each place of a frequent shingle would take quadratic time.
    frequent = {x: _mask(at, m) for x, at in places.items() if len(at) > m ** 0.5}
    # A zero bit marks a column where the common subsequence grows. Columns
    # that the band has left are settled, so they are counted and dropped.
    row, low, width, common = (1 << min(m, band + 1)) - 1, 0, min(m, band + 1), 0
    for i, x in enumerate(a.tolist()):
        if i + band + 1 > low + width and low + width < m:
            grow = min(m, i + 2 * band + 1) - low - width
            row |= ((1 << grow) - 1) << width
            width += grow
        if i - band > low + 2 * band:
            drop = i - band - low
            common += drop - (row & ((1 << drop) - 1)).bit_count()
            row, low, width = row >> drop, low + drop, width - drop
        hits = (frequent[x] >> low) & ((1 << width) - 1) if x in frequent else 0
        for j in () if x in frequent else places.get(x, ()):
            if abs(i - j) <= band:
                hits |= 1 << (j - low)
        if hits:
            match = row & hits
            row = ((row + match) | (row & ~hits)) & ((1 << width) - 1)
    common += width - row.bit_count()
    return common / (n + m - common)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"key": batch["key"], "size": [len(x) for x in found],
                            "bins": [binned(x) for x in found],
                            "sketch": [sketch(x).view(np.int64) for x in found]})


@F.pandas_udf(LongType())
def _least_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """At least so many shingles are in one text only: the bins' differences."""
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, BINS) for s in (a, b))
    return pd.Series((np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64))


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    found = {text: shingles(text) for text in {*a, *b}}
    out = [similarity(found[x], found[y]) >= SIMILARITY for x, y in zip(a, b, strict=True)]
    return pd.Series(out, dtype=bool)


def connected(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key it is linked to in any way.

    ``links`` holds pairs ``a``, ``b``. Each pass links the neighbours of a node to
    the smallest of them, which halves long chains, until nothing changes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        moved = (both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
        edges = stored(moved.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                   F.least("a", "b").alias("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("root"))
        before = now


def _label_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"key": batch["key"], "labelled": [
            _labelled(shingles(t)).view(np.int64) for t in batch["text"]]})


def _sketch_again(few: np.ndarray | None):
    """Sketches with the common shingles last: ``few``, or else those in column ``common``."""
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, labelled, common in zip(batch["key"], batch["labelled"], batch["common"], strict=True):
                last = np.isin(labelled, few if few is not None else common if common is not None else [])
                out.append((key, int((~last).sum()), len(last), _entries(
                    np.asarray(labelled).view(np.uint64), last).view(np.int64)))
            yield pd.DataFrame(out, columns=["key", "other", "size", "sketch"])

    return sketches


def _uncrowded(entries: DataFrame, crowded: DataFrame, rows: DataFrame) -> DataFrame:
    """``entry``, ``key`` and ``other`` with the texts of ``crowded`` entries dealt anew. Rows may repeat.

    Only texts that hold nothing but common shingles still crowd. Texts with little else,
    such as those of a large group of near copies, can be similar by their common part
    alone. They also stay together in the old entry, as a single bucket: who is similar to
    any of them is so to the one with the fewest ``other`` shingles, so one leader will do.
    """
    held = stored(entries.join(crowded, "entry", "left_semi"))
    texts = stored(_texts(rows, held).mapInPandas(_label_texts, "key long, labelled array<long>"))
    each = texts.select("key", F.explode("labelled").alias("shingle"))
    common = stored(each.groupBy("shingle").count().where(F.col("count") > CROWDED).select("shingle"))
    if common.count() <= BROADCAST_ROWS:
        few, asked = common.toArrow()["shingle"].to_numpy(), texts.withColumn("common", F.lit(None).cast("array<long>"))
    else:
        lists = each.join(common, "shingle", "left_semi").groupBy("key").agg(F.collect_list("shingle").alias("common"))
        few, asked = None, texts.join(lists, "key", "left").select("key", "labelled", "common")
    again = stored(asked.mapInPandas(_sketch_again(few), "key long, other long, size long, sketch array<long>"))
    dealt = again.select(F.explode("sketch").alias("entry"), "key")
    together = held.join(again.where(F.col("other") <= (1 - SIMILARITY) * F.col("size")).select("key", "other"), "key")
    return (entries.join(crowded, "entry", "left_anti").select("entry", "key").union(dealt)
            .withColumn("other", F.lit(None).cast("long"))
            .union(together.select(F.xxhash64("entry").alias("entry"), "key", "other")))


def _buckets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``entry``, ``key`` and ``other`` (null but in single buckets) of texts that share a
    sketch entry; ``key``, ``size`` and ``bins`` of all texts.

    Few entries are shared. The others move only to be counted and to be compared, as two numbers each.
    """
    rows = rows.where("text != ''").select("key", "text")
    sketches = stored(rows.mapInPandas(
        _sketches, "key long, size long, bins binary, sketch array<long>")
        .dropDuplicates(["key"]))
    entries = sketches.select(F.explode(F.array_distinct("sketch")).alias("entry"), "key")
    crowded = stored(entries.groupBy("entry").count().where(F.col("count") > CROWDED).select("entry"))
    number = crowded.count()
    dealt = (_uncrowded(entries, hinted(crowded, number), rows) if number
             else entries.withColumn("other", F.lit(None).cast("long")))
    entry = Window.partitionBy("entry")
    shared = F.min("key").over(entry) != F.max("key").over(entry)
    return (stored(dealt.withColumn("shared", shared).where("shared").drop("shared").distinct()),
            sketches.select("key", "size", "bins"))


def _texts(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``key`` and ``text`` of each key in ``found``. Texts of other keys, and copies, don't move
    while the keys are few."""
    keys = stored(found.select("key").distinct())
    return (rows.select("key", "text").dropDuplicates(["key"])
            .join(hinted(keys, keys.count()), "key", "left_semi"))


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar enough."""
    number = pairs.count()
    with_b = hinted(pairs, number).join(texts.toDF("b", "text_b"), "b")
    with_a = texts.toDF("a", "text_a").join(hinted(pairs.select("a"), number), "a", "left_semi")
    return (with_b.join(with_a, "a")
            .where(_similar("text_a", "text_b")).select("a", "b"))


def _candidates(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of a leader and a member of its bucket in another class,
    without those whose sizes or bins already show that they aren't similar."""
    led = leaders.withColumnsRenamed({"key": "leader", "root": "led_root", "size": "led_size",
                                      "bins": "led_bins"}).drop("other")
    small, large = F.least("size", "led_size"), F.greatest("size", "led_size")
    most = (small + large) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (members.join(led, "entry").where("root != led_root")
            .where(small >= large * SIMILARITY - 1e-6)
            .where(_least_difference("bins", "led_bins") <= most)
            .select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b"))
            .distinct())


def _leaders(buckets: DataFrame, led: DataFrame, number: int) -> DataFrame:
    """Up to ``number`` members a bucket that haven't led yet and aren't in the
    bucket's largest class. Single buckets have had theirs."""
    buckets = buckets.where("other is null")
    largest = stored(buckets.groupBy("entry", "root").count().groupBy("entry")
                    .agg(F.max(F.struct("count", "root")).alias("largest"),
                         F.count("*").alias("classes"))
                    .where("classes > 1").select("entry", F.col("largest.root").alias("largest")))
    order = Window.partitionBy("entry").orderBy("key")
    return (buckets.join(largest, "entry").where("root != largest")
            .join(led, ["entry", "key"], "left_anti")
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= number)
            .select(buckets.columns))


def _classes(rows: DataFrame) -> DataFrame:
    """``key`` and ``root`` of the texts that have near duplicates."""
    buckets, measures = _buckets(rows)
    texts = stored(_texts(rows, buckets))
    measures = stored(measures.join(texts.select("key"), "key", "left_semi"))
    members = buckets.withColumn("root", F.col("key"))
    first = buckets.groupBy("entry").agg(F.min(F.struct("other", "key")).alias("first")).select("entry", "first.key")
    leaders = stored(members.join(first, ["entry", "key"], "left_semi"))
    classes = tested = led = None
    number = LEADERS
    while True:
        # Bins are wide: only those of buckets with a leader move.
        asked = members.join(leaders.select("entry").distinct(), "entry", "left_semi")
        pairs = _candidates(asked.join(measures, "key"), leaders.join(measures, "key"))
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        found = stored(_aligned(pairs, texts))
        if classes is None:
            classes = stored(connected(found))
        elif not found.isEmpty():
            classes = stored(connected(found.union(classes.toDF("a", "b"))))
        tested = pairs if tested is None else tested.union(pairs)
        now_led = leaders.select("entry", "key")
        led = now_led if led is None else led.union(now_led)
        members = (buckets.join(classes, "key", "left")
                   .withColumn("root", F.coalesce("root", "key")).select(members.columns))
        leaders = stored(_leaders(members, led, number))
        if leaders.isEmpty():
            return classes
        number *= 8


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``key``, ``root`` and ``class_id`` of every row. ``root`` is the key
    that names the class of all documents linked by a chain of near duplicates;
    ``class_id`` is their smallest id, which other classes share if ids repeat.

    Near duplicates have at least 0.8 of their five-word shingles in common, in
    the same order. Texts of fewer words match if all their words do. Null and
    empty texts are equal to each other. A class whose ids are all null has a
    null id. Repeated rows stay repeated; other columns are ignored. Texts count
    as equal if their 64-bit hashes are.
    """
    rows = keyed(docs, id_col, text_col)
    firsts = stored(rows.groupBy("key").agg(F.min("doc").alias("doc")))
    classes = _classes(rows)
    rooted = stored(firsts.join(classes, "key", "left")
                   .select("key", "doc", F.coalesce("root", "key").alias("root")))
    ids = stored(rooted.groupBy("root").agg(F.min("doc").alias("class_id")))
    named = stored(rooted.join(ids, "root").select("key", "root", "class_id"))
    return rows.select("doc", "key").join(named, "key").select("doc", "key", "root", "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The input rows with one document of each class of near duplicates: that
    with the smallest id (null only if there is no other), once if repeated."""
    rows = keyed(docs, id_col, text_col)
    kept = (near_duplicates(docs, id_col, text_col).where(F.col("doc").eqNullSafe(F.col("class_id")))
            .groupBy("root").agg(F.min("class_id").alias("doc"), F.min("key").alias("key")).drop("root"))
    return numbered_documents(rows, kept).where("nth = 1").select("row.*")


def document_classes(spark, folder: str) -> DataFrame:
    """Every document with the id of its class of near duplicates."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(F.col("doc").alias("doc_id"), "class_id")
