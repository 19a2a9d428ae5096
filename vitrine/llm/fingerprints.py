"""Document fingerprints: Merkle trees over sections, paragraphs and their words.

A leaf is the hash of a few words. The hash of a paragraph is made from its
leaves, that of a section from its paragraphs, and the root from the sections.
Equal roots mean equal texts; otherwise the branches that differ show where.

A fingerprint is the root in hex, and for each section a ``;``, each paragraph a
``,`` and each leaf its number of words and the start of its hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import keyed, read

LEAF_WORDS = 8
# A text starts with shorter leaves, so that short texts have several of them too.
FIRST_WORDS, FIRST_LEAF_WORDS = 32, 2
_LEAF_CHARS = 7
_ROOT_CHARS = 32


def _hash(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The fingerprint of a text; an empty one has a single empty leaf.

    Paragraphs are lines. A section ends after an empty line or a paragraph whose
    hash says so, so an insertion doesn't shift the sections behind it.
    """
    out, sections, paragraphs, seen = [";"], [], [], 0
    for line in text.split("\n"):
        words, start, leaves = line.split(" "), 0, []
        out.append(",")
        while start < len(words):
            size = FIRST_LEAF_WORDS if seen + start < FIRST_WORDS else LEAF_WORDS
            part = words[start:start + size]
            leaf = _hash(" ".join(part).encode("utf-8", "surrogatepass"))
            out.append(f"{len(part)}{leaf.hex()[:_LEAF_CHARS - 1]}")
            leaves.append(leaf)
            start += size
        seen += len(words)
        paragraphs.append(_hash(b"".join(leaves)))
        if not line or paragraphs[-1][0] < 32:
            sections.append(_hash(b"".join(paragraphs)))
            paragraphs = []
            out.append(";")
    sections.append(_hash(b"".join(paragraphs)))
    return _hash(b"".join(sections)).hex() + "".join(out)


def _leaves(mark: str) -> Counter:
    body = mark[_ROOT_CHARS:].replace(";", "").replace(",", "")
    return Counter(body[i:i + _LEAF_CHARS] for i in range(0, len(body), _LEAF_CHARS))


def likeness(a: str, b: str) -> float:
    """The share of words under leaves that two fingerprints have in common."""
    if a[:_ROOT_CHARS] == b[:_ROOT_CHARS]:
        return 1.0
    left, right = _leaves(a), _leaves(b)
    common = sum(int(leaf[0]) * n for leaf, n in (left & right).items())
    total = sum(int(leaf[0]) * n for counts in (left, right) for leaf, n in counts.items())
    return 2 * common / total


def changed_paragraphs(a: str, b: str) -> list[int]:
    """The numbers (from 0) of the paragraphs of ``a`` that ``b`` doesn't have.

    Sections that both have are skipped whole.
    """
    if a[:_ROOT_CHARS] == b[:_ROOT_CHARS]:
        return []
    theirs = b[_ROOT_CHARS + 1:].split(";")
    sections, paragraphs = set(theirs), {p for s in theirs for p in s.split(",")[1:]}
    changed, number = [], 0
    for section in a[_ROOT_CHARS + 1:].split(";"):
        branches = section.split(",")[1:]
        if section not in sections:
            changed += [number + i for i, p in enumerate(branches) if p not in paragraphs]
        number += len(branches)
    return changed


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``keyed`` rows arranged so that each is followed by its successor by id.

    Rows are cut into ranges of ids, null ids last. Each range ends with a copy,
    marked ``after``, of the first row of the range behind it; the last one is
    followed by the first. No range spans two partitions.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc", "key", "text").withColumn("_at", F.col("doc").cast("double"))
    cuts = sorted(set(rows.approxQuantile("_at", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_at", outputCol="range", handleInvalid="keep") \
        .transform(rows).drop("_at").fillna(float(len(splits)), "range")
    order = F.struct(F.col("doc").isNull().alias("last"), "doc", "key")
    firsts = [(r["range"], r["first"]) for r in  # one row a range
              placed.groupBy("range").agg(F.min(order).alias("first")).orderBy("range").collect()]
    placed = placed.withColumn("after", F.lit(False))
    if not firsts:
        return placed
    following = placed.sparkSession.createDataFrame(
        [(before, first["doc"], first["key"]) for (before, _), (_, first) in
         zip(firsts, firsts[1:] + firsts[:1], strict=True)],
        f"before double, next_doc {rows.schema['doc'].dataType.simpleString()}, next_key long")
    same = F.col("doc").eqNullSafe(F.col("next_doc")) & (F.col("key") == F.col("next_key"))
    copies = placed.join(F.broadcast(following), same).select(
        "doc", "key", "text", F.col("before").alias("range"), F.lit(True).alias("after"))
    return (placed.unionByName(copies).repartition("range")
            .sortWithinPartitions("range", "after", F.col("doc").isNull(), "doc", "key"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint against that of an edited text and of the next one.

    The edited text has its last quarter replaced by the start of the document
    with the next higher id (after the last: the first). Null texts are empty.
    Rows with equal ids follow each other in a fixed order. Other columns are
    ignored.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # range, id, text and fingerprint of the row before
        for batch in batches:
            out = []
            for at, doc, text, after in zip(batch["range"], batch["doc"], batch["text"],
                                            batch["after"], strict=True):
                mark = fingerprint(text)
                if last and last[0] == at:
                    _, before, old, old_mark = last
                    quarter = len(old) // 4
                    edited = old[:len(old) - quarter] + text[:quarter]
                    edited_mark = fingerprint(edited)
                    out.append((before, len(old),
                                sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                old_mark, edited_mark, likeness(old_mark, edited_mark),
                                likeness(old_mark, mark)))
                last = None if after else (at, doc, text, mark)
            yield pd.DataFrame(out, columns=["doc", "n_chars", "edited_sha256", "fingerprint",
                                             "edited_fingerprint", "near_edited", "near_next"])

    rows = keyed(docs, id_col, text_col)
    # As text, since pandas turns whole numbers with nulls among them into floats.
    named = with_next(rows).withColumn("doc", F.col("doc").cast("string"))
    return named.mapInPandas(
        compare, "doc string, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    ).withColumn("doc", F.col("doc").cast(rows.schema["doc"].dataType)).withColumnRenamed("doc", id_col)


def document_fingerprints(spark, folder: str) -> DataFrame:
    """All documents' fingerprints, tested on an edit and on another document."""
    return compare_with_edits(read(spark, folder, "documents").select("doc_id", "text"))
