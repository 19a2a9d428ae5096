"""Removing runs of lines that already occurred earlier in the corpus.

The method is winnowing over line hashes. A window is a shortest run of lines
with at least ``min_words`` words, taken forwards from each line and backwards
from each line. The smallest line hash of a window is its fingerprint, so two
copies of a long enough run always share fingerprints. Fingerprints found in
one place only are dropped. At the places of the others the match is extended
to the windows on both sides that have equal lines, and every window but the
first of its kind is deleted.

Together the forward and backward windows of a repeated run cover each of its
lines, so a run is deleted whole, however its copies are cut. Nothing is
compared pair by pair: each kind of window has one row that names its first place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import join_documents, keyed, read
from vitrine.session import saved

MIN_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with words: its place, hash and number of words."""
    spaced = F.regexp_replace("text", r"[^\S\n]+", " ")
    hashed = F.transform(F.split(spaced, "\n"), lambda line: F.struct(
        F.xxhash64(F.trim(line)).alias("hash"),
        F.when(F.trim(line) == "", 0).otherwise(
            F.length(F.trim(line)) - F.length(F.replace(F.trim(line), F.lit(" "), F.lit(""))) + 1
        ).cast("long").alias("words")))
    # Only hashes are shuffled. Repeated rows of one document count once.
    per_doc = docs.select("doc", "key", hashed.alias("lines")).groupBy("doc", "key") \
        .agg(F.first("lines").alias("lines"))
    return (per_doc.select("doc", "key", F.posexplode("lines").alias("pos", "line"))
            .select("doc", "key", "pos", "line.hash", "line.words")
            .where("words > 0"))


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from and up to each line."""
    doc = Window.partitionBy("doc", "key")
    lines = lines.withColumn("end", F.sum("words").over(
        doc.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("start", F.col("end") - F.col("words"))

    def run(frame):
        return F.struct(F.min("pos").over(frame).alias("first"),
                        F.max("pos").over(frame).alias("last"),
                        F.sum("words").over(frame).alias("words"),
                        F.min(F.struct("hash", "pos")).over(frame).alias("fingerprint"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"))

    forwards = run(doc.orderBy("start").rangeBetween(0, min_words - 1))
    backwards = run(doc.orderBy("end").rangeBetween(1 - min_words, 0))
    return (lines.select("doc", "key", forwards.alias("forwards"), backwards.alias("backwards"))
            .select("doc", "key", F.explode(F.array_distinct(F.array("forwards", "backwards")))
                    .alias("run"))
            .select("doc", "key", "run.first", "run.last", "run.words", "run.content",
                    F.col("run.fingerprint.hash").alias("fingerprint"),
                    F.col("run.fingerprint.pos").alias("pos"))
            .where(F.col("words") >= min_words).drop("words"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document of ``keyed`` rows, the sorted line numbers (from 0) to delete."""
    windows = saved(_windows(_lines(docs), min_words))
    place = F.struct("doc", "key", "pos")
    repeated = saved(windows.groupBy("fingerprint")
                     .agg(F.min(place).alias("a"), F.max(place).alias("b"))
                     .where(~F.col("a").eqNullSafe(F.col("b"))).select("fingerprint"))
    candidates = windows.join(repeated, "fingerprint", "left_semi")
    span = F.struct("doc", "key", "first", "last")
    kinds = saved(candidates.groupBy("fingerprint", "content")
                  .agg(F.min(span).alias("kept"), F.max(span).alias("other"))
                  .where(~F.col("kept").eqNullSafe(F.col("other"))).drop("other"))
    same = F.col("kept.key").eqNullSafe(F.col("key")) & F.col("kept.doc").eqNullSafe(F.col("doc"))
    # Where a run overlaps its own first copy, that copy stays whole.
    start = F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    return (windows.join(kinds, ["fingerprint", "content"])
            .select("doc", "key", start.alias("first"), "last").where("first <= last")
            .groupBy("doc", "key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
            .select("doc", "key", F.array_sort(F.array_distinct(F.flatten(F.transform(
                "runs", lambda r: F.sequence(r["first"], r["last"]))))).alias("deleted")))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                          text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Every input row, its text without runs of lines seen earlier.

    A run counts from ``min_words`` words, lines are equal if their words are,
    and earlier means a smaller id (null first), or further up in the same text.
    Every row stays, with an empty text if all its lines are repeats; untouched
    texts stay as they are, null ones too. Rows equal in id and text are one
    document and get the same result. Other columns pass through. ``count_col``
    names an extra column for the number of deleted lines.
    """
    rows = keyed(docs, id_col, text_col)
    deleted = repeated_lines(rows, min_words)
    lines, gone = F.split("text", "\n"), F.col("deleted")

    def kept_after(i):
        """The lines between the deleted one before ``i`` and the one at ``i``."""
        start = F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
        stop = F.coalesce(F.get(gone, i), F.size("lines"))
        return F.slice(F.col("lines"), start + 1, stop - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), kept_after)), "\n")
    joined = (join_documents(rows, deleted, "left")
              .select("row", "deleted", F.when(gone.isNotNull(), lines).alias("lines")))
    text = F.when(gone.isNull(), F.col(f"row.`{text_col}`")).otherwise(kept)
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    if count_col:
        columns.append(F.coalesce(F.size(gone), F.lit(0)).alias(count_col))
    return joined.select(*columns)


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """All documents, each without the passages that an earlier one already has."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_col="lines_removed")
