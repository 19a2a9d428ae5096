"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / size of the source`` times.
The expected copies are summed up within the source, longest documents first,
a random offset is added, and a document is taken once for each whole number
that its stretch of the sum crosses. With the documents in order of length,
the words taken differ from the target by no more than about the longest one.
Of ``OFFSETS`` random offsets, the one that comes nearest to the target counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import keyed, numbered_documents, read
from vitrine.operators.ranking import with_positions
from vitrine.session import saved

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
OFFSETS = 16


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from rows of ``source``, ``size``.

    Sources take the weights in turn, in code-point order with null last. They
    share the total size by weight. No target exceeds ``max_copies`` times its
    source; what is over is shared again by weight among the others.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    sources = with_positions(totals, [F.col("source").isNull(), F.col("source")]).select(
        "source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    most = F.col("source_size") * max_copies
    full = None
    per_weight = 0.0
    while True:  # each pass caps at least one more source, or is the last
        capped = most <= F.lit(per_weight) * F.col("weight")
        total, over, rest, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight"))),
            F.count_if(capped)).first()
        if count == full or not rest:
            break
        full, per_weight = count, ((total or 0) - (over or 0)) / rest
    return sources.select("source", "source_size",
                          F.least(most.cast("double"), F.lit(per_weight) * F.col("weight"))
                          .alias("target"))


def sample_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES, seed: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: ``doc``, ``key``, ``size``,
    ``source_size``, ``target`` and ``copies``, from 0 to ``max_copies``.

    A size is the number of words, 0 for a null or empty text. A null source is
    a source of its own. A source without words has target 0 and isn't taken.
    Equal rows count one by one. The same rows and seed give the same mix.
    """
    sized = keyed(docs, id_col, text_col).select(
        "doc", "key", F.col(f"row.`{source_col}`").alias("source"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"))
    ranked = with_positions(sized, [F.col("source"), -F.col("size"), F.col("doc"), F.col("key")])
    targets = source_targets(ranked, weights, max_copies)
    starts = ranked.groupBy("source").agg(F.min("position").alias("start"))
    sources = (targets.join(starts, targets["source"].eqNullSafe(starts["source"]))
               .select(targets["source"].alias("of"), "source_size", "target", "start"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    nth = F.col("position") - F.col("start")

    def copies(offset):
        return F.floor((nth + 1) * each + offset) - F.floor(nth * each + offset)

    def joined(sources):
        return ranked.join(sources, ranked["source"].eqNullSafe(sources["of"]))

    # Odd numbers of 2048ths: sums with them never round up to a whole number.
    offsets = [(F.pmod(F.xxhash64("of", F.lit(seed), F.lit(i)), F.lit(1024)) * 2 + 1) / 2048
               for i in range(OFFSETS)]
    tried = joined(sources).groupBy("of", "source_size", "target", "start").agg(F.array_min(F.array(*[
        F.struct(F.abs(F.sum(copies(u) * F.col("size")) - F.col("target")).alias("error"),
                 u.alias("offset")) for u in offsets])).alias("best"))
    return joined(saved(tried)).select("doc", "key", "size", "source_size", "target",
                                       copies(F.col("best.offset")).alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_copies: int = MAX_COPIES, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each input row as often as ``sample_sources`` takes it."""
    rows = keyed(docs, id_col, text_col)
    taken = (sample_sources(docs, weights, max_copies, seed, id_col, text_col, source_col)
             .groupBy("doc", "key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")))
    # Equal rows share their copies as evenly as they go.
    copies = F.floor(F.col("copies") / F.col("rows")) + (
        F.col("nth") <= F.col("copies") % F.col("rows")).cast("int")
    return (numbered_documents(rows, taken).withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def document_mix(spark, folder: str) -> DataFrame:
    """Words that the mix takes from each document, and its source's target."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return sample_sources(docs).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
