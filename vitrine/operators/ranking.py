"""Exact positions in a total order, computed without a single-task window.

``Window.orderBy`` without a partition moves every row into one task. Here
rows are range-partitioned on the order keys and sorted inside each range;
the ranges are counted, the counts turned into offsets, and every row gets
offset of its range + its place inside the range. Only one row per range ever
reaches a single task.

Range boundaries are sampled, so the ranged rows are written to the shared
checkpoint folder: a re-run after a lost executor reads the same ranges
instead of sampling new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

_PART = "_range"
_LOCAL = "_local"


def _keys(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in order]


def with_positions(df: DataFrame, order: Sequence[str | Column],
                   group: str | None = None, num_ranges: int | None = None,
                   position: str = "position", size: str = "group_size") -> DataFrame:
    """Add the 1-based ``position`` of each row in ascending ``order``.

    ``order`` must be a total order on the rows (end it with a unique key).
    With ``group``, positions restart at 1 in each group and ``size`` holds
    the group's row count; without it ``size`` is the total row count. The
    group column leads the sort, so a group's rows are contiguous and a hot
    group is still split over many ranges. Groups are few (one row each is
    broadcast).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = ([F.col(group)] if group else []) + _keys(order)
    if num_ranges is None:
        num_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (df.repartitionByRange(num_ranges, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), 33))
              .checkpoint(eager=True))

    # Row counts per range (and per group inside a range): one row each.
    count_keys = [_PART] + ([group] if group else [])
    counts = ranged.groupBy(*count_keys).agg(F.count(F.lit(1)).alias("_n"),
                                             F.min(_LOCAL).alias("_first"))
    before = Window.orderBy(*[F.col(k) for k in ([group] if group else [])], F.col(_PART)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    if group:
        in_group = Window.partitionBy(group).orderBy(_PART).rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = counts.select(
            *count_keys, "_first",
            F.coalesce(F.sum("_n").over(in_group), F.lit(0)).alias("_offset"),
            F.sum("_n").over(Window.partitionBy(group)).alias(size))
    else:
        offsets = counts.select(
            *count_keys, "_first",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
            F.sum("_n").over(Window.partitionBy()).alias(size))
    # The offsets table has one row per range (and group): bounded by
    # num_ranges times the number of groups.
    out = ranged.join(F.broadcast(offsets), count_keys)
    return (out.withColumn(position, F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1)
            .drop(_PART, _LOCAL, "_offset", "_first"))
