"""Dense, partition-independent row numbering without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the rows are instead range-partitioned on the sort key and sorted within
each partition; ``monotonically_increasing_id`` then encodes (partition, place
in partition).  The encoded frame is written once, so the codes are stored
values; the per-partition row counts (one small row per partition) give each
partition its starting offset, and a broadcast join of those offsets turns the
encoding into a dense index.  The sort key must be unique so that the index
does not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotline.session import stage

_LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_index(
    df: DataFrame,
    order: list[Column],
    name: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name``: the 0-based (or ``start``-based) rank of each row in ``order``.

    ``order`` must be a total order on the rows (a unique key); ties would make
    the result depend on partitioning.
    """
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    encoded = stage(ranged.withColumn("_row_code", F.monotonically_increasing_id()), "numbered")
    coded = encoded.withColumn("_part", F.shiftright("_row_code", _LOCAL_BITS)).withColumn(
        "_local", F.col("_row_code").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One row per non-empty partition; at most the partition count, so the
    # broadcast is bounded by the plan, not by the data.
    sizes = coded.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    ).fillna(0, subset=["_offset"])
    indexed = coded.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint")
    )
    return indexed.drop("_row_code", "_part", "_local", "_offset")
