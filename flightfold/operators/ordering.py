"""Dense row positions over a distributed ordering, without funnelling rows into one task.

A global ``row_number()`` window without a partition moves every row into one task. Here
the rows are range-partitioned on the ordering instead (a distributed sort), each partition
is numbered locally, and the partitions' sizes (one small row per partition) give each one
its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number within a partition here


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Number rows by their current partition and order; ``df`` is checkpointed first.

    The checkpoint pins the partitioning and the order inside each partition, so the
    partition sizes and the local numbers are computed on the same rows.
    """
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)
    return (
        tagged.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_part", "_mid", "_offset")
    )


def with_sorted_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be total (end with a unique column) for the positions to be stable.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return _numbered(ranged, name)


def with_file_position(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the single file it was read from.

    ``df`` must come straight from a reader of one file: Spark splits a file into ordered
    chunks and reads each chunk in order, so partition and local order follow the file.
    """
    return _numbered(df, name)
