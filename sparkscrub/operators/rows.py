"""Row numbering and ordered samples."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import qcol
from sparkscrub.session import checkpoint_dir


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Global 1-based row number in ``order_by`` order, computed without a single-task window.

    1. Range-partition on the keys plus a per-row tie-breaker, so even one key value
       holding a third of the rows is spread over many partitions, and sort each one.
    2. Checkpoint to the shared folder: partition contents and order are frozen, and the
       lineage is cut, so a lost executor cannot renumber anything.
    3. Count rows per partition (one small job, one row per partition) and turn the
       counts into starting offsets.
    4. Row number = offset of the partition + position within it.

    Rows equal in every key may take either of their numbers.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [qcol(k).asc_nulls_first() for k in order_by]
    salted = df.withColumn("__tie", F.monotonically_increasing_id())
    ranged = salted.repartitionByRange(n, *keys, F.col("__tie")).sortWithinPartitions(*keys, F.col("__tie"))
    frozen = ranged.checkpoint(eager=True)
    sizes = dict(
        (r["pid"], r["n"])
        for r in frozen.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    parts = frozen.rdd.getNumPartitions()
    starts = [0] + list(accumulate(sizes.get(p, 0) for p in range(parts)))[:-1]
    pid = F.spark_partition_id()
    within = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(s).cast("bigint") for s in starts]), pid + 1)
    return frozen.select(*[qcol(c) for c in df.columns], (offset + within + 1).alias(name))


def head_sample(df: DataFrame, n: int = 500, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a cheap, fully determined sample.

    Spark runs this as a top-n on every partition and one small merge.
    """
    keys = [qcol(k) for k in (order_by or df.columns[:1])]
    return df.orderBy(*keys).limit(n)
