"""Row positions that stay distributed when one group is huge.

``row_number()`` over a window puts every row of a group into one task.  One
organization can hold a large share of all personnel rows, so positions over
such groups (and over a whole table) are computed from a range-partitioned
sort instead:

1. sort globally by (group, order); range partitioning splits a hot group
   across many tasks;
2. number rows inside each task (``monotonically_increasing_id`` is
   consecutive within a partition);
3. count rows per (task, group) -- a table of about #groups + #tasks rows --
   and turn the counts into per-group offsets with a small window;
4. join the offsets back: position = offset + index within the task.

The numbered rows are checkpointed before they are counted and joined:
both reads then see the same partition of every row, whatever the range
boundaries a re-run would sample.  The order must be total (end it with a
unique column) so positions are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import materialize


def ordered_position(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: the row's place within its group by ``order``."""
    groups = [F.col(c) for c in group_cols]
    sorted_df = (
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    o = offsets.select([F.col(c).alias("_o" + c) for c in offsets.columns])
    cond = F.col("_pid") == F.col("_o_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col("_o" + c))
    joined = sorted_df.join(o, cond, "inner").drop(*[c for c in o.columns if c not in ("_o_first", "_o_offset")])
    joined = joined.withColumnsRenamed({"_o_first": "_first", "_o_offset": "_offset"})
    return joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_mid", "_first", "_offset"
    )
