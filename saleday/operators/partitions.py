"""Partition sizing for stages whose memory use depends on row count."""

from math import ceil

from pyspark.sql import SparkSession

# Minimum fraction of a full task that justifies an extra partition for an idle core.
_MIN_SHARE = 0.01


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that limits each task to roughly `rows_per_task` rows.

    Adaptive query execution uses compressed shuffle bytes, a poor measure for rows that compress
    well or are exploded later, and it never exceeds spark.sql.shuffle.partitions.
    The result is at least two, because Spark drops the partitioning key for a single partition.
    """
    full_tasks = row_count / rows_per_task
    usable_cores = min(
        spark.sparkContext.defaultParallelism, ceil(full_tasks / _MIN_SHARE)
    )
    return max(ceil(full_tasks), usable_cores, 2)
