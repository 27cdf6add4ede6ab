"""Inspect a DataFrame's query plan and size estimates. PySpark has no public API for this."""

from pyspark.sql import DataFrame

# Maximum uncompressed table size, as a multiple of the broadcast threshold.
_MAX_EXPANSION_FACTOR = 16


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's estimate from file sizes. It overestimates after filters, aggregates and joins."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def largest_input_bytes(df: DataFrame) -> int:
    inputs = _get_optimized_plan(df).collectLeaves()
    return max(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's spark.sql.autoBroadcastJoinThreshold.

    That bounds their compressed size, and repetitive rows compress to almost nothing. So unless
    they are far below it, they are also counted, which bounds their size in memory.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    compressed_bytes = estimated_bytes(df)
    if compressed_bytes * _MAX_EXPANSION_FACTOR <= threshold:
        return True
    row_bytes = df._jdf.schema().defaultSize()
    return (
        compressed_bytes <= threshold
        and df.count() * row_bytes <= threshold * _MAX_EXPANSION_FACTOR
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame is a file scan with no filter, join or shuffle."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"
