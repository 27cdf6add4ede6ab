"""Merge, split and join closed intervals of days or seconds by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    expr,
    inline,
    lead,
    lit,
    struct,
)

from saleday.functions.logic import flag


def merge_intervals(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or start at most `max_gap` after another's end.

    All intervals for a key go into one window partition, so callers should pre-aggregate to one
    row per day or time slot. The number of days or slots then bounds the partition size.
    """
    window = Window.partitionBy(*key_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", flag(col(start_col) > prev_max_end + max_gap))
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*key_cols, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_run")
    )


def split_overlapping_ranges(
    intervals: DataFrame, key_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Split overlapping ranges (first_day, last_day) at their boundaries into disjoint segments.

    Each segment has `weight_cols` summed over the ranges that cover it, and `covered_until`, the
    latest end date of those ranges. Cost scales with the number of ranges, not their lengths.
    """
    start_event = struct(col("first_day").alias("_day"), lit(1).alias("_step"))
    end_event = struct(date_add("last_day", 1).alias("_day"), lit(-1).alias("_step"))
    step = col("_step")
    boundaries = (
        intervals.select("*", inline(array(start_event, end_event)))
        .groupBy(*key_cols, "_day")
        .agg(
            F.sum(step).alias("_step"),
            F.max("last_day").alias("last_day"),
            *[F.sum(step * col(name)).alias(name) for name in weight_cols],
        )
    )
    running_window = Window.partitionBy(*key_cols).orderBy("_day")
    segments = boundaries.select(
        *key_cols,
        col("_day").alias("first_day"),
        date_sub(lead("_day").over(running_window), 1).alias("last_day"),
        F.max("last_day").over(running_window).alias("covered_until"),
        *[
            F.sum(name).over(running_window).alias(name)
            for name in ["_step", *weight_cols]
        ],
    )
    return segments.filter(step > 0).drop("_step")


def join_ranges_to_days(
    ranges: DataFrame, days: DataFrame, key_col: str, day_col: str, how: str
) -> DataFrame:
    """Join disjoint ranges (first_day, last_day) to same-key rows whose `day_col` is in range.

    `days` must have one row per key and day. The number of calendar days then bounds the rows per
    key on both sides of the join, and the cost does not depend on range length.
    """
    days = days.withColumnRenamed(key_col, "_key")
    join_condition = expr(
        f"{key_col} = _key AND {day_col} BETWEEN first_day AND last_day"
    )
    return ranges.join(days, join_condition, how).drop("_key")
