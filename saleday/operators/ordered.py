"""Order-dependent operators that avoid sorting an entire group in a single task.

Each operator splits the sort range into blocks and processes them in parallel. Only one summary
row per block goes through the group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    last,
    lit,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    when,
)

from saleday.sources.scratch import materialize
from saleday.sources.small import collect_small, create_local_df

# Log-scale bands of width 1/256. Each spans 0.4%, and about 17,000 cover all monetary values.
_BANDS_PER_LOG_UNIT = 256


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median`, `lowest`, `highest` and `row_count` of `value_col` per key.

    The lower median is the smallest value with at least half of the rows at or below it. It is
    computed in two passes: find the log-scale band that contains it, then rank within that band.
    Keys and values must be non-null.
    """
    double_value = col(value_col).cast("double")
    band = floor(
        signum(double_value) * log1p(F.abs(double_value)) * _BANDS_PER_LOG_UNIT
    )
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    counts = materialize(counts).withColumn("_band", band)

    band_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_median = "2 * _below < row_count AND 2 * (_below + _rows) >= row_count"
    median_bands = (
        counts.groupBy(*keys, "_band")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min(value_col).alias("_min"),
            F.max(value_col).alias("_max"),
        )
        .withColumns(
            {
                "lowest": F.min("_min").over(group_window),
                "highest": F.max("_max").over(group_window),
                "row_count": F.sum("_rows").over(group_window),
                "_below": F.sum("_rows").over(band_window) - col("_rows"),
            }
        )
        .filter(contains_median)
        .drop("_rows")
    )
    value_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        counts.join(median_bands, [*keys, "_band"])
        .withColumn(
            "_below", col("_below") + F.sum("_rows").over(value_window) - col("_rows")
        )
        .filter(contains_median)
        .select(*keys, col(value_col).alias("median"), "lowest", "highest", "row_count")
    )


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block: int,
) -> DataFrame:
    """Add `value_col` from the latest quote with the same key and a strictly earlier `time_col`.

    `quotes` must have one non-null value per key and time. Keys and times must be non-null.
    `block` is the time span covered by each window partition.
    """
    events = df.withColumn("_is_quote", lit(False)).unionByName(
        quotes.withColumn("_is_quote", lit(True)), allowMissingColumns=True
    )
    events = materialize(events).withColumn("_block", floor(col(time_col) / block))

    def previous_non_null(window) -> Column:
        return last(value_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    opening_values = (
        events.groupBy(*keys, "_block")
        .agg(max_by(value_col, when(col("_is_quote"), col(time_col))).alias(value_col))
        .withColumn(
            "_opening", previous_non_null(Window.partitionBy(*keys).orderBy("_block"))
        )
        .drop(value_col)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col, "_is_quote")
    return (
        events.withColumn(value_col, previous_non_null(block_window))
        .filter("NOT _is_quote")
        .join(opening_values, [*keys, "_block"])
        .select(*df.columns, coalesce(value_col, "_opening").alias(value_col))
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add a global row number (`place`) and the `running_total` and `grand_total` of `value_col`.

    Values must be non-null and `order_by` must have no ties. The input is range-partitioned and
    materialized to keep block boundaries stable. The driver collects one subtotal per partition.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks = materialize(partitioned)
    subtotals = blocks.groupBy("_block").agg(
        F.count("*"), F.sum(value_col).alias("_sum")
    )

    offsets, rows_before, sum_before = [], 0, 0
    for block, count, subtotal in sorted(collect_small(subtotals)):
        offsets.append((block, rows_before, sum_before))
        rows_before, sum_before = rows_before + count, sum_before + subtotal
    sum_type = subtotals.schema["_sum"].dataType.simpleString()
    offsets_df = create_local_df(
        df.sparkSession,
        [(*offset, sum_before) for offset in offsets],
        f"_block int, _rows_before bigint, _sum_before {sum_type}, grand_total {sum_type}",
    )

    block_window = Window.partitionBy("_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return blocks.join(broadcast(offsets_df), "_block").select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(block_window)).alias("place"),
        (col("_sum_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `place`.

    Spark limits each group to `n` rows per task before the shuffle, as long as `n` is within
    spark.sql.optimizer.windowGroupLimitThreshold.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
