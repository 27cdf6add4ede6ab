"""Stockout periods and estimated lost sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
)

from saleday.functions.catalogue import is_active
from saleday.functions.clock import business_day
from saleday.functions.logic import holds
from saleday.functions.measures import (
    MONEY_SUM,
    sum_money,
    ratio_to_positive_base,
    null_unless,
    zero_if_null,
)
from saleday.operators.joins import lookup
from saleday.operators.partitions import estimate_num_partitions
from saleday.operators.rows import union_by_name
from saleday.plans.warehouse.current_lines import get_latest_lines
from saleday.sources.schemas import ORDER_LINE_KEY, VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

BASELINE_DAYS = 28

_ROWS_PER_TASK = 1_000_000


def _repartition_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the row count."""
    return df.repartition(
        estimate_num_partitions(df.sparkSession, df.count(), _ROWS_PER_TASK), *key_cols
    )


def _build_variant_days(tables: Tables) -> DataFrame:
    """Return status, stock, `gmv_usd` and platform-wide GMV (`platform_usd`) per variant and day.

    `day` counts days since the Unix epoch, as range windows need a numeric ordering column. This
    lets all steps share one sort.
    """
    lines = get_latest_lines(
        _repartition_by_key(tables["order_item_fact"], ORDER_LINE_KEY)
    )
    epoch_day = unix_date(business_day()).alias("day")
    sales = materialize(
        lines.groupBy(*VARIANT_KEY, epoch_day).agg(
            sum_money("gmv_usd").alias("gmv_usd")
        )
    )
    platform_sales = sales.groupBy("day").agg(
        sum_money("gmv_usd").alias("platform_usd")
    )

    def load_states(table_name: str, priority: int) -> DataFrame:
        state = struct(lit(priority).alias("authority"), "model_status", "model_stock")
        snapshots = tables[table_name].withColumn("day", unix_date("grass_date"))
        return snapshots.select(*VARIANT_KEY, "day", state.alias("state"))

    # This aggregation and all windows share one shuffle; a variant has at most three rows per day.
    variant_days = (
        _repartition_by_key(
            union_by_name(
                load_states("model_history", 0), load_states("model_dim", 1), sales
            ),
            VARIANT_KEY,
        )
        .groupBy(*VARIANT_KEY, "day")
        .agg(F.max("state").alias("state"), sum_money("gmv_usd").alias("gmv_usd"))
        .select(*VARIANT_KEY, "day", "state.*", "gmv_usd")
    )
    return lookup(variant_days, platform_sales, ["day"], spread_by=VARIANT_KEY).fillna(
        0, ["platform_usd"]
    )


def stockout_lost_sales(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each period in which an active variant was out of stock, with estimated lost sales.

    The variant's share of platform GMV on its in-stock days in the preceding four weeks is applied
    to platform GMV during the stockout. Stock is recorded at end of day, so the first day of a
    stockout has no lost sales.
    """
    variant_window = Window.partitionBy(*VARIANT_KEY).orderBy("day")
    next_day_window = variant_window.rangeBetween(1, 1)

    def aggregate_over_baseline(agg_expr: Column) -> Column:
        """Subtract two running totals to avoid recomputing a sliding frame for every row."""
        total_at_end, total_before_start = (
            zero_if_null(
                agg_expr.over(
                    variant_window.rangeBetween(Window.unboundedPreceding, -1 - days)
                )
            )
            for days in (0, BASELINE_DAYS)
        )
        return total_at_end - total_before_start

    is_in_stock = is_active() & (col("model_stock") > 0)
    baseline = struct(
        aggregate_over_baseline(count_if(is_in_stock)).cast("int").alias("days"),
        aggregate_over_baseline(F.sum(null_unless("gmv_usd", is_in_stock)))
        .cast(MONEY_SUM)
        .alias("usd"),
        aggregate_over_baseline(F.sum(null_unless("platform_usd", is_in_stock))).alias(
            "platform_usd"
        ),
    )
    return (
        _build_variant_days(Tables(spark, data_dir))
        .withColumns(
            {
                "base": baseline,
                "is_restocked": holds(F.max("model_stock").over(next_day_window) > 0),
            }
        )
        .filter(is_active() & (col("model_stock") <= 0))
        .withColumn("spell", col("day") - row_number().over(variant_window))
        .groupBy(*VARIANT_KEY, "spell")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_day"),
            date_from_unix_date(F.max("day")).alias("last_day"),
            max_by("is_restocked", "day").alias("is_restocked"),
            min_by("base", "day").alias("base"),
            (F.sum("platform_usd") - min_by("platform_usd", "day")).alias("missed_usd"),
        )
        .select(
            *VARIANT_KEY,
            "first_day",
            "last_day",
            "is_restocked",
            col("base.days").alias("base_days"),
            col("base.usd").alias("base_usd"),
            (
                col("base.usd")
                * ratio_to_positive_base("missed_usd", "base.platform_usd")
            ).alias("lost_usd"),
        )
    )
