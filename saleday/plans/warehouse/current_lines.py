"""Deduplicate resent and corrected order lines into one current row per line."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from saleday.functions.clock import business_day, timestamp_literal
from saleday.operators.snapshots import latest_per_key
from saleday.plans.warehouse.arrivals import iter_arrival_batches
from saleday.sources.schemas import ORDER_LINE_KEY, SCHEMAS, VARIANT_KEY
from saleday.sources.scratch import resolve_job_folder, materialize
from saleday.sources.small import collect_distinct_values
from saleday.sources.stored import DatePartitionedTable
from saleday.sources.tables import Source, Tables

# Batch cutoffs fall on the morning after each D-day, the highest-volume day of its month.
BATCH_CUTOFFS = (datetime(2024, 8, 9), datetime(2024, 9, 10), datetime(2024, 10, 11))


def get_latest_lines(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each order line by arrival time."""
    return latest_per_key(deliveries, ORDER_LINE_KEY, "arrived_at")


def get_latest_lines_where(deliveries: DataFrame, condition: Column) -> DataFrame:
    """Return the rows of `get_latest_lines` that match `condition`, with predicate pushdown.

    The condition must never evaluate to null. A corrected line may no longer match it, so the
    non-matching deliveries are checked for later versions, by key only and within the order ID
    range of the matching rows.
    """
    matching = deliveries.filter(condition)
    order_id = col("order_id")
    arrived_at = col("arrived_at")
    min_id, max_id, min_arrival = matching.agg(
        F.min(order_id), F.max(order_id), F.min(arrived_at)
    ).first()
    may_supersede = order_id.between(min_id, max_id) & (
        arrived_at > timestamp_literal(min_arrival)
    )
    candidates_by_key = deliveries.filter(~condition & may_supersede).groupBy(
        *ORDER_LINE_KEY
    )
    return (
        get_latest_lines(matching)
        .join(
            candidates_by_key.agg(F.max(arrived_at).alias("moved_at")),
            ORDER_LINE_KEY,
            "left",
        )
        .filter("moved_at IS NULL OR moved_at < arrived_at")
        .drop("moved_at")
    )


def open_current_lines_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    schema = f"{SCHEMAS['order_item_fact']}, business_day date"
    return DatePartitionedTable(spark, path, schema, "business_day")


def upsert_deliveries(
    table: DatePartitionedTable,
    deliveries: DataFrame,
    metadata: Mapping[str, str] | None = None,
) -> None:
    """Insert new order lines and update existing ones that have a later delivery.

    New lines are appended. Existing lines are matched by key without reading full rows, and only
    partitions with an updated line are rewritten. Batches may arrive out of order or be replayed.
    """
    latest = get_latest_lines(deliveries).withColumn("business_day", business_day())
    if not table.exists():
        table.replace_days([], latest, metadata)
        return

    # Order IDs increase over time, so this range filter lets the scan skip most of a long history.
    min_id, max_id = deliveries.agg(F.min("order_id"), F.max("order_id")).first()
    latest_arrivals = deliveries.groupBy(*ORDER_LINE_KEY).agg(
        F.max("arrived_at").alias("new_arrival")
    )
    matched = materialize(
        table.read()
        .filter(col("order_id").between(min_id, max_id))
        .join(latest_arrivals, ORDER_LINE_KEY)
        .selectExpr(
            *ORDER_LINE_KEY, "business_day", "new_arrival > arrived_at AS is_replaced"
        )
    )
    stale_days = collect_distinct_values(matched.filter("is_replaced"), "business_day")
    unchanged = table.read(stale_days).join(
        matched.filter("is_replaced"), ORDER_LINE_KEY, "left_anti"
    )
    upserts = latest.join(
        matched.filter("NOT is_replaced"), ORDER_LINE_KEY, "left_anti"
    )
    table.replace_days(stale_days, unchanged.unionByName(upserts), metadata)


def order_lines_upsert(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert deliveries into a stored table in batches and return each line's latest version."""
    table = open_current_lines_table(
        spark, resolve_job_folder(spark, "current-order-lines", out_dir)
    )
    orders = Tables(spark, data_dir)["order_item_fact"]
    for metadata, deliveries in iter_arrival_batches(orders, cuts, table):
        upsert_deliveries(table, deliveries, metadata)
    return table.read().select(
        *ORDER_LINE_KEY,
        "shop_id",
        *VARIANT_KEY,
        "create_timestamp",
        "item_amount",
        "gmv",
        "gmv_usd",
        "arrived_at",
    )
