"""Streaming deduplication and validation of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnan, lit

from saleday.functions.clock import business_day
from saleday.functions.measures import total
from saleday.operators.intervals import split_overlapping_ranges, join_ranges_to_days
from saleday.operators.joins import lookup
from saleday.plans.history.penalties import get_penalty_ranges
from saleday.plans.warehouse.current_lines import get_latest_lines
from saleday.sources.schemas import DELIVERY_SCHEMA, ORDER_LINE_KEY
from saleday.sources.scratch import materialize
from saleday.sources.small import collect_distinct_values
from saleday.sources.stored import BatchId, BucketedTable, DatePartitionedTable
from saleday.sources.tables import Tables
from saleday.streaming.job import StreamJob


def _filter_to_batch_orders(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored lines whose order ID appears in the batch."""
    order_ids_df = materialize(batch_df.select("order_id").distinct())
    # Order IDs increase over time, so a range filter lets the scan skip most historical data.
    min_id, max_id = order_ids_df.agg(F.min("order_id"), F.max("order_id")).first()
    in_range_df = stored_df.filter(col("order_id").between(min_id, max_id))
    return lookup(
        in_range_df, order_ids_df, ["order_id"], spread_by=["line_no"], how="left_semi"
    )


class DistinctDeliveries(StreamJob):
    """Deduplicates deliveries, dropping duplicate and resent rows but keeping corrections.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every order line
    ever seen. Instead, each batch is deduplicated against the output table. A duplicate has the
    same business day as its original, so only the partitions for the batch's days are read.
    """

    def __init__(self, tables: Tables, out_dir: str):
        super().__init__(tables, out_dir)
        schema = f"{DELIVERY_SCHEMA}, business_day date"
        self._deliveries = DatePartitionedTable(
            self.spark, f"{out_dir}/deliveries", schema, "business_day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("arrived_at").withColumn("business_day", business_day())

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        combined_df = batch_df.withColumn("was_passed_on", lit(False))
        if self._deliveries.exists():
            stored_df = self._deliveries.read(
                collect_distinct_values(batch_df, "business_day")
            )
            emitted_df = _filter_to_batch_orders(stored_df, batch_df).withColumn(
                "was_passed_on", lit(True)
            )
            combined_df = emitted_df.unionByName(combined_df)
        deduped_df = combined_df.groupBy(*batch_df.columns).agg(
            bool_or("was_passed_on").alias("is_known")
        )
        self._deliveries.append(deduped_df.filter("NOT is_known"), batch_id)

    def result(self) -> DataFrame:
        return self._deliveries.read().drop("business_day")


class IncompleteOrders(StreamJob):
    """Tracks orders that appear to have missing or extra lines.

    The report counts orders by summing line fractions, which should total 1 per order. Only the
    latest delivery of each line is used, and an order is removed from the result once complete.
    """

    SCHEMA = """
        order_id bigint, lines bigint, highest_line_no int, fraction_sum double,
        last_arrival timestamp_ntz"""
    LINE_SCHEMA = (
        "order_id bigint, line_no int, order_fraction double, arrived_at timestamp_ntz"
    )
    TOLERANCE = 1e-6

    # Order IDs increase over time, so bucketing by ID range limits each batch to a few buckets.
    IDS_PER_RUN = 2**22

    def __init__(self, tables: Tables, out_dir: str, num_buckets: int = 1024):
        super().__init__(tables, out_dir)
        bucket_spec = [
            "order_id"
        ], f"pmod(order_id DIV {self.IDS_PER_RUN}, {num_buckets})"
        self._lines = BucketedTable(
            self.spark, f"{out_dir}/lines", self.LINE_SCHEMA, *bucket_spec
        )
        self._incomplete = BucketedTable(
            self.spark, f"{out_dir}/orders", self.SCHEMA, *bucket_spec
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ORDER_LINE_KEY, "order_fraction", "arrived_at")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        order_ids_df = materialize(batch_df.select("order_id").distinct())
        lines_df = materialize(
            get_latest_lines(self._lines.rows_of(order_ids_df).unionByName(batch_df))
        )
        self._lines.upsert(lines_df, order_ids_df, batch_id)

        orders_df = lines_df.groupBy("order_id").agg(
            count("*").alias("lines"),
            F.max("line_no").alias("highest_line_no"),
            total("order_fraction", ~isnan("order_fraction")).alias("fraction_sum"),
            F.max("arrived_at").alias("last_arrival"),
        )
        incomplete_df = orders_df.filter(
            F.abs(col("fraction_sum") - 1) > self.TOLERANCE
        )
        self._incomplete.upsert(incomplete_df, order_ids_df, batch_id)

    def result(self) -> DataFrame:
        return self._incomplete.read()


class PenalisedShopSales(StreamJob):
    """Emits alerts for incoming order lines sold while the shop was under a penalty.

    Uses all parseable penalties, not just each shop's latest. Overlaps produce a single alert.
    """

    SCHEMA = """
        order_id bigint, line_no int, shop_id bigint, item_id bigint, business_day date,
        gmv_usd decimal(18,4), penalties bigint, penalty_until date"""

    def __init__(self, tables: Tables, out_dir: str):
        super().__init__(tables, out_dir)
        penalty_ranges_df = split_overlapping_ranges(
            get_penalty_ranges(tables["shop_penalty"]), ["shop_id"], ["penalties"]
        )
        self._stretches = materialize(penalty_ranges_df)
        self._alerts = DatePartitionedTable(
            self.spark, f"{out_dir}/alerts", self.SCHEMA, "business_day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = business_day().alias("business_day")
        return stream_df.select(*ORDER_LINE_KEY, "shop_id", "item_id", day, "gmv_usd")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        join_keys = ["shop_id", "business_day"]
        penalty_days_df = join_ranges_to_days(
            self._stretches,
            batch_df.select(join_keys).distinct(),
            *join_keys,
            how="inner",
        )
        alerts_df = lookup(
            batch_df, penalty_days_df, join_keys, spread_by=ORDER_LINE_KEY, how="inner"
        )
        self._alerts.append(
            alerts_df.withColumnRenamed("covered_until", "penalty_until"), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
