"""Streaming sales metrics. Each micro-batch is pre-aggregated, then merged with stored totals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, pmod

from saleday import defaults
from saleday.functions.clock import (
    SECONDS_PER_DAY,
    to_business_seconds,
    seconds_to_timestamp,
)
from saleday.functions.measures import (
    line_count_and_gmv_aggs,
    line_count_and_gmv_rollup_aggs,
    total,
)
from saleday.functions.orders import is_flash_sale
from saleday.operators.intervals import merge_intervals
from saleday.operators.joins import lookup
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.figures import DAY_TYPE_SUMS
from saleday.plans.report.promotions import exclusive_entries
from saleday.plans.report.sales import aggregate_day_type_sums
from saleday.plans.report.shops import special_days
from saleday.plans.report.tiers import shop_tiers
from saleday.sources.schemas import ORDER_LINE_KEY, VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.stored import BatchId, BucketedTable, hash_bucket_expr
from saleday.sources.tables import Tables
from saleday.streaming.job import StreamJob, upsert_aggregates


class DayTypePerformance(StreamJob):
    """Incrementally updates the report's 18 day-type sums per variant as order lines arrive.

    The calendar and reference tables are snapshotted when the job is created.
    """

    def __init__(
        self,
        tables: Tables,
        out_dir: str,
        campaign_date: date = defaults.CAMPAIGN_DATE,
        num_buckets: int = defaults.VARIANT_BUCKETS,
    ):
        super().__init__(tables, out_dir)
        self._campaign = Calendar(tables).campaign(campaign_date)
        tables.keep(exclusive_entries, special_days, shop_tiers)
        metrics_ddl = ", ".join(
            f"{metric.name} {metric.type}" for metric in DAY_TYPE_SUMS
        )
        schema = f"item_id bigint, model_id bigint, {metrics_ddl}"
        bucket_expr = hash_bucket_expr(VARIANT_KEY, num_buckets)
        self._variants = BucketedTable(
            self.spark, f"{out_dir}/variants", schema, VARIANT_KEY, bucket_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unused_cols = ["item_price_pp", "rebate_amt", "gmv", "arrived_at"]
        return stream_df.filter(self._campaign.order_in_window()).drop(*unused_cols)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        sums_df = aggregate_day_type_sums(batch_df, self.tables, self._campaign)
        upsert_aggregates(
            self._variants,
            sums_df,
            VARIANT_KEY,
            [metric.over_parts() for metric in DAY_TYPE_SUMS],
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._variants.read()


class CategorySlidingSales(StreamJob):
    """Aggregates sales by main category in 1-hour business-time windows with a 15-minute slide."""

    SCHEMA = """
        window_start timestamp_ntz, main_category string, lines bigint, flash_lines bigint,
        gmv_usd decimal(28,4)"""
    WINDOW_SECONDS = 3600
    SLIDE_SECONDS = 900

    def __init__(
        self, tables: Tables, out_dir: str, catalogue_day: date = defaults.CATALOGUE_DAY
    ):
        super().__init__(tables, out_dir)
        self._categories = materialize(get_variant_categories(tables, catalogue_day))
        key_cols = ["window_start"]
        bucket_expr = "unix_date(date(window_start))"
        self._windows = BucketedTable(
            self.spark, f"{out_dir}/windows", self.SCHEMA, key_cols, bucket_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *ORDER_LINE_KEY,
            *VARIANT_KEY,
            "create_timestamp",
            "flash_sale_type_id",
            "gmv_usd",
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        slide_start = to_business_seconds() - pmod(
            to_business_seconds(), self.SLIDE_SECONDS
        )
        slide_totals_df = (
            lookup(batch_df, self._categories, VARIANT_KEY, spread_by=ORDER_LINE_KEY)
            .groupBy("main_category", slide_start.alias("slide"))
            .agg(
                *line_count_and_gmv_aggs(),
                count_if(is_flash_sale()).alias("flash_lines"),
            )
        )
        window = F.window(
            seconds_to_timestamp(col("slide")),
            f"{self.WINDOW_SECONDS} seconds",
            f"{self.SLIDE_SECONDS} seconds",
        )
        agg_exprs = [
            *line_count_and_gmv_rollup_aggs(),
            total("flash_lines").alias("flash_lines"),
        ]
        windows_df = slide_totals_df.withColumn("window_start", window["start"]).drop(
            "slide"
        )
        upsert_aggregates(
            self._windows,
            windows_df,
            ["window_start", "main_category"],
            agg_exprs,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._windows.read()


class FlashBursts(StreamJob):
    """Sessionizes each item's flash-sale lines into bursts separated by gaps of over 30 minutes.

    Stored bursts are partitioned by week and split at week boundaries, so a batch reads only the
    affected weeks. If a late line closes the gap between two stored bursts, they are merged.
    """

    SCHEMA = """
        item_id bigint, first_timestamp bigint, last_timestamp bigint, lines bigint,
        quantity bigint, gmv_usd decimal(28,4)"""
    MAX_PAUSE_SECONDS = 1800
    WEEK_SECONDS = 7 * SECONDS_PER_DAY

    def __init__(self, tables: Tables, out_dir: str):
        super().__init__(tables, out_dir)
        schema = f"{self.SCHEMA}, week bigint"
        key_cols = ["item_id", "week"]
        self._bursts = BucketedTable(
            self.spark, f"{out_dir}/bursts", schema, key_cols, "week"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_flash_sale()).select(
            "item_id", "create_timestamp", "item_amount", "gmv_usd"
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Pre-aggregate into time slots the size of the maximum gap. Lines in the same slot always
        # share a burst, so even the best-selling item is reduced to 48 rows per day.
        event_time = col("create_timestamp")
        slot = floor(event_time / self.MAX_PAUSE_SECONDS).alias("slot")
        slot_totals_df = materialize(
            batch_df.groupBy("item_id", self._week(event_time).alias("week"), slot).agg(
                F.min(event_time).alias("first_timestamp"),
                F.max(event_time).alias("last_timestamp"),
                total("item_amount").alias("quantity"),
                *line_count_and_gmv_aggs(),
            )
        )
        combined_df = self._bursts.rows_of(slot_totals_df).unionByName(
            slot_totals_df.drop("slot")
        )
        self._bursts.upsert(
            self._merged(combined_df, self._bursts.key), slot_totals_df, batch_id
        )

    def result(self) -> DataFrame:
        """Return all bursts. Only those near a week boundary still need to be merged."""
        bursts_df = self._bursts.read()
        max_gap = self.MAX_PAUSE_SECONDS
        start_ts = col("first_timestamp")
        end_ts = col("last_timestamp")
        is_within_week = self._week(start_ts - max_gap) == self._week(end_ts + max_gap)
        merged_df = self._merged(bursts_df.filter(~is_within_week), ["item_id"])
        return bursts_df.filter(is_within_week).drop("week").unionByName(merged_df)

    def _week(self, epoch_seconds: Column) -> Column:
        return floor(epoch_seconds / self.WEEK_SECONDS)

    def _merged(self, bursts_df: DataFrame, key_cols: list[str]) -> DataFrame:
        agg_exprs = [
            *line_count_and_gmv_rollup_aggs(),
            total("quantity").alias("quantity"),
        ]
        interval_cols = ["first_timestamp", "last_timestamp"]
        return merge_intervals(
            bursts_df, key_cols, *interval_cols, self.MAX_PAUSE_SECONDS, agg_exprs
        )
