"""Streaming jobs that maintain the current state of each variant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from saleday import defaults
from saleday.functions.catalogue import offer_price
from saleday.functions.measures import safe_divide
from saleday.functions.orders import is_retail, net_price
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.stored import BatchId, BucketedTable, hash_bucket_expr
from saleday.sources.tables import Tables
from saleday.streaming.job import StreamJob, upsert_aggregates


def _open_variant_table(
    tables: Tables, path: str, schema: str, num_buckets: int
) -> BucketedTable:
    return BucketedTable(
        tables.spark,
        path,
        schema,
        VARIANT_KEY,
        hash_bucket_expr(VARIANT_KEY, num_buckets),
    )


class LowestOffer(StreamJob):
    """Tracks each variant's lowest net retail price, when it was first seen, and distinct prices.

    All distinct prices are stored and used to recompute the metrics for the variants in each batch.
    """

    SCHEMA = """
        item_id bigint, model_id bigint, lowest_price decimal(19,4), lowest_since bigint,
        distinct_prices bigint, avg_price double"""
    PRICE_SCHEMA = "item_id bigint, model_id bigint, price decimal(19,4), since bigint"

    def __init__(
        self, tables: Tables, out_dir: str, num_buckets: int = defaults.VARIANT_BUCKETS
    ):
        super().__init__(tables, out_dir)
        self._prices = _open_variant_table(
            tables, f"{out_dir}/prices", self.PRICE_SCHEMA, num_buckets
        )
        self._variants = _open_variant_table(
            tables, f"{out_dir}/variants", self.SCHEMA, num_buckets
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = col("create_timestamp").alias("since")
        offers_df = stream_df.filter(is_retail()).select(
            *VARIANT_KEY, net_price().alias("price"), event_time
        )
        return offers_df.filter("price IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        price_key = [*VARIANT_KEY, "price"]
        first_seen = F.min("since").alias("since")
        batch_prices_df = materialize(batch_df.groupBy(*price_key).agg(first_seen))
        upsert_aggregates(
            self._prices, batch_prices_df, price_key, [first_seen], batch_id
        )
        price_metrics = self._prices.rows_of(batch_prices_df).groupBy(*VARIANT_KEY)
        price_metrics = price_metrics.agg(
            F.min("price").alias("lowest_price"),
            min_by("since", "price").alias("lowest_since"),
            count("*").alias("distinct_prices"),
            safe_divide(F.sum("price"), count("*")).alias("avg_price"),
        )
        self._variants.upsert(price_metrics, batch_prices_df, batch_id)

    def result(self) -> DataFrame:
        return self._variants.read()


class CatalogueState(StreamJob):
    """Maintains the latest record for each variant, even when snapshots arrive out of order.

    A variant missing from later snapshots keeps its row; last_seen records when it last appeared.
    """

    SCHEMA = """
        item_id bigint, model_id bigint, first_seen date, last_seen date, shop_id bigint,
        item_name string, model_status int, model_stock bigint, current_offer_price decimal(19,4)"""

    source_table = "model_dim"
    is_stateful = True

    def __init__(
        self, tables: Tables, out_dir: str, num_buckets: int = defaults.VARIANT_BUCKETS
    ):
        super().__init__(tables, out_dir)
        self._variants = _open_variant_table(
            tables, f"{out_dir}/variants", self.SCHEMA, num_buckets
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        price = offer_price().alias("current_offer_price")
        state = struct("shop_id", "item_name", "model_status", "model_stock", price)
        return stream_df.groupBy(*VARIANT_KEY).agg(
            F.min("grass_date").alias("first_seen"),
            F.max("grass_date").alias("last_seen"),
            max_by(state, "grass_date").alias("state"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._variants.upsert(batch_df.select("*", "state.*"), batch=batch_id)

    def result(self) -> DataFrame:
        return self._variants.read()
