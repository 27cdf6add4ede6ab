"""Ingest JSON Lines order lines, partitioned by business day, and quarantine invalid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from saleday.functions.clock import business_day
from saleday.functions.logic import any_of, first_matching_label, holds
from saleday.functions.measures import line_count_and_gmv_aggs
from saleday.functions.orders import has_price
from saleday.functions.text import is_valid_datetime
from saleday.sources.files import UNPARSED_COLUMN
from saleday.sources.schemas import ORDER_LINE_KEY, SCHEMAS, VARIANT_KEY
from saleday.sources.scratch import cached
from saleday.sources.stored import BatchId, BucketedTable, DatePartitionedTable
from saleday.sources.tables import Tables
from saleday.streaming.job import StreamJob

_REQUIRED_COLUMNS = [
    *ORDER_LINE_KEY,
    "shop_id",
    *VARIANT_KEY,
    "create_timestamp",
    "arrived_at",
]
_ACCEPTED_SCHEMA = f"{SCHEMAS['order_item_fact']}, business_day date"
_QUARANTINE_SCHEMA = f"{_ACCEPTED_SCHEMA}, outcome string, {UNPARSED_COLUMN} string"


def validation_outcome() -> Column:
    """Return the label of the first validation rule that a line fails, or 'accepted'."""
    is_malformed = col(UNPARSED_COLUMN).isNotNull() | any_of(
        [isnull(c) for c in _REQUIRED_COLUMNS]
    )
    fraction = col("order_fraction")
    rules = {
        "malformed": ~is_malformed,
        "bad_quantity": col("item_amount") >= 1,
        "bad_price": has_price(),
        "bad_value": (col("gmv") >= 0) & (col("gmv_usd") >= 0),
        # Spark orders NaN above every number, so it fails the upper bound.
        "bad_fraction": (fraction > 0) & (fraction <= 1),
        "bad_datetime": is_valid_datetime(col("create_datetime")),
    }
    violations = {outcome: ~holds(rule) for outcome, rule in rules.items()}
    return first_matching_label(violations, otherwise="accepted")


class OrderLineLoader(StreamJob):
    """Validates order lines and routes them to the `accepted` or `quarantine` table.

    The stream's checkpoint tracks processed files, so a rerun reads only new ones.
    """

    source_format = "json"

    def __init__(self, tables: Tables, out_dir: str):
        super().__init__(tables, out_dir)
        self.accepted = DatePartitionedTable(
            self.spark, f"{out_dir}/accepted", _ACCEPTED_SCHEMA, "business_day"
        )
        # A malformed line may have a null business_day.
        week_bucket_expr = "coalesce(unix_date(business_day) DIV 7, 0)"
        self.quarantine = BucketedTable(
            self.spark,
            f"{out_dir}/quarantine",
            _QUARANTINE_SCHEMA,
            ["business_day"],
            week_bucket_expr,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {"business_day": business_day(), "outcome": validation_outcome()}
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as lines:
            self.accepted.append(lines.filter("outcome = 'accepted'"), batch_id)
            self.quarantine.append(lines.filter("outcome != 'accepted'"), batch_id)

    def result(self) -> DataFrame:
        """Return the stored line count and GMV per business day and validation outcome."""
        accepted = self.accepted.read().withColumn("outcome", lit("accepted"))
        all_lines = accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.groupBy("business_day", "outcome").agg(
            *line_count_and_gmv_aggs()
        )
