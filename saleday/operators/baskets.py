"""Split item baskets by size to avoid exploding large baskets into item pairs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count

from saleday.operators.joins import lookup
from saleday.sources.scratch import materialize

SMALL_BASKET_ROWS = 64


class Baskets(NamedTuple):
    """Baskets split by size into two representations. The split affects execution, not results."""

    small: DataFrame
    """One row (basket, items) per small basket; the array length is bounded."""

    large: DataFrame | None
    """One row (basket, item, size) per item in each large basket; None if there are none."""

    def total(self) -> int:
        """Return the total number of baskets."""
        num_large = (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )
        return self.small.count() + num_large


def split_baskets_by_size(
    basket_items: DataFrame, small_rows: int = SMALL_BASKET_ROWS
) -> Baskets:
    """Deduplicate (basket, item) rows and split them into small and large baskets.

    A basket is small if it has at most `small_rows` rows before deduplication.
    """
    row_counts = basket_items.groupBy("basket").count()
    large_ids = materialize(row_counts.filter(col("count") > small_rows).drop("count"))
    large = None
    if not large_ids.isEmpty():
        large_rows = lookup(
            basket_items, large_ids, ["basket"], spread_by=["item"], how="left_semi"
        )
        large_rows = materialize(large_rows.distinct())
        sizes = large_rows.groupBy("basket").agg(count("*").alias("size"))
        large = materialize(lookup(large_rows, sizes, ["basket"], spread_by=["item"]))
        basket_items = lookup(
            basket_items, large_ids, ["basket"], spread_by=["item"], how="left_anti"
        )
    small = basket_items.groupBy("basket").agg(collect_set("item").alias("items"))
    return Baskets(materialize(small), large)
