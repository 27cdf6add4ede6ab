"""Per-variant report metrics: four prices, eighteen day-type sums and three totals."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from saleday.functions.measures import MONEY_SUM, PRICE


class ConditionalSum(NamedTuple):
    """A filtered sum of one order-line column; null if no lines match the condition."""

    name: str
    source: str
    type: str
    lines: str = "true"

    def over_lines(self) -> Column:
        return expr(f"sum({self.source}) FILTER (WHERE {self.lines}) AS {self.name}")

    def over_parts(self) -> Column:
        """Sum pre-aggregated subtotals."""
        return expr(f"CAST(sum({self.name}) AS {self.type}) AS {self.name}")

    def over_shops(self) -> Column:
        """Sum shop subtotals, weighted by each shop's number of seller types."""
        weighted_sum = f"sum({self.name} * size(seller_types))"
        return expr(f"CAST({weighted_sum} AS {self.type}) AS {self.name}")


_MEASURES = {
    "orders": ("order_fraction", "double"),
    "usd": ("gmv_usd", MONEY_SUM),
    "qty": ("item_amount", "bigint"),
}

# A shop's special day takes precedence over platform sale days. Mid-month also counts as ordinary.
_LINE_CONDITIONS = {
    "dday": "is_dday = 1 AND is_special = 0",
    "midmonth": "is_midmonth = 1 AND is_special = 0",
    "special": "is_special = 1",
    "ordinary": "is_dday = 0 AND is_special = 0",
    "flash": "is_flash = 1",
    "nonflash": "is_flash = 0",
}

_FLASH_SPLIT_METRICS = ["flash_orders", "nonflash_orders", "flash_usd", "nonflash_usd"]
_METRICS_BY_DAY_TYPE = {
    "dday": [*_FLASH_SPLIT_METRICS, "qty"],
    "midmonth": [*_FLASH_SPLIT_METRICS, "qty"],
    "special": ["orders", "usd", "qty"],
    "ordinary": [*_FLASH_SPLIT_METRICS, "nonflash_qty"],
}


def parse_sum_name(name: str) -> ConditionalSum:
    """Parse a metric name made of line conditions followed by a measure, e.g. dday_flash_usd."""
    *conditions, measure = name.split("_")
    return ConditionalSum(
        name,
        *_MEASURES[measure],
        " AND ".join(_LINE_CONDITIONS[key] for key in conditions),
    )


DAY_TYPE_SUMS = [
    parse_sum_name(f"{day_type}_{metric}")
    for day_type, metrics in _METRICS_BY_DAY_TYPE.items()
    for metric in metrics
]
TOTAL_SUMS = [
    ConditionalSum("total_orders", "order_fraction", "double"),
    ConditionalSum("total_gmv_usd", "gmv_usd", MONEY_SUM),
    ConditionalSum("total_gmv_local", "gmv", MONEY_SUM),
]

PRICE_TYPES = {
    "avg_price_incl_flash": "double",
    "avg_price_excl_flash": "double",
    "lowest_price_incl_flash": PRICE,
    "lowest_price_excl_flash": PRICE,
}
METRIC_TYPES = PRICE_TYPES | {metric.name: metric.type for metric in DAY_TYPE_SUMS}
METRICS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()
)
