"""Column expressions for order lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, substring_index, try_divide, when

from saleday.functions.logic import holds
from saleday.functions.measures import MONEY

# The values of flash_sale_type_id that mark a flash sale.
FLASH_SALE_TYPES = (0, 1, 3, 4)

# Sentinel item_promotion_id for lines without a promotion. Most lines have this value.
NO_PROMOTION = 0


def is_flash_sale() -> Column:
    """Check whether the line was sold in a flash sale. Never returns null."""
    return holds(col("flash_sale_type_id").isin(*FLASH_SALE_TYPES))


def is_retail() -> Column:
    """Check whether the line was sold at a public price: no negotiated offer and not wholesale."""
    return (col("item_offer_id") == 0) & (col("is_wholesale") == 0)


def has_price() -> Column:
    """Check whether the line has a valid (positive) price."""
    return col("item_price_pp") > 0


def units_sold() -> Column:
    """Return the units sold, counting returns (negative quantities) and nulls as 0."""
    return greatest("item_amount", lit(0))


def net_price() -> Column:
    """Return the seller's revenue per unit: the price plus the per-unit platform rebate.

    The per-unit rebate is rounded half away from zero to four decimal places. The result is
    null if any input is null or the quantity is 0.
    """
    rebate = col("rebate_amt")
    quantity = col("item_amount")
    # Decimal division is slow, and most lines have a quantity of 1 or no rebate.
    skip_division = (quantity == 1) | ((rebate == 0) & (quantity != 0))
    unit_rebate = when(skip_division, rebate).otherwise(
        try_divide(rebate, quantity).cast(MONEY)
    )
    return col("item_price_pp") + unit_rebate


def create_date_string() -> Column:
    """Extract create_datetime's date part, which may be invalid or differ from the business day."""
    return substring_index("create_datetime", " ", 1)
