"""Column expressions for the catalogue table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, get, lit, split, try_element_at

# Maps each item_status code to its label.
ITEM_STATUS_LABELS = {
    0: "delete",
    1: "normal",
    2: "reviewing",
    3: "banned",
    4: "invalid",
    5: "invalid",
    6: "offensive hide",
    7: "auditing",
}


def item_status_label() -> Column:
    """Return the label for item_status, or null for an unknown code."""
    labels = create_map(
        *[lit(part) for pair in ITEM_STATUS_LABELS.items() for part in pair]
    )
    return try_element_at(labels, "item_status")


def is_active() -> Column:
    """Check whether the variant is available for sale."""
    return col("model_status") == 1


def offer_price() -> Column:
    """Return the seller's revenue per unit: the listed price plus the platform rebate."""
    return col("model_price") + col("model_rebate_amt")


def category_name(entry: Column) -> Column:
    """Extract the name from an 'id:name' path entry, or null if the entry has no colon."""
    return get(split(entry, ":"), 1)


def category_level(paths_col: str, level: int) -> Column:
    """Return the name at `level` (1 is the top) of the first path, or null if it is missing."""
    return category_name(get(get(paths_col, 0), level - 1))


def main_category() -> Column:
    """Return the top-level reporting category, used for sales grouping and access control."""
    return category_level("kpi_categories", 1)


def sub_category() -> Column:
    """Return the second-level reporting category."""
    return category_level("kpi_categories", 2)
