"""Select the order lines that qualify for a campaign."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from saleday import defaults
from saleday.functions.logic import any_of, flag
from saleday.functions.orders import NO_PROMOTION, is_flash_sale, create_date_string
from saleday.operators.joins import add_membership_flag, filter_not_in
from saleday.plans.report.campaigns import Calendar, Campaign, explode_by_campaign
from saleday.plans.report.promotions import exclusive_entries
from saleday.plans.report.shops import special_days
from saleday.plans.report.tiers import explode_by_tier
from saleday.sources.schemas import ORDER_LINE_KEY, conform_to_schema
from saleday.sources.tables import Source, Tables

QUALIFIED_LINE_SCHEMA = """
    order_id bigint, line_no int, shop_id bigint, seller_type string, item_id bigint,
    model_id bigint, business_day date, item_price_pp decimal(18,4), rebate_amt decimal(18,4),
    item_amount int, is_flash int, is_special int, is_dday int, is_midmonth int,
    create_timestamp bigint, order_fraction double, gmv decimal(18,4), gmv_usd decimal(18,4),
    item_offer_id bigint, is_wholesale int"""


def is_outside_bundle() -> Column:
    return col("bundle_deal_id").isNull()


def is_main_purchase() -> Column:
    """Match lines known not to be add-ons, since an add-on's price depends on another line."""
    return col("is_add_on_sub_item") == 0


def get_campaign_lines(
    orders: DataFrame,
    tables: Tables,
    campaigns: Sequence[Campaign],
    *,
    flag_special: bool = False
) -> DataFrame:
    """Return one row per qualifying order line and campaign, before applying seller tiers.

    A line qualifies if it was sold on a non-excluded day of the window and is not a bundle item,
    an add-on or part of an exclusive promotion. Adds campaign_date, business_day, is_flash,
    is_dday and is_midmonth. is_special requires a join, so it is opt-in via `flag_special`.
    """
    lines = get_eligible_lines(orders, tables, campaigns, flag_special=flag_special)
    return explode_sales_by_campaign(lines, campaigns)


def get_eligible_lines(
    orders: DataFrame,
    tables: Tables,
    campaigns: Sequence[Campaign],
    *,
    flag_special: bool = False
) -> DataFrame:
    """Apply the shared filters and flags of `get_campaign_lines` without exploding by campaign."""
    in_any_window = any_of([campaign.order_in_window() for campaign in campaigns])
    lines = orders.filter(in_any_window & is_outside_bundle() & is_main_purchase())
    exclusive_ids = tables.derived(exclusive_entries)
    lines = filter_not_in(
        lines, exclusive_ids, spread_by=ORDER_LINE_KEY, usual=NO_PROMOTION
    )
    if flag_special:
        lines = _with_special_flag(lines, tables)
    day = (campaigns or [Campaign()])[0].clock.day()
    return lines.withColumns({"business_day": day, "is_flash": flag(is_flash_sale())})


def explode_sales_by_campaign(
    sales: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Explode order lines or daily subtotals by campaign, adding is_dday and is_midmonth."""
    day = col("business_day")
    return explode_by_campaign(sales, campaigns).withColumns(
        {
            "is_dday": flag(day == col("dday")),
            "is_midmonth": flag(day == col("midmonth")),
        }
    )


def _with_special_flag(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add is_special: whether the line's creation date string matches a special day of its shop."""
    # Joining on strings formats each special day once instead of parsing the date of every line.
    days = tables.derived(special_days)
    special_day_keys = days.selectExpr("shop_id", "string(special_day) AS written_day")
    dated_lines = lines.withColumn("written_day", create_date_string())
    return add_membership_flag(
        dated_lines, special_day_keys, "is_special", spread_by=ORDER_LINE_KEY
    ).drop("written_day")


def load_campaign_lines(
    tables: Tables, campaign_date: date, *, flag_special: bool = False
) -> DataFrame:
    """Load the qualifying lines for one campaign. Raises if its calendar rows conflict."""
    campaign = Calendar(tables).campaign(campaign_date)
    orders = tables.orders_around([campaign.order_seconds()])
    return get_campaign_lines(orders, tables, [campaign], flag_special=flag_special)


def qualified_order_lines(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Return the order lines underlying a campaign report, for auditing its metrics.

    Each line appears once per seller type of its shop, with flash-sale and day-type flags.
    """
    tables = Tables(spark, data_dir)
    lines = load_campaign_lines(tables, campaign_date, flag_special=True)
    return conform_to_schema(
        explode_by_tier(lines, tables, spread_by=ORDER_LINE_KEY), QUALIFIED_LINE_SCHEMA
    )
