"""Read and enrich catalogue snapshots for the report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from saleday import defaults
from saleday.functions.catalogue import (
    category_level,
    item_status_label,
    main_category,
    offer_price,
    sub_category,
)
from saleday.operators.snapshots import filter_snapshot_days
from saleday.plans.report.campaigns import Calendar, Campaign
from saleday.plans.report.tiers import with_tiers
from saleday.sources.schemas import VARIANT_KEY, conform_to_schema
from saleday.sources.tables import Source, Tables

CATALOGUE_SCHEMA = """
    item_id bigint, model_id bigint, shop_id bigint, seller_type string, shop_name string,
    item_name string, model_name string, model_price decimal(18,4),
    model_price_before_discount decimal(18,4), model_rebate_amt decimal(18,4),
    current_offer_price decimal(19,4), is_new_sku string, item_status string, model_status int,
    item_stock bigint, model_stock bigint, main_category string, sub_category string,
    display_level1 string, display_level2 string, display_level3 string"""


def get_variant_categories(
    tables: Tables, day: date, *extra_cols: Column | str
) -> DataFrame:
    """Return each variant in the snapshot for `day`, with its main_category and `extra_cols`."""
    snapshot = filter_snapshot_days(tables["model_dim"], day)
    return snapshot.select(
        *VARIANT_KEY, main_category().alias("main_category"), *extra_cols
    )


def get_enriched_variants(tables: Tables, *days: date) -> DataFrame:
    """Return the snapshots for `days` with offer price, status label and category levels."""
    return filter_snapshot_days(tables["model_dim"], *days).withColumns(
        {
            "current_offer_price": offer_price(),
            "item_status": item_status_label(),
            "main_category": main_category(),
            "sub_category": sub_category(),
            "display_level1": category_level("fe_display_categories", 1),
            "display_level2": category_level("fe_display_categories", 2),
            "display_level3": category_level("fe_display_categories", 3),
        }
    )


def new_variant_flag(campaign: Campaign) -> Column:
    """Return 'Yes' for variants created after the campaign's window, too late to sell in it."""
    if campaign.window_end is None:
        return lit("No")
    _, window_end_ts = campaign.clock.span(campaign.window_end, campaign.window_end)
    is_new = col("model_create_timestamp") > window_end_ts
    return when(is_new, "Yes").otherwise("No")


def catalogue_snapshot(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Return one row per variant and seller type, with offer price, status and category levels."""
    tables = Tables(spark, data_dir)
    campaign = Calendar(tables).campaign(campaign_date)
    variants = with_tiers(
        get_enriched_variants(tables, catalogue_day), tables, spread_by=VARIANT_KEY
    )
    catalogue = variants.withColumns(
        {"seller_type": explode("tiers"), "is_new_sku": new_variant_flag(campaign)}
    )
    return conform_to_schema(catalogue, CATALOGUE_SCHEMA)
