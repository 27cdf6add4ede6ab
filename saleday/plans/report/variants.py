"""Sold variants, unsold variants and their union.

A variant counts as sold if it has a retail line in the campaign window, under any shop. Variants
with only wholesale or negotiated-offer sales count as unsold.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, lit

from saleday import defaults
from saleday.functions.catalogue import is_active
from saleday.operators.snapshots import filter_snapshot_days
from saleday.plans.report.figures import (
    DAY_TYPE_SUMS,
    METRICS_SCHEMA,
    METRIC_TYPES,
    PRICE_TYPES,
)
from saleday.plans.report.lines import load_campaign_lines
from saleday.plans.report.sales import (
    get_retail_offers,
    roll_up_shop_sales,
    aggregate_shop_sums,
    aggregate_shop_metrics,
    with_seller_types,
)
from saleday.plans.report.tiers import with_tiers
from saleday.sources.schemas import VARIANT_KEY, conform_to_schema
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

VARIANT_METRICS_SCHEMA = f"shop_id bigint, seller_type string, item_id bigint, model_id bigint, {METRICS_SCHEMA}"


def _aggregate_shop_sales(tables: Tables, campaign_date: date) -> DataFrame:
    lines = load_campaign_lines(tables, campaign_date, flag_special=True)
    return materialize(
        with_seller_types(aggregate_shop_metrics(lines, DAY_TYPE_SUMS), tables)
    )


def _build_sold_variants(shop_sales: DataFrame) -> DataFrame:
    offers = get_retail_offers(shop_sales).select(
        "shop_id", "seller_type", *VARIANT_KEY, *PRICE_TYPES
    )
    sold = offers.join(
        roll_up_shop_sales(shop_sales, VARIANT_KEY, DAY_TYPE_SUMS), VARIANT_KEY
    )
    return conform_to_schema(sold, VARIANT_METRICS_SCHEMA)


def _build_unsold_variants(
    shop_sales: DataFrame, tables: Tables, catalogue_day: date
) -> DataFrame:
    retail_flags = shop_sales.groupBy(*VARIANT_KEY).agg(
        bool_or("has_retail").alias("has_retail")
    )
    active_variants = filter_snapshot_days(tables["model_dim"], catalogue_day).filter(
        is_active()
    )
    unsold = active_variants.join(retail_flags, VARIANT_KEY, "left").filter(
        "has_retail IS NOT TRUE"
    )
    return with_tiers(unsold, tables, spread_by=VARIANT_KEY).select(
        "shop_id",
        explode("tiers").alias("seller_type"),
        *VARIANT_KEY,
        col("has_retail").isNotNull().alias("has_other_sales"),
    )


def sold_variants(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Return per-shop variant prices joined to the variant's day-type sales across all shops."""
    return _build_sold_variants(
        _aggregate_shop_sales(Tables(spark, data_dir), campaign_date)
    )


def unsold_variants(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Return active variants with no retail sales, and so no reference price, in the window.

    has_other_sales flags variants with only wholesale or negotiated-offer sales.
    """
    tables = Tables(spark, data_dir)
    shop_sales = aggregate_shop_sums(
        load_campaign_lines(tables, campaign_date), sums=[]
    )
    return _build_unsold_variants(shop_sales, tables, catalogue_day)


def all_variants(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Return the union of sold and unsold variants, with metrics zero-filled for the unsold."""
    tables = Tables(spark, data_dir)
    shop_sales = _aggregate_shop_sales(tables, campaign_date)
    zero_metrics = dict.fromkeys(METRIC_TYPES, lit(0))
    unsold = _build_unsold_variants(shop_sales, tables, catalogue_day).withColumns(
        zero_metrics
    )
    return _build_sold_variants(shop_sales).union(
        conform_to_schema(unsold, VARIANT_METRICS_SCHEMA)
    )
