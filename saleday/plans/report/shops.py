"""Shop reference data: special days (shop-specific sales) and official or managed status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from saleday import defaults
from saleday.functions.catalogue import main_category
from saleday.functions.text import readable_date, readable_id, spreadsheet_id
from saleday.operators.joins import add_membership_flag
from saleday.operators.snapshots import filter_snapshot_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.tables import Source, Tables


def special_days(tables: Tables) -> DataFrame:
    """Return distinct, valid (shop_id, special_day) pairs from the latest special-day load."""
    parsed = tables.latest_load("special_day_list").select(
        spreadsheet_id("shopid").alias("shop_id"),
        readable_date("sbd_date").alias("special_day"),
    )
    return parsed.dropna().distinct()


def parse_managed_sellers(managed_sellers: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse managed sellers into distinct, valid rows of shop_id, main_category and `extra_cols`."""
    parsed = managed_sellers.select(
        readable_id("shopid").alias("shop_id"), "main_category", *extra_cols
    )
    return parsed.dropna().distinct()


def get_official_shops(tables: Tables, *days: date) -> DataFrame:
    """Return the active official shops for each snapshot day."""
    shops = filter_snapshot_days(tables["shop_dim"], *days)
    return shops.filter("is_official_shop = 1 AND status = 1").select(
        "shop_id", "grass_date"
    )


def special_shop_days(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each shop's special days, which the report excludes from its price metrics.

    Rows in the latest load with an unparseable ID or date are dropped.
    """
    return special_days(Tables(spark, data_dir))


def managed_shop_categories(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the current managed shops, with one row per main category they are managed in."""
    return parse_managed_sellers(Tables(spark, data_dir).latest_load("managed_seller"))


def official_or_managed_variants(
    spark: SparkSession, data_dir: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Flag variants from official or managed shops, which the platform works with directly.

    A shop is official if it is marked official and active in yesterday's snapshot. It is managed
    only in the main categories listed for it in the latest load.
    """
    tables = Tables(spark, data_dir)
    variants = filter_snapshot_days(
        tables["model_dim"], today - defaults.CATALOGUE_LAG
    ).select(*VARIANT_KEY, "shop_id", main_category().alias("main_category"))
    managed_shops = parse_managed_sellers(tables.latest_load("managed_seller"))
    official_shops = get_official_shops(tables, today - defaults.SHOP_LAG).select(
        "shop_id"
    )
    flagged = add_membership_flag(
        variants, managed_shops, "is_managed", spread_by=VARIANT_KEY
    )
    flagged = add_membership_flag(
        flagged, official_shops, "is_official", spread_by=VARIANT_KEY
    )
    return flagged.select(
        *variants.columns,
        "is_managed",
        "is_official",
        greatest("is_managed", "is_official").alias("is_official_or_managed"),
    )
