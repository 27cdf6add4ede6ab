"""Seller types from the latest rating run.

A shop may have several types in one run, in which case the report shows and counts its rows once
per type. The types are stored as one array per shop, so that order lines can be aggregated before
they are exploded or weighted by type.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
)

from saleday.functions.logic import first_matching_label
from saleday.operators.joins import lookup
from saleday.sources.tables import Source, Tables

# The seller type under which the sales of an unrated shop are reported.
DEFAULT_SELLER_TYPE = "LT"

# Maps each access bucket to the seller type substring it matches, in order of precedence.
ACCESS_BUCKET_MARKERS = {"CB": "CB", "MT": "MT-"}


def or_default_type(seller_type: Column | str) -> Column:
    return coalesce(seller_type, lit(DEFAULT_SELLER_TYPE))


def coalesce_tiers(tiers_col: str) -> Column:
    """Return the shop's tiers array, defaulting to [null] for an unrated shop."""
    return coalesce(tiers_col, array(lit(None)))


def access_bucket(seller_type: Column) -> Column:
    """Map a seller type to the bucket used to grant staff access to its shops."""
    conditions = {
        bucket: seller_type.contains(marker)
        for bucket, marker in ACCESS_BUCKET_MARKERS.items()
    }
    return first_matching_label(conditions, otherwise=seller_type)


def _get_latest_ratings(tables: Tables) -> DataFrame:
    return tables.latest_load("seller_tier").selectExpr(
        "shopid AS shop_id", "seller_tier_lv2 AS seller_type"
    )


def shop_tiers(tables: Tables) -> DataFrame:
    """Collect each rated shop's distinct seller types into a `tiers` array, which may hold a null."""
    # At most one entry per seller type; the struct keeps collect_set from dropping a null.
    tiers = collect_set(struct("seller_type"))["seller_type"]
    ratings = _get_latest_ratings(tables).filter("shop_id IS NOT NULL")
    return ratings.groupBy("shop_id").agg(tiers.alias("tiers"))


def with_tiers(df: DataFrame, tables: Tables, *, spread_by: list[str]) -> DataFrame:
    """Add the `tiers` of each row's shop."""
    enriched = lookup(df, tables.derived(shop_tiers), ["shop_id"], spread_by=spread_by)
    return enriched.withColumn("tiers", coalesce_tiers("tiers"))


def explode_by_tier(
    sales: DataFrame, tables: Tables, *, spread_by: list[str]
) -> DataFrame:
    """Explode each sales row into one row per `seller_type` of its shop."""
    return (
        with_tiers(sales, tables, spread_by=spread_by)
        .withColumn("seller_type", explode("tiers"))
        .withColumn("seller_type", or_default_type("seller_type"))
        .drop("tiers")
    )


def seller_tier_current(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each shop's current seller types and their staff access buckets.

    There is no fallback to older rating runs. A shop has one row per seller type.
    """
    ratings = _get_latest_ratings(Tables(spark, data_dir)).distinct()
    return ratings.withColumn("access_bucket", access_bucket(col("seller_type")))
