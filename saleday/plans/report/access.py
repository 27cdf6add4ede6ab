"""Row-level access control: a grant covers a main category, seller bucket or the whole platform."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    transform,
)

from saleday import defaults
from saleday.functions.measures import sum_money, zero_if_null, total
from saleday.operators.joins import lookup
from saleday.operators.rows import union_by_name
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.tiers import access_bucket, shop_tiers, with_tiers
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.small import collect_latest_load, create_local_df
from saleday.sources.tables import Source, Tables

# The grant that covers every variant.
PLATFORM_GRANT = "Overall Platform"


def get_current_grants(tables: Tables) -> dict[str, list[str]]:
    """Return each user's distinct grants from the latest load of the staff access list."""
    access_df = tables["staff_access"].select(
        "email", "category", "ingestion_timestamp"
    )
    grants_by_email = defaultdict(set)
    for email, grant in collect_latest_load(access_df):
        grants_by_email[email].add(grant)
    return {
        email: sorted(grants - {None})
        for email, grants in grants_by_email.items()
        if email is not None
    }


def _to_array_literal(grants: Collection[str]) -> Column:
    return lit(sorted(grants)).cast("array<string>")


def get_user_grants(tables: Tables, emails: Sequence[str]) -> list[Column]:
    """Return each user's grants as an array literal."""
    grants_by_email = get_current_grants(tables)
    return [_to_array_literal(grants_by_email.get(email, [])) for email in emails]


def _category_keys() -> Column:
    return array(lit(PLATFORM_GRANT), "main_category")


def _bucket_keys() -> Column:
    return transform("tiers", access_bucket)


def row_access_grants() -> Column:
    """Return the distinct grants that each give access to a row, by main_category and `tiers`."""
    return array_compact(array_union(_category_keys(), _bucket_keys()))


def category_grants(grants: Column) -> Column:
    """Count the grants that cover a row's main_category."""
    return size(array_intersect(grants, _category_keys()))


def bucket_grants(grants: Column) -> Column:
    """Count a shop's `tiers` that belong to a granted bucket."""
    return size(F.filter(_bucket_keys(), lambda bucket: array_contains(grants, bucket)))


def visible_copy_count(
    category_matches: Column, bucket_matches: Column, tiers: Column | str
) -> Column:
    """Return the number of times a row appears in the report.

    A row appears once per combination of matching category grant and shop tier; an unrated shop
    counts as one tier. Without a category grant, it appears once per tier in a granted bucket.
    """
    tier_count = coalesce(array_size(tiers), lit(1))
    return greatest(category_matches * tier_count, bucket_matches)


def entitled_variants(
    spark: SparkSession,
    data_dir: Source,
    user_email: str = defaults.CATEGORY_USER,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Return the variants a user can access, with counts of the matching grants."""
    tables = Tables(spark, data_dir)
    variants = get_variant_categories(tables, catalogue_day, "shop_id")
    (grants,) = get_user_grants(tables, [user_email])
    shops = shop_tiers(tables).withColumn("bucket_grants", bucket_grants(grants))
    category_matches = category_grants(grants)
    bucket_matches = zero_if_null("bucket_grants")
    return (
        lookup(variants, shops, ["shop_id"], spread_by=VARIANT_KEY)
        .select(
            *VARIANT_KEY,
            "shop_id",
            "main_category",
            category_matches.alias("category_grants"),
            bucket_matches.alias("bucket_grants"),
            visible_copy_count(category_matches, bucket_matches, "tiers").alias(
                "copies"
            ),
        )
        .filter("copies > 0")
    )


def staff_portfolio_totals(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Return variant, shop and GMV totals per staff member, to help allocate negotiation work.

    To avoid joining users to variants, variants and shops are pre-aggregated by `audience`, the
    set of grants that give access to them. Each user's totals sum the groups their grants match.
    """
    tables = Tables(spark, data_dir)
    grants_by_email = get_current_grants(tables)
    assigned_grants = _to_array_literal(
        {grant for grants in grants_by_email.values() for grant in grants}
    )

    sales = (
        tables["order_item_fact"]
        .groupBy(*VARIANT_KEY)
        .agg(F.sum("gmv_usd").alias("gmv_usd"))
    )
    shop_category_totals = (
        get_variant_categories(tables, catalogue_day, "shop_id")
        .join(sales, VARIANT_KEY, "left")
        .groupBy("shop_id", "main_category")
        .agg(count("*").alias("variants"), sum_money("gmv_usd").alias("gmv_usd"))
    )
    # Include only assigned grants, so the array's length is bounded by the staff access list.
    grant_set = array_intersect(assigned_grants, row_access_grants())
    shop_category_totals = with_tiers(
        shop_category_totals, tables, spread_by=["main_category"]
    )
    shop_category_totals = materialize(
        shop_category_totals.withColumn("audience", grant_set)
    )
    shops = (
        shop_category_totals.select("shop_id", explode("audience").alias("grant"))
        .groupBy("shop_id")
        .agg(sort_array(collect_set("grant")).alias("audience"), lit(1).alias("shops"))
    )

    agg_exprs = [
        total("variants").alias("variants"),
        total("shops").alias("shops"),
        sum_money("gmv_usd").alias("gmv_usd"),
    ]
    user_grant_pairs = [
        (email, grant)
        for email, grants in grants_by_email.items()
        for grant in grants or [None]
    ]
    user_grants = create_local_df(spark, user_grant_pairs, "email string, grant string")
    grant_set_totals = (
        union_by_name(shop_category_totals, shops).groupBy("audience").agg(*agg_exprs)
    )
    exploded_totals = grant_set_totals.withColumn("grant", explode("audience"))
    accessible_totals = lookup(
        exploded_totals, user_grants, ["grant"], spread_by=["audience"], how="inner"
    )
    return (
        union_by_name(accessible_totals.drop("grant").distinct(), user_grants)
        .groupBy("email")
        .agg(*agg_exprs)
    )
