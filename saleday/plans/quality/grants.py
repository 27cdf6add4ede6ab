"""Validate the staff access list against the catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from saleday import defaults
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import total
from saleday.operators.rows import union_by_name
from saleday.plans.report.access import row_access_grants
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.tiers import with_tiers
from saleday.sources.tables import Source, Tables


def grant_coverage(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Count the assigned users and accessible variants for each possible grant.

    A 'matches_nothing' grant is usually a typo, and silently gives its user an empty
    report. An 'unassigned' category or seller bucket has nobody negotiating its deals.
    """
    tables = Tables(spark, data_dir)
    variant_counts = (
        get_variant_categories(tables, catalogue_day, "shop_id")
        .groupBy("shop_id", "main_category")
        .agg(count("*").alias("variants"))
    )
    variants_by_grant = with_tiers(
        variant_counts, tables, spread_by=["main_category"]
    ).select(explode(row_access_grants()).alias("category"), "variants")
    user_grants = (
        tables.latest_load("staff_access")
        .select("email", "category")
        .dropna()
        .distinct()
    )
    status = first_matching_label(
        {"matches_nothing": col("variants") == 0, "unassigned": col("holders") == 0},
        "ok",
    )
    return (
        union_by_name(variants_by_grant, user_grants)
        .groupBy(col("category").alias("grant_name"))
        .agg(count("email").alias("holders"), total("variants").alias("variants"))
        .withColumn("status", status)
    )
