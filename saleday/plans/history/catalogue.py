"""Daily catalogue snapshot diffs and category tree aggregates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    element_at,
    exists,
    explode,
    flatten,
    isnull,
    size,
    transform,
    when,
)

from saleday import defaults
from saleday.functions.catalogue import category_name
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import total
from saleday.operators.snapshots import filter_snapshot_days, get_state_transitions
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.small import collect_distinct_values
from saleday.sources.tables import Source, Tables

TRACKED_COLUMNS = [
    "shop_id",
    "model_price",
    "model_rebate_amt",
    "item_status",
    "model_status",
    "item_name",
    "kpi_categories",
]

# Maps each category tree to the column that holds its paths.
CATEGORY_TREE_COLUMNS = {"kpi": "kpi_categories", "display": "fe_display_categories"}


def catalogue_changes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the variants added, removed or changed between consecutive snapshots."""
    catalogue = Tables(spark, data_dir)["model_dim"]
    snapshot_days = collect_distinct_values(catalogue, "grass_date")
    before, after = col("before"), col("after")
    change_type = first_matching_label(
        {"added": before.isNull(), "removed": after.isNull()}, "changed"
    )
    changed_cols = [
        when(~before[name].eqNullSafe(after[name]), name) for name in TRACKED_COLUMNS
    ]
    return (
        get_state_transitions(
            catalogue, VARIANT_KEY, "grass_date", snapshot_days, TRACKED_COLUMNS
        )
        .filter(~col("is_first_stamp") & ~before.eqNullSafe(after))
        .select(
            "grass_date",
            *VARIANT_KEY,
            change_type.alias("change_type"),
            when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


def _path_prefixes(paths_col: str) -> Column:
    """Return the distinct prefixes of a row's paths, excluding prefixes that contain a null."""

    def get_prefixes(path: Column) -> Column:
        return transform(path, lambda _, index: F.slice(path, 1, index + 1))

    prefixes = flatten(transform(array_compact(paths_col), get_prefixes))
    return array_distinct(F.filter(prefixes, lambda prefix: ~exists(prefix, isnull)))


def category_tree(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Count variants and items and sum stock per node of the KPI and display category trees."""
    variants = filter_snapshot_days(Tables(spark, data_dir)["model_dim"], catalogue_day)
    tree_cols = [
        col(column).alias(tree) for tree, column in CATEGORY_TREE_COLUMNS.items()
    ]
    return (
        variants.unpivot(["item_id", "model_stock"], tree_cols, "tree", "paths")
        .withColumn("node_path", explode(_path_prefixes("paths")))
        .groupBy("tree", "node_path")
        .agg(
            size("node_path").alias("depth"),
            category_name(element_at("node_path", -1)).alias("category_name"),
            count("*").alias("variants"),
            count_distinct("item_id").alias("item_count"),
            total("model_stock").alias("stock"),
        )
    )
