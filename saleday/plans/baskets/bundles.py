"""Groups of items linked by bundle deals, whose prices must be negotiated together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from saleday.functions.measures import sum_money
from saleday.operators.components import connected_components
from saleday.operators.joins import lookup
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables


def bundle_item_groups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Assign each bundled item to its connected component in the graph of shared bundle deals."""
    bundle_items = materialize(
        Tables(spark, data_dir)["order_item_fact"]
        .filter("bundle_deal_id IS NOT NULL")
        .groupBy("bundle_deal_id", "item_id")
        .agg(sum_money("gmv_usd").alias("gmv_usd"))
    )
    # Linking each item to one anchor per bundle gives the same components as all-pairs edges.
    anchors = bundle_items.groupBy("bundle_deal_id").agg(
        F.min("item_id").alias("anchor")
    )
    edges = lookup(bundle_items, anchors, ["bundle_deal_id"], spread_by=["item_id"])
    components = connected_components(edges.selectExpr("item_id AS a", "anchor AS b"))

    items = materialize(
        bundle_items.groupBy("item_id")
        .agg(sum_money("gmv_usd").alias("gmv_usd"))
        .join(components.withColumnRenamed("node", "item_id"), "item_id", "left")
        .withColumn("component", coalesce("component", "item_id"))
    )
    groups = items.groupBy("component").agg(
        F.min("item_id").alias("group_id"),
        count("*").alias("group_items"),
        sum_money("gmv_usd").alias("group_gmv_usd"),
    )
    return lookup(items, groups, ["component"], spread_by=["item_id"]).drop(
        "component", "gmv_usd"
    )
