"""Co-purchase analysis of items bought in the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, product

from saleday.operators.baskets import Baskets, split_baskets_by_size
from saleday.operators.cooccurrence import CooccurrenceGraph
from saleday.operators.itemsets import find_frequent_itemsets
from saleday.operators.joins import lookup
from saleday.sources.tables import Source, Tables

RANK_ITERATIONS = 10
RANK_DAMPING = 0.85


def _build_baskets(order_lines: DataFrame) -> Baskets:
    return split_baskets_by_size(
        order_lines.selectExpr("order_id AS basket", "item_id AS item")
    )


def copurchase_item_rank(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute PageRank on the co-purchase graph to find central items whose deals drive sales."""
    graph = CooccurrenceGraph(
        _build_baskets(Tables(spark, data_dir)["order_item_fact"])
    )
    scores = graph.page_rank(RANK_ITERATIONS, RANK_DAMPING).hint("merge")
    return (
        graph.neighbour_counts()
        .join(scores, "item")
        .withColumnRenamed("item", "item_id")
    )


def frequent_item_sets(
    spark: SparkSession, data_dir: Source, min_baskets: int = 5
) -> DataFrame:
    """Find frequent item pairs and triples outside bundles, as candidates for new bundle deals.

    `lift` is the ratio of observed support to the support expected if the items were independent.
    """
    baskets = _build_baskets(
        Tables(spark, data_dir)["order_item_fact"].filter("bundle_deal_id IS NULL")
    )
    itemsets = find_frequent_itemsets(baskets, min_baskets, max_size=3)
    support = col("baskets") / max(baskets.total(), 1)
    item_support = itemsets.filter("size(items) = 1").select(
        get("items", 0).alias("item"), support.alias("item_share")
    )
    itemset_members = itemsets.filter("size(items) > 1").withColumn(
        "item", explode("items")
    )
    return (
        lookup(itemset_members, item_support, ["item"], spread_by=["items"])
        .groupBy(col("items").alias("item_ids"), "baskets")
        .agg((support / product("item_share")).alias("lift"))
    )
