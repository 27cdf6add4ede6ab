"""Segment shops by sales behaviour, to complement their assigned tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from saleday.functions.clock import placed_on
from saleday.functions.logic import flag
from saleday.functions.orders import is_flash_sale
from saleday.plans.report.campaigns import Calendar
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

FEATURES = ["log_lines", "flash_share", "rebate_share", "dday_share"]


def _standardised(shops: DataFrame) -> Column:
    """Return the features as a vector of z-scores, using 0 for zero-variance features."""
    stats = shops.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    return array_to_vector(array(*z_scores))


def shop_segments(
    spark: SparkSession, data_dir: Source, segments: int = 5
) -> DataFrame:
    """Cluster shops with k-means on order line volume and flash sale, rebate and D-day shares.

    Segments are numbered in ascending order of volume.
    """
    tables = Tables(spark, data_dir)
    shops = materialize(
        tables["order_item_fact"]
        .groupBy("shop_id")
        .agg(
            log(count("*")).alias("log_lines"),
            avg(flag(is_flash_sale())).alias("flash_share"),
            avg(flag(col("rebate_amt") > 0)).alias("rebate_share"),
            avg(flag(placed_on(Calendar(tables).ddays()))).alias("dday_share"),
        )
    )
    if shops.isEmpty():
        return shops.withColumn("segment", lit(0))
    features_df = shops.withColumn("features", _standardised(shops))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=segments, seed=1, maxIter=100, tol=1e-2, solver="row").fit(
        features_df
    )

    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment_ids = lit(
        [sorted_clusters.index(cluster) for cluster in range(len(centroids))]
    )
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*shops.columns, segment)
