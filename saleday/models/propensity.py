"""Predict which active variants will sell in the coming days, to tell dead stock from slow movers.

A logistic regression is trained on the latest period as long as the horizon, with features as of
its start and a label for whether the variant sold during it. It then scores the current features.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, log1p

from saleday.functions.catalogue import is_active
from saleday.functions.clock import SECONDS_PER_DAY, day_end_epoch
from saleday.functions.logic import flag, holds
from saleday.functions.measures import zero_if_null
from saleday.operators.joins import lookup
from saleday.operators.snapshots import filter_snapshot_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

SCORING_DAY = date(2024, 10, 25)
HORIZON = timedelta(days=6)

_RECENT_SECONDS = 21 * SECONDS_PER_DAY

# Cap on the age feature: a variant this old has been listed for the entire sales history.
_MATURE_DAYS = 90


def _line_counts(prefix: str, cutoff: int) -> list[Column]:
    """Count order lines up to `cutoff`, in the recent window before it and in the horizon after."""
    order_time = col("create_timestamp")
    horizon_end = cutoff + int(HORIZON.total_seconds())
    return [
        count_if(order_time <= cutoff).alias(f"{prefix}_all"),
        count_if(order_time.between(cutoff - _RECENT_SECONDS + 1, cutoff)).alias(
            f"{prefix}_recent"
        ),
        count_if(order_time.between(cutoff + 1, horizon_end)).alias(f"{prefix}_after"),
    ]


def _build_examples(variants: DataFrame, prefix: str, cutoff: int) -> DataFrame:
    """Build the `features` vector as of `cutoff` and the `did_sell` label for the horizon after."""
    line_count = col(f"{prefix}_all")
    age_days = (cutoff - col("model_create_timestamp").cast("double")) / SECONDS_PER_DAY
    features = {
        "sales": log1p(line_count),
        "recent_sales": log1p(f"{prefix}_recent"),
        "has_sold": flag(line_count > 0),
        "sibling_sales": log1p(
            (col(f"{prefix}_item") - line_count) / col("item_variants")
        ),
        "age": log1p(greatest(least(age_days, lit(_MATURE_DAYS)), lit(0))),
        "is_sold_out": flag(col("model_stock") <= 0),
        "is_item_normal": flag(col("item_status") == 1),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(variants.withColumns(features)).select(
        *VARIANT_KEY, (col(f"{prefix}_after") > 0).alias("did_sell"), "features"
    )


def variant_sale_propensity(
    spark: SparkSession, data_dir: Source, scoring_day: date = SCORING_DAY
) -> DataFrame:
    """Predict each active variant's probability of a sale in the six days after `scoring_day`.

    The `did_sell` label is the only column that uses data from after that day.
    """
    tables = Tables(spark, data_dir)
    train_cutoff = day_end_epoch(scoring_day - HORIZON)
    scoring_cutoff = day_end_epoch(scoring_day)
    sales = (
        tables["order_item_fact"]
        .filter(col("create_timestamp") <= day_end_epoch(scoring_day + HORIZON))
        .groupBy(*VARIANT_KEY)
        .agg(
            *_line_counts("past", train_cutoff),
            *_line_counts("present", scoring_cutoff),
        )
    )
    variants = materialize(
        filter_snapshot_days(tables["model_dim"], scoring_day)
        .filter(is_active())
        .select(*VARIANT_KEY, "model_create_timestamp", "model_stock", "item_status")
        .join(sales, VARIANT_KEY, "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in sales.columns
                if name not in VARIANT_KEY
            }
        )
    )
    item_stats = variants.groupBy("item_id").agg(
        count("*").alias("item_variants"),
        F.sum("past_all").alias("past_item"),
        F.sum("present_all").alias("present_item"),
    )
    variants = lookup(variants, item_stats, ["item_id"], spread_by=["model_id"])

    train_variants = variants.filter(
        ~holds(col("model_create_timestamp") > train_cutoff)
    )
    train_df = _build_examples(train_variants, "past", train_cutoff).selectExpr(
        "features", "double(did_sell) AS label"
    )
    train_df = materialize(train_df)
    num_examples, num_positives = train_df.agg(
        count("*"), zero_if_null(F.sum("label"))
    ).first()
    scoring_df = _build_examples(variants, "present", scoring_cutoff)
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        )
        scored = regression.fit(train_df).transform(scoring_df)
    else:
        scored = scoring_df.withColumn(
            "prediction", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(
        *VARIANT_KEY, "did_sell", F.round("prediction", 6).alias("sale_probability")
    )
