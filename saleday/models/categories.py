"""Predict categories from item names for uncategorised items, which no owner sees in the report."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_extract_all,
)

from saleday import defaults
from saleday.functions.logic import first_matching_label
from saleday.plans.report.catalogue import get_variant_categories
from saleday.sources.scratch import materialize
from saleday.sources.small import collect_distinct_values
from saleday.sources.tables import Source, Tables

# Hold out one in five labelled items as a test set, so accuracy can be measured from the output.
HOLDOUT_MODULUS = 5

_WORD = r"[\p{L}\p{M}]+"
_NUM_HASH_FEATURES = 2**18


def _with_word_features(items: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(coalesce("item_name", lit(""))), lit(_WORD), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(items.withColumn("words", words))


def category_from_item_name(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Predict each item's main category from the words in its name using naive Bayes."""
    variants = get_variant_categories(
        Tables(spark, data_dir), catalogue_day, "item_name"
    )
    first_variant = expr(
        "min_by(struct(item_name, main_category AS known_category), model_id)"
    )
    dataset_split = first_matching_label(
        {
            "unlabelled": isnull("known_category"),
            "test": col("item_id") % HOLDOUT_MODULUS == 0,
        },
        otherwise="train",
    )
    items = variants.groupBy("item_id").agg(first_variant.alias("variant"))
    items = materialize(
        items.select("item_id", "variant.*").withColumn("usage", dataset_split)
    )

    train_df = items.filter("usage = 'train'")
    categories = collect_distinct_values(train_df, "known_category")
    category_names = lit(categories).cast("array<string>")
    if len(categories) > 1:
        label = array_position(category_names, col("known_category")) - 1
        model = NaiveBayes().fit(
            _with_word_features(train_df).withColumn("label", label)
        )
        items = model.transform(_with_word_features(items))
    else:
        items = items.withColumn("prediction", lit(0))
    predicted = get(category_names, col("prediction").cast("int")).alias(
        "predicted_category"
    )
    return items.select("item_id", "known_category", "usage", predicted)
