"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). All but the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from saleday.llm.mixing import mix_sources, round_robin_weights
from saleday.llm.near_duplicates import drop_near_duplicates
from saleday.llm.packing import pack_documents
from saleday.llm.quality import filter_quality
from saleday.llm.queries import (
    MAX_COPIES,
    MIX_SCALE,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
)
from saleday.sources.scratch import drop_scratch_tables, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of 5-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Upsampled copies keep the original id."""
    weights = round_robin_weights(SOURCE_WEIGHTS)
    return mix_sources(docs, weights, scale=MIX_SCALE, max_copies=MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign them positions in training sequences."""
    return pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to shared storage and deleted after the next write.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs
