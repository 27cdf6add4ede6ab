"""Queries that run each corpus operator on a full table with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, crc32, length, lit

from saleday.llm.licences import known_licences, scan_licences
from saleday.llm.main_text import extract_main_text
from saleday.llm.mixing import plan_mix, round_robin_weights
from saleday.llm.near_duplicates import find_near_duplicates
from saleday.llm.packing import pack_documents
from saleday.llm.quality import BASE_RULES, evaluate_quality
from saleday.llm.token_files import read_token_files, write_token_files
from saleday.llm.top_k import quantize, top_inner_products
from saleday.llm.url_filter import evaluate_urls, create_rule_table
from saleday.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_COPIES = 2
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by quantized inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, 10, skip_own_id=True
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the training sequences."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether any base rule failed."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "n_stop_words",
        "n_lines",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked by a rule matching its URL or an alias."""
    evaluated_pages = evaluate_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return evaluated_pages.drop("url")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return an index with checksums."""
    path = new_scratch_path(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or declares."""
    licence_matches = scan_licences(
        read_table(spark, data_dir, "documents"), known_licences(spark)
    )
    return licence_matches.withColumn("licence_ids", array_join("licence_ids", ","))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    weights = round_robin_weights(SOURCE_WEIGHTS)
    mix = plan_mix(docs, weights, scale=MIX_SCALE, max_copies=MAX_COPIES)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
