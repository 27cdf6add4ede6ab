"""Exact top-k inner-product search by branch and bound, with one ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size; neither is
broadcast. Every block searches every shard, in waves of growing size. Each query's k-th best score
is the next wave's threshold, so later shards prune from the root and return only improvements.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from saleday.llm.ball_tree import (
    NO_SCORE,
    BallTree,
    build_tree,
    from_bytes,
    search_tree,
    to_bytes,
)
from saleday.operators.ordered import top_n_per_group
from saleday.sources.scratch import scratch_scope, write_scratch_table
from saleday.sources.small import create_local_df

_WAVE_GROWTH = 16
_BLOCKS_PER_COPY = 16
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_size: int = 8192,
    block_size: int = 2048,
    leaf_size: int = 64,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, breaking ties by ascending id.

    Both inputs have `vec_id` and an integer array `vector`; other columns are ignored. Returns
    `query_id`, 1-based `rank`, `vec_id` and `score`. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded, and scores saturate at 64 bits. Duplicate candidates
    are ranked separately; queries are deduplicated by id, keeping the greatest vector. The three
    size parameters affect only memory use and speed.
    """
    with scratch_scope() as retain:
        queries = write_scratch_table(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        n_shards = vectors.count() // shard_size + 1
        n_blocks = queries.count() // block_size + 1
        # Salt with the input partition id to spread exact duplicates; it is stable across retries.
        shard = pmod(xxhash64("vec_id", spark_partition_id()), n_shards)
        shards = (
            _filter_valid_vectors(vectors).withColumn("shard", shard).groupBy("shard")
        )
        trees = write_scratch_table(
            shards.applyInArrow(
                lambda s: _build_shard_tree(s, leaf_size), "shard long, tree binary"
            )
        )
        trees = _replicate_trees(trees, n_blocks)
        queries = queries.withColumn("block", pmod(xxhash64("vec_id"), n_blocks))

        top_matches = create_local_df(
            queries.sparkSession, [], f"{_MATCH_SCHEMA}, place int"
        )
        for wave in _iter_shard_waves(n_shards):
            thresholds = top_matches.filter(col("place") == k).selectExpr(
                "query_id AS vec_id", "score"
            )
            blocks = queries.join(thresholds, "vec_id", "left").groupBy("block")
            blocks = blocks.applyInArrow(_block, "block long, queries binary")
            block_tree_pairs = _assign_blocks_to_shards(blocks, wave, n_shards).join(
                trees, ["shard", "copy"]
            )
            new_matches = block_tree_pairs.mapInArrow(
                partial(_search_shards, k, skip_own_id), _MATCH_SCHEMA
            )
            order_by = [desc("score"), asc("vec_id")]
            top_matches = write_scratch_table(
                top_n_per_group(
                    top_matches.drop("place").union(new_matches),
                    ["query_id"],
                    order_by,
                    k,
                )
            )
        return retain(
            top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    typed_columns = col("vec_id").cast("long"), col("vector").cast("array<long>")
    return df.filter(is_valid).select(*typed_columns)


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * _WAVE_GROWTH


def _assign_blocks_to_shards(
    blocks: DataFrame, wave: range, n_shards: int
) -> DataFrame:
    """Pair each block with its shards for this wave, staggering start shards to balance load."""
    steps = explode(sequence(lit(wave[0]), lit(wave[-1]))).alias("step")
    return blocks.select("*", steps).select(
        ((col("block") + col("step")) % n_shards).alias("shard"),
        floor(col("block") / _BLOCKS_PER_COPY).alias("copy"),
        "queries",
    )


def _replicate_trees(trees: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each tree once per `_BLOCKS_PER_COPY` blocks so no task receives all queries."""
    replica_ids = explode(sequence(lit(0), lit((n_blocks - 1) // _BLOCKS_PER_COPY)))
    return trees.withColumn("copy", replica_ids).hint("merge")


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as zero-padded matrix rows, using int16 if the values fit."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dtype = np.int16 if np.array_equal(values, values.astype(np.int16)) else np.int64
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _build_shard_tree(shard: pa.Table, leaf_size: int) -> pa.Table:
    tree = build_tree(
        shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), leaf_size
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [to_bytes(*tree)]})


def _block(block: pa.Table) -> pa.Table:
    thresholds = block["score"].fill_null(NO_SCORE).to_numpy()
    serialized = to_bytes(
        block["vec_id"].to_numpy(), _to_padded_matrix(block["vector"]), thresholds
    )
    return pa.table({"block": block["block"][:1], "queries": [serialized]})


def _search_shards(
    k: int, skip_own_id: bool, visits: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in visits:
        for tree, block in zip(batch["tree"], batch["queries"], strict=True):
            query_ids, queries, thresholds = from_bytes(block.as_py())
            tree = BallTree(*from_bytes(tree.as_py()))
            matches = search_tree(
                tree, queries, thresholds, k, query_ids if skip_own_id else None
            )
            hits = np.nonzero(matches.scores != NO_SCORE)
            columns = [query_ids[hits[0]], matches.ids[hits], matches.scores[hits]]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])
