import duckdb
import numpy as np
from pyspark.sql.functions import col

from saleday.definitions import definition
from saleday.llm.ball_tree import NO_SCORE, build_tree, search_tree
from saleday.llm.queries import nearest_embeddings
from saleday.llm.top_k import quantize, top_inner_products
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int, skip_own_id: bool
):
    for query_id, query in queries:
        candidates = [
            row for row in vectors if not (skip_own_id and row[0] == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_corpus_results_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(definition("nearest_embeddings")).fetchall()
    assert_same_rows(nearest_embeddings(spark, corpus_dir), expected)


def test_ties_and_duplicates_rank_by_id_across_shards_blocks_and_rounds(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.integers(-2, 3, (300, 3)).tolist(), *[[2, 2, 2]] * 150, [0, 0, 0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::10]
    sizes = {"shard_size": 20, "block_size": 2, "leaf_size": 2}
    result_df = top_inner_products(
        table(spark, queries, SCHEMA),
        table(spark, rows, SCHEMA),
        7,
        skip_own_id=True,
        **sizes,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 7, skip_own_id=True))


def test_scores_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 1, 2]),
        (3, []),
        (4, [-1, -2, -3]),
        (5, [9]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1])]
    vectors_df = table(spark, [*valid_rows, valid_rows[-1], *invalid_rows], SCHEMA)
    expected = brute_force_top_k(
        valid_rows, [*valid_rows, valid_rows[-1]], 10, skip_own_id=False
    )
    assert_same_rows(top_inner_products(vectors_df, vectors_df, 10), expected)


def test_empty_input_returns_no_matches(spark):
    vectors_df = table(spark, [(1, [1])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert top_inner_products(vectors_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, vectors_df, 3).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    vectors_df = table(spark, list(enumerate(vectors)), "n int, vector array<float>")
    expected = enumerate([[512, -1], [], None, None, None, None])
    assert_same_rows(vectors_df.select("n", quantize(col("vector"), 1024)), expected)


def test_bounds_prune_candidates_and_shared_score_threshold_prunes_more():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (32, 8))
    vectors = centres.repeat(128, axis=0) + rng.integers(-9, 9, (4096, 8))
    tree = build_tree(np.arange(4096), vectors, 16)
    queries = vectors[::512]
    top_scores = np.sort(queries @ vectors.T)[:, :-6:-1]

    without_threshold = search_tree(
        tree, queries, np.full(len(queries), NO_SCORE), 5, None
    )
    with_threshold = search_tree(tree, queries, top_scores[:, -1], 5, None)
    assert np.array_equal(without_threshold.scores, top_scores) and np.array_equal(
        with_threshold.scores, top_scores
    )
    assert (
        with_threshold.n_scored
        < without_threshold.n_scored
        < 0.3 * len(queries) * len(vectors)
    )
