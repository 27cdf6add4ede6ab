import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from saleday.llm.cutting_stock import find_best_patterns, pack_greedily, plan_patterns
from saleday.llm.packing import assemble_sequences, pack_documents
from saleday.llm.queries import packed_pieces
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_prose


def iter_token_chunks(rows: list[tuple], encode, capacity: int):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def get_sequence_lengths(chunks: list) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs and chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(25))
def test_patterns_fit_capacity_and_meet_demand_exactly(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 200)
    lengths = rng.sample(range(1, capacity + 1), rng.randint(1, capacity))
    demand = {
        length: rng.randint(1, rng.choice([1, 9, 10**3, 10**10])) for length in lengths
    }
    packed_counts = Counter()
    for pattern, n_sequences in plan_patterns(demand, capacity):
        assert n_sequences > 0 and sum(pattern.elements()) <= capacity
        packed_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == demand


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # 51 + 17 + 16 + 16 and 28 + 28 + 22 + 22 both fill a sequence.
    demand = {51: 6000, 17: 6000, 16: 12_000, 28: 6000, 22: 6000}
    assert sum(n_sequences for _, n_sequences in pack_greedily(demand, 100)) > 9100
    assert sum(n_sequences for _, n_sequences in plan_patterns(demand, 100)) == 9000


def test_knapsack_pricing_finds_best_pattern_per_length():
    patterns = find_best_patterns(np.array([3, 4, 7]), np.array([0.3, 0.45, 0.6]), 10)
    assert patterns.tolist() == [[2, 1, 0], [2, 1, 0], [1, 0, 1]]


def test_packs_entire_sample_corpus_with_little_padding(
    spark, corpus_dir, corpus, encode
):
    chunks = packed_pieces(spark, corpus_dir).collect()
    expected = iter_token_chunks(
        [(row.doc_id, row.text) for row in corpus], encode, 1024
    )
    assert_same_rows(
        [(c.doc_id, c.start, c.length, c.doc_tokens, c.ids_crc32) for c in chunks],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_packs_edge_cases_and_skewed_lengths_without_broadcast(
    spark, encode, no_broadcast
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(99, "a copy")] * 200,
        *[(n, generate_prose(n, n)) for n in range(20, 60)],
    ]
    packed_df = pack_documents(documents(spark, rows), 64)
    chunks = packed_df.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], iter_token_chunks(rows, encode, 64)
    )
    assert max(get_sequence_lengths(chunks)) <= 64

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id] += chunk.ids
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), 64).collect() == []
