import numpy as np
import pyarrow as pa
import pytest

from saleday.llm import near_duplicates
from saleday.llm.minhash import SimilarityTest, shingle_sets, signature
from saleday.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from saleday.llm.queries import duplicate_groups
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_duplicate_groups, build_shingles
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    replace_words,
    documents,
    generate_prose,
)


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("exact", [False, True])
def test_shingle_intersection_sizes_match_brute_force(width, exact):
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, "ONE", "two words", "two words more", "É é"]
    ]
    actual = [
        set(s.tolist()) for s in shingle_sets(pa.array(texts), width, exact=exact)
    ]
    expected = [build_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    similarity_test = SimilarityTest(0.8, 1e-5)
    rng = np.random.default_rng(1)

    def generate_signature_pairs(n_shared: int, n_unique: int) -> np.ndarray:
        hashes = rng.integers(0, 2**64, (1000, n_shared + 2 * n_unique), np.uint64)
        signatures = [
            signature(shingles)
            for row in hashes
            for shingles in (row[n_unique:], row[:-n_unique])
        ]
        return np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )

    pairs = np.arange(2000).reshape(-1, 2)
    similar_signatures = generate_signature_pairs(80, 10)
    matches = similar_signatures[::2] == similar_signatures[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.mean(axis=1).std() == pytest.approx(0.025, abs=0.003)
    bands = matches[:, : similarity_test.n_bands * similarity_test.band_bytes].reshape(
        1000, similarity_test.n_bands, -1
    )
    assert bands.all(axis=2).any(axis=1).all()
    assert len(similarity_test.survivors(similar_signatures, pairs)) == 1000
    assert len(similarity_test.survivors(generate_signature_pairs(50, 25), pairs)) == 0


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    rows = [(row.doc_id, row.text) for row in corpus]
    assert_same_rows(
        duplicate_groups(spark, corpus_dir), find_duplicate_groups(rows, 3, "0.85")
    )


def test_finds_all_duplicates_when_buckets_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    original = generate_prose(1, 150)
    edit_chain = [generate_prose(2, 200)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], step, 4))
    variants = [replace_words(original, seed, 1 + seed % 7) for seed in range(200)]
    edited_variants = [
        replace_words(text, 1000 + seed, 2) for seed, text in enumerate(variants[::5])
    ]
    words = [f"w{n}" for n in range(22)]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 16/19 is just below it.
    boundary_cases = [words, words[:19], words[::-1][:21], words[::-1][:18]]
    texts = [
        *edit_chain,
        *variants,
        *edited_variants,
        *[variants[0].upper()] * 50,
        *map(" ".join, boundary_cases),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, start=100)]

    groups_df = find_near_duplicates(documents(spark, rows), width=3, threshold=0.85)
    assert_same_rows(groups_df, find_duplicate_groups(rows, 3, "0.85"))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_prose(3, 300)
    other_text = generate_prose(4, 60)
    expected = [(1, text), (4, other_text), (5, None), (6, None), (7, ""), (None, text)]
    docs_df = documents(
        spark, [*expected, (2, text), (3, replace_words(text, 0, 2)), (4, other_text)]
    )
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, expected))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_finds_large_duplicate_groups_without_broadcast(spark, no_broadcast):
    rows = [(n, generate_prose(1, 200)) for n in range(30)]
    rows += [(100 + n, replace_words(generate_prose(2, 200), n, 1)) for n in range(30)]
    rows += [(200 + n, generate_prose(200 + n, 200)) for n in range(30)]
    groups_df = find_near_duplicates(documents(spark, rows))
    assert_same_rows(groups_df, find_duplicate_groups(rows, 5, "0.8"))
