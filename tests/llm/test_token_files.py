import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saleday.llm.queries import token_file_index
from saleday.llm.range_coder import MAX_ID, decode_ids, encode_ids
from saleday.llm.token_files import (
    CorruptBlockError,
    DocumentBatch,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from saleday.llm.tokenizer import PieceEncoder, distribute_encoder
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_prose

FRAGMENTS = [
    *" \n\t\u00a0\u2028'.,<|1aZé日😀",
    " ",
    "  ",
    "'s",
    "ll",
    "the",
    "<|endoftext|>",
]
RNG = np.random.default_rng(0)


def test_piece_encoder_matches_reference_tokenizer(tokenizer_file, encode):
    encoder = PieceEncoder(Path(tokenizer_file).read_text())

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4
        )
    )
    def assert_matches_reference(texts):
        ids, sizes = encoder.encode(pa.array(["skipped", *texts])[1:]).terminated(0)
        assert ids.tolist() == [id_ for text in texts for id_ in [*encode(text), 0]]
        assert sizes.tolist() == [len(encode(text)) + 1 for text in texts]

    assert_matches_reference()
    unicode_text = " ".join(f"a{chr(code_point)}b" for code_point in range(0x500))
    assert encoder.encode(pa.array([unicode_text])).ids.tolist() == encode(unicode_text)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        distribute_encoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    "ids",
    [[], [0], [MAX_ID], [7] * 100_000, range(513), RNG.integers(0, MAX_ID, 300_000)]
    + [RNG.zipf(1.2, size) % 50_000 for size in (511, 512, 1025, 200_001)],
    ids=lambda ids: f"{len(ids)} ids",
)
def test_range_coder_round_trips_token_ids(ids):
    ids = np.array(ids, "<u4")
    assert np.array_equal(decode_ids(encode_ids(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_adapts_to_each_context_order(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(0, 64, (64,) * order)
    ids = rng.integers(0, 64, 200_000).tolist()
    for index in np.flatnonzero(rng.random(len(ids) - 2) < 0.9) + 2:
        ids[index] = transitions[tuple(ids[index - order : index])]
    # Context determines 90% of the IDs: entropy is 1.1 bits per ID, versus 6 without context.
    assert 8 * len(encode_ids(np.array(ids, "<u4"))) / len(ids) < 1.5


def test_detects_block_corruption():
    block = pack_block(
        DocumentBatch(np.array([[5, 0, 40]]), np.arange(40, dtype="<u4"))
    )
    # Deliberately corrupt the block by truncating it or flipping a bit in each byte in turn.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [b"", block[:-1], *flipped_blocks]:
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupt_block)


def test_sample_corpus_round_trips_in_doc_id_order(spark, corpus_dir, corpus, encode):
    expected, start = [], 0
    for row in sorted(corpus):
        ids = np.array([*encode(row.text), 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(token_file_index(spark, corpus_dir), expected)


def test_edge_cases_round_trip_across_files_and_blocks(
    spark, encode, tmp_path, setting
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(2**62 + n, generate_prose(n, n)) for n in range(80)],
    ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(
            documents(spark, rows), f"{tmp_path}/out", end_id=50256, block_ids=1000
        )
    assert len(list(tmp_path.glob("out/*.parquet"))) > 4

    actual = sorted(
        read_token_files(spark, f"{tmp_path}/out").collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        [(doc_id, [*encode(text), 50256]) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]


def test_empty_input_writes_no_blocks(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/out")
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
