import random

from pyspark.sql.functions import lit

from saleday.llm.segment_tree import CHARS, TOKENS, SegmentTree
from saleday.llm.token_counts import apply_edits, count_tokens
from saleday.sources.small import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_prose

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)
FRAGMENTS = [
    "",
    " ",
    " ",
    "\n",
    "\n\n",
    "'",
    "s",
    "'ll",
    ".",
    "a",
    "the",
    " of",
    "é",
    "😀",
    "7",
]


def join_and_apply_edits(counts_df, edits: dict):
    edits_df = create_local_df(
        counts_df.sparkSession, list(edits.items()), EDITS_SCHEMA
    )
    return apply_edits(counts_df.join(edits_df, "doc_id", "left"))


def test_segment_tree_skips_empty_leaves_and_maintains_totals():
    tree = SegmentTree.of([(3, 1), (0, 0), (4, 2)])
    assert [tree.locate(offset) for offset in (-1, 2, 3, 6)] == [(0, 0, 3)] * 2 + [
        (2, 3, 7)
    ] * 2
    tree.update(1, 5, 4)
    tree = SegmentTree(tree.to_bytes())
    assert (tree.total(CHARS), tree.total(TOKENS), tree.locate(8)) == (
        12,
        7,
        (2, 8, 12),
    )


def test_edge_case_counts_match_reference_tokenizer(spark, encode):
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = [
        (doc_id, text or "", len(encode(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(counts_df.drop("tree"), expected)
    assert_same_rows(
        join_and_apply_edits(counts_df, {}).select("doc_id", "text", "n_tokens"),
        expected,
    )


def test_counts_stay_exact_after_successive_edits(spark, encode):
    rng = random.Random(1)

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: generate_text(300) for doc_id in range(600)}
    counts_df = count_tokens(documents(spark, list(texts.items())))
    for _ in range(3):
        edits = {}
        for doc_id, text in texts.items():
            offsets = sorted(
                rng.randint(0, len(text)) for _ in range(rng.randint(0, 8))
            )
            spans = [
                (a, min(b, a + rng.choice([0, 1, 2, 500])))
                for a, b in zip(offsets, offsets[1:])
            ]
            edits[doc_id] = [
                (*span, generate_text(rng.choice([1, 2, 2, 200]))) for span in spans
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = join_and_apply_edits(counts_df, edits)
    expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts.items()]
    assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_handles_edge_case_edits(spark, encode):
    cases = [
        ([(-5, 2, "X"), (9, 99, "Y")], "X2345678Y"),
        ([(4, None, "a"), (4, 1, "b"), (2, 3, None)], "013ab456789"),
        ([(1, 8, "a"), (2, 4, "b"), (6, 9, "c")], "0abc9"),
        ([None, (None, 3, "x")], "0123456789"),
        ([(0, 10, "")], ""),
    ]
    counts_df = count_tokens(
        documents(spark, [(n, "0123456789") for n in range(len(cases))])
    )
    result_df = join_and_apply_edits(
        counts_df, {n: edits for n, (edits, _) in enumerate(cases)}
    )
    expected = [(n, text, len(encode(text))) for n, (_, text) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_reencodes_only_short_span_of_long_text(spark, encode):
    text = generate_prose(1, 20_000)
    counts_df = count_tokens(documents(spark, [(1, text)]))
    (row,) = join_and_apply_edits(counts_df, {1: [(50_000, 50_004, "new")]}).collect()
    assert (row.n_tokens_before, row.n_tokens) == (
        len(encode(text)),
        len(encode(row.text)),
    )
    assert 0 < row.reencoded_chars < 300


def test_empty_input_returns_no_counts(spark):
    counts_df = count_tokens(documents(spark, []))
    assert apply_edits(counts_df.withColumn("edits", lit(None))).collect() == []
