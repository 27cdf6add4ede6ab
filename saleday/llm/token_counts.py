"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens. An edit locates the
affected leaves by character offset, re-encodes only those, and updates their ancestors' sums.
The tree is stored in the same row as the text, so counting and editing need no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saleday.llm.batches import (
    array_from_buffer,
    values_buffer,
    sizes_to_offsets,
    positions_within_runs,
    slice_text_batches,
)
from saleday.llm.segment_tree import CHARS, TOKENS, SegmentTree
from saleday.llm.text import text_or_empty
from saleday.llm.tokenizer import PieceEncoder, distribute_encoder

# Pieces (roughly words) in a new leaf, and the most it can hold after edits before it must split.
LEAF_PIECES, MAX_LEAF_PIECES = 16, 32

_TOKEN_COUNT_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"
_EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and a `tree` for later edits per (doc_id, text) row.

    Null text becomes an empty string with 0 tokens. Rows are processed independently, so
    duplicates and null ids are preserved. Other columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            trees = list(
                map(SegmentTree.of, _leaves(get_encoder(), batch["text"], LEAF_PIECES))
            )
            yield _build_count_batch(batch["doc_id"], batch["text"], trees)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(count_partition, _TOKEN_COUNT_SCHEMA)


def apply_edits(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's `edits`, an array of (start, end, replacement), and update its token count.

    Takes and returns the columns of `count_tokens`, so calls can be chained; the tokenizer must
    stay the same. Adds `n_tokens_before` and `reencoded_chars`.

    Positions are zero-based code point offsets into the input text, with `end` exclusive. They are
    clamped to the text bounds; an `end` that is null or before `start` makes an insertion. Edits
    apply in position order, ties in array order. Overlapping edits each delete their range and
    insert their replacement (empty if null). A null array, edit or `start` is a no-op.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def edit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            yield _apply_batch_edits(batch, get_encoder())

    inputs = docs.select(
        "doc_id", "text", "n_tokens", "tree", col("edits").cast(_EDITS_TYPE)
    )
    return inputs.mapInArrow(
        edit_partition,
        f"{_TOKEN_COUNT_SCHEMA}, n_tokens_before long, reencoded_chars long",
    )


@dataclass(slots=True)
class _EditRegion:
    """A range of consecutive leaves, its character span (`start` to `end`) and its edits."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _leaves(encoder: PieceEncoder, texts: pa.Array, leaf_size: int) -> list[np.ndarray]:
    """Split each text into leaves of `leaf_size` pieces and return their (chars, tokens) counts."""
    encoded = encoder.encode(texts)
    n_leaves = -(-np.diff(encoded.text_pieces) // leaf_size)
    starts = (
        np.repeat(encoded.text_pieces[:-1], n_leaves)
        + positions_within_runs(n_leaves) * leaf_size
    )
    bounds = np.append(starts, encoded.text_pieces[-1])
    leaf_texts = array_from_buffer(
        values_buffer(texts), encoded.piece_bytes[bounds], pa.large_string()
    )
    sizes = np.column_stack(
        [pc.utf8_length(leaf_texts), np.diff(encoded.piece_ids[bounds])]
    )
    return np.split(sizes, sizes_to_offsets(n_leaves)[1:])[:-1]


def _build_count_batch(
    doc_ids: pa.Array, texts: pa.Array, trees: list[SegmentTree]
) -> pa.RecordBatch:
    counts = [tree.total(TOKENS) for tree in trees]
    serialized = [tree.to_bytes() for tree in trees]
    return pa.record_batch(
        {"doc_id": doc_ids, "text": texts, "n_tokens": counts, "tree": serialized}
    )


def _apply_batch_edits(batch: pa.RecordBatch, encoder: PieceEncoder) -> pa.RecordBatch:
    texts, trees, regions, region_texts, reencoded_chars = [], [], [], [], []
    for row in batch.select(["text", "tree", "edits"]).to_pylist():
        text, edits = row["text"], _sort_edits(row["edits"] or [], len(row["text"]))
        texts.append(_splice_text(text, 0, len(text), edits))
        trees.append(SegmentTree(row["tree"]))
        regions.append(_find_affected_regions(trees[-1], edits))
        parts = [
            _splice_text(text, region.start, region.end, region.edits)
            for region in regions[-1]
        ]
        region_texts += parts
        reencoded_chars.append(sum(map(len, parts)))

    leaves = iter(
        _leaves(encoder, pa.array(region_texts, pa.large_string()), MAX_LEAF_PIECES)
    )
    trees = [
        _update_tree(tree, [(region, next(leaves).tolist()) for region in doc_regions])
        for tree, doc_regions in zip(trees, regions, strict=True)
    ]
    return (
        _build_count_batch(batch["doc_id"], pa.array(texts, pa.string()), trees)
        .append_column("n_tokens_before", batch["n_tokens"])
        .append_column("reencoded_chars", pa.array(reencoded_chars))
    )


def _sort_edits(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    spans = []
    for edit in edits:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), text_length)
            end = min(max(edit["end"] or 0, start), text_length)
            spans.append((start, end, edit["replacement"] or ""))
    return sorted(spans, key=lambda span: span[0])


def _splice_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = max(start, edit_end)
    return "".join([*parts, text[start:end]])


def _find_affected_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Return the leaf ranges affected by the edits, including surrounding context.

    A piece boundary depends on one character before it and two after it. Each region therefore
    extends from two characters before an edit to one after it, which keeps the region's own
    boundaries valid.
    """
    regions = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(edit[0] - 2)
        last_leaf, _, end = tree.locate(min(edit[1], tree.total(CHARS) - 1))
        if regions and first_leaf <= regions[-1].last_leaf:
            region = regions[-1]
            region.last_leaf, region.end = max(
                (region.last_leaf, region.end), (last_leaf, end)
            )
            region.edits.append(edit)
        else:
            regions.append(_EditRegion(first_leaf, last_leaf, start, end, [edit]))
    return regions


def _update_tree(
    tree: SegmentTree, changes: list[tuple[_EditRegion, list[list[int]]]]
) -> SegmentTree:
    """Replace each region's leaves, rebuilding the tree only if a region needs more leaves."""
    if any(
        len(new_leaves) > region.last_leaf - region.first_leaf + 1
        for region, new_leaves in changes
    ):
        leaves = tree.leaves()
        for region, new_leaves in reversed(changes):
            leaves[region.first_leaf : region.last_leaf + 1] = new_leaves
        return SegmentTree.of([leaf for leaf in leaves if leaf[CHARS]])
    for region, new_leaves in changes:
        leaf_indices = range(region.first_leaf, region.last_leaf + 1)
        for index, leaf in zip_longest(leaf_indices, new_leaves, fillvalue=(0, 0)):
            tree.update(index, *leaf)
    return tree
