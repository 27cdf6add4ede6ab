"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one node. Nodes that match in a band share a
bucket. Only connected components are needed, so buckets are never expanded into all pairs:

1. Compare each member with its bucket's hub. This takes linear time and connects duplicate groups.
2. Compare members still outside the hub's component with all members of other components. This
   ensures that no candidate is missed, regardless of bucket size.

Both steps run on tiles of bounded size. Each tile first prunes pairs using only signatures. Text
is shuffled only for the remaining candidates, and only a spanning forest of the edges is returned.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from saleday.llm.batches import (
    byte_offsets,
    values_buffer,
    sizes_to_offsets,
    small_batches,
    slice_text_batches,
)
from saleday.llm.minhash import SIGNATURE_BYTES, SimilarityTest, shingle_sets, signature
from saleday.llm.text import text_or_empty, row_as_struct
from saleday.operators.components import connected_components, relabel_components
from saleday.operators.joins import lookup
from saleday.operators.snapshots import latest_per_key
from saleday.sources.scratch import scratch_scope, write_scratch_table

# A tile holds one or two blocks. These limit the average node count and text bytes per block.
BLOCK_NODES, BLOCK_BYTES = 512, 4 << 20

_ROW_KEY = ["doc_id", "text_hash"]
_SKETCH_SCHEMA = """
    doc_id long, text_hash long, n_shingles long, n_bytes long, digest binary, signature binary"""


def find_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Group (doc_id, text) rows into connected components of near-duplicates.

    Two documents match if the Jaccard similarity of their `shingle_sets` is at least `threshold`.
    There are no false positives. The false negative rate is about `miss_probability` at the
    threshold and much lower above it. Each output row has `doc_id`, `n_shingles`, `component_id`
    (the smallest id in its group) and `kept` (whether `doc_id` equals `component_id`).

    Text that is null or has no words never matches. Rows with a null id never match and are
    kept. Duplicate rows produce identical output rows, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(
        docs, width, SimilarityTest(threshold, miss_probability)
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Keep the full row with the smallest id in each `find_near_duplicates` group.

    Rows with the same id and text are always deduplicated. They are partially aggregated before
    the only shuffle of full rows, which the join reuses.
    """
    groups = _assign_duplicate_groups(
        docs, width, SimilarityTest(threshold, miss_probability)
    )
    duplicate_keys = (
        groups.filter("NOT is_first").select(*_ROW_KEY, "is_first").distinct()
    )
    unique_rows = latest_per_key(
        docs.select(*_row_key_columns(), row_as_struct(docs)), _ROW_KEY, "doc_id"
    )
    # Spark would push an anti join below the deduplication, sending all copies of a row to one task.
    return (
        unique_rows.join(duplicate_keys, _ROW_KEY, "left")
        .filter("is_first IS NULL")
        .select("row.*")
    )


def _row_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def _assign_duplicate_groups(
    docs: DataFrame, width: int, test: SimilarityTest
) -> DataFrame:
    """Return each row's `component_id` and `is_first` flag. The flag is null for singletons."""
    texts = docs.select(*_row_key_columns(), text_or_empty().alias("text"))
    with scratch_scope() as persist_result, small_batches(docs.sparkSession):
        sketches = write_scratch_table(
            texts.mapInArrow(partial(_compute_sketches, width), _SKETCH_SCHEMA)
        )
        is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        first_row = F.min(struct(*_ROW_KEY, "n_bytes", "signature")).alias("first")
        nodes = write_scratch_table(
            sketches.filter(is_matchable)
            .groupBy("digest")
            .agg(first_row, count("*").alias("n_rows"))
            .select(
                monotonically_increasing_id().alias("node"),
                "digest",
                "first.*",
                "n_rows",
            )
        )
        labelled_nodes = write_scratch_table(
            nodes.join(
                _find_components(nodes, texts, width, test), "node", "left"
            ).selectExpr(
                "digest", *_ROW_KEY, "n_rows", "coalesce(component, node) AS component"
            )
        )
        canonical_keys = (
            labelled_nodes.groupBy("component")
            .agg(F.min(struct(*_ROW_KEY)).alias("first"), F.sum("n_rows").alias("size"))
            .filter("size > 1")
        )
        grouped_nodes = lookup(
            labelled_nodes,
            canonical_keys,
            ["component"],
            spread_by=["digest"],
            how="inner",
        )
        rows = lookup(
            sketches,
            grouped_nodes.select("digest", "first"),
            ["digest"],
            spread_by=_ROW_KEY,
        )
        canonical_key = when(is_matchable, col("first"))
        return persist_result(
            rows.select(
                *_ROW_KEY,
                "n_shingles",
                coalesce(canonical_key["doc_id"], "doc_id").alias("component_id"),
                (canonical_key == struct(*_ROW_KEY)).alias("is_first"),
            )
        )


def _compute_sketches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text"):
        doc_shingles = shingle_sets(batch["text"], width, exact=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "n_bytes": np.diff(byte_offsets(batch["text"])),
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "signature": [signature(shingles) for shingles in doc_shingles],
            }
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, width: int, test: SimilarityTest
) -> DataFrame:
    """Return the `component` of each `node` that shares an LSH bucket with another node."""
    members = write_scratch_table(_bucket_members(nodes, test))
    bucket_load_totals = members.groupBy("node").agg(
        F.sum("bucket_load").alias("reach")
    )
    candidates = write_scratch_table(
        nodes.join(bucket_load_totals, "node")
        .join(texts, _ROW_KEY)
        .dropDuplicates(_ROW_KEY)
        .select("node", "reach", "signature", "text")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_signatures = tiles.join(
            candidates.select("node", "signature"), "node"
        ).groupBy("tile")
        remaining_candidates = with_signatures.applyInArrow(
            lambda tile: _prune_candidate_pairs(tile, test),
            "tile long, node long, component long, partners binary",
        )
        with_texts = remaining_candidates.join(
            candidates.select("node", "text"), "node"
        ).groupBy("tile")
        return with_texts.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, width, test), "a long, b long"
        )

    members = write_scratch_table(_with_hubs(members, candidates))
    singletons = candidates.selectExpr("node", "node AS component")
    labels = write_scratch_table(
        relabel_components(
            singletons, connected_components(find_edges(_build_hub_tiles(members)))
        )
    )
    return relabel_components(
        labels, connected_components(find_edges(_build_non_hub_tiles(members, labels)))
    )


def _bucket_members(nodes: DataFrame, test: SimilarityTest) -> DataFrame:
    """Return the members of multi-node buckets. `load` is a node's share of a block's bytes."""
    band_bytes = test.band_bytes
    bands = [
        substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(test.n_bands)
    ]
    buckets = array(*(xxhash64(lit(band), key) for band, key in enumerate(bands)))
    load = least(greatest("n_bytes", lit(BLOCK_BYTES // BLOCK_NODES)), lit(BLOCK_BYTES))
    node_buckets = nodes.select(
        "node", load.alias("load"), posexplode(buckets).alias("band", "bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("bucket_size"), F.sum("load").alias("bucket_load"))
        .filter("bucket_size > 1")
    )
    return lookup(
        node_buckets,
        shared_buckets,
        ["bucket"],
        spread_by=["node"],
        how="inner",
        keys_in=node_buckets,
    )


def _with_hubs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each bucket's `hub`: the member with the highest total bucket load, likely the original."""
    hubs = (
        members.join(candidates.select("node", "reach"), "node")
        .groupBy("bucket")
        .agg(F.max(struct("reach", col("node").alias("hub"))).alias("best"))
    )
    return lookup(
        members, hubs.select("bucket", "best.*"), ["bucket"], spread_by=["node"]
    )


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_BYTES)


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each hub with the other members of its buckets, one block per tile.

    Within any tile, two nodes are compared if they differ in both `side` and `component` and do
    not match in any band before `band`.
    """
    block = pmod(xxhash64("node"), _block_count(col("reach")))
    endpoints = posexplode(array("hub", "node")).alias("side", "node")
    tiles = members.filter("node != hub").select(
        xxhash64("hub", block).alias("tile"), endpoints
    )
    return tiles.distinct().selectExpr("*", "node AS component", "0 AS band")


def _build_non_hub_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles for the members of each bucket that are outside the hub's component.

    Each block of these members is paired with itself and every later block. Their blocks are
    numbered first, so members already connected to the hub are never compared with each other.
    """
    hub_labels = labels.selectExpr("node AS hub", "component AS hub_component")
    labelled_members = members.filter("bucket_size > 2").join(labels, "node")
    flagged_members = write_scratch_table(
        lookup(
            labelled_members, hub_labels, ["hub"], spread_by=["node"], keys_in=members
        ).selectExpr(
            "bucket",
            "band",
            "node",
            "load",
            "component",
            "component != hub_component AS outside",
        )
    )
    is_outside = col("outside")
    block_counts = (
        flagged_members.groupBy("bucket")
        .agg(
            _block_count(F.sum(when(is_outside, col("load")))).alias("outer"),
            _block_count(F.sum(when(~is_outside, col("load")))).alias("inner"),
        )
        .filter("outer > 0")
    )
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    block = when(is_outside, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        lookup(
            flagged_members, block_counts, ["bucket"], spread_by=["node"], how="inner"
        )
        .select("*", block.alias("own"), explode(paired_blocks).alias("other"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "if(own = other, node, own) AS side",
            "node",
            "component",
            "band",
        )
    )


def _prune_candidate_pairs(tile: pa.Table, test: SimilarityTest) -> pa.Table:
    """Prune pairs by signature and return remaining nodes with `partners` bitmaps in `node` order."""
    tile = tile.sort_by("node")
    side = tile["side"].to_numpy()
    component = tile["component"].to_numpy()
    signatures = values_buffer(tile["signature"].combine_chunks()).reshape(
        -1, SIGNATURE_BYTES
    )
    candidate_mask = np.triu(
        (side[:, None] != side) & (component[:, None] != component)
    )
    for band in range(tile["band"][0].as_py()):
        if not candidate_mask.any():
            break
        keys = signatures[:, band * test.band_bytes : (band + 1) * test.band_bytes]
        buckets = np.unique(
            keys.view(f"V{test.band_bytes}").ravel(), return_inverse=True
        )[1]
        candidate_mask &= buckets[:, None] != buckets

    pairs = test.survivors(signatures, np.argwhere(candidate_mask))
    adjacency = np.zeros_like(candidate_mask)
    adjacency[pairs[:, 0], pairs[:, 1]] = True
    adjacency |= adjacency.T
    paired_indices = np.flatnonzero(adjacency.any(axis=0))
    bitmaps = [
        row.tobytes()
        for row in np.packbits(
            adjacency[np.ix_(paired_indices, paired_indices)], axis=1
        )
    ]
    remaining_nodes = tile.select(["tile", "node", "component"]).take(paired_indices)
    return remaining_nodes.append_column("partners", pa.array(bitmaps, pa.binary()))


def _verify_candidate_pairs(
    tile: pa.Table, width: int, test: SimilarityTest
) -> pa.Table:
    """Return component edges (a, b) verified by exact Jaccard similarity. Skip connected pairs."""
    tile = tile.sort_by("node")
    texts = tile["text"].combine_chunks()
    node_shingles = [
        shingles.view(np.int64) for shingles in shingle_sets(texts, width, exact=True)
    ]
    sizes = np.array([len(shingles) for shingles in node_shingles])
    bitmaps = values_buffer(tile["partners"].combine_chunks()).reshape(
        len(node_shingles), -1
    )
    is_pending = np.unpackbits(bitmaps, axis=1, count=len(node_shingles)).astype(bool)
    component = tile["component"].to_numpy().copy()
    shingle_mask = np.zeros(max(shingles[-1] for shingles in node_shingles) + 1, bool)

    edges = []
    for node in np.argsort(-is_pending.sum(axis=1), kind="stable"):
        candidates = np.flatnonzero(is_pending[node] & (component != component[node]))
        is_pending[:, node] = False
        if not len(candidates):
            continue
        shingle_mask[node_shingles[node]] = True
        is_shared = shingle_mask[
            np.concatenate([node_shingles[candidate] for candidate in candidates])
        ]
        shingle_mask[node_shingles[node]] = False
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            test.is_reached(n_shared, sizes[node] + sizes[candidates] - n_shared)
        ]
        for other_component in set(component[matches]):
            edges.append((component[node], other_component))
            component[component == other_component] = component[node]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
