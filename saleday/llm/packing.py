"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split only where it fills a whole sequence. The remainders are packed together using
patterns that a cutting-stock solver chooses from the length histogram. Each piece is then assigned
a slot by its rank among pieces of the same length. Only the histogram is collected to the driver,
texts are tokenized once, and full-length pieces are never sorted.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from saleday.llm.batches import (
    array_from_buffer,
    sizes_to_offsets,
    positions_within_runs,
    small_batches,
    slice_text_batches,
)
from saleday.llm.cutting_stock import Pattern, plan_patterns
from saleday.llm.text import text_or_empty
from saleday.llm.tokenizer import distribute_encoder
from saleday.operators.joins import lookup
from saleday.sources.scratch import write_scratch_table
from saleday.sources.small import collect_small, create_local_df

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, ids binary, shard long, place long"""
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, uses long, first_sequence long, offset long"


def pack_documents(
    docs: DataFrame,
    capacity: int,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append `end_id` and pack into `capacity`-token sequences.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, `ids`
    (little-endian uint32), `sequence_id` (consecutive from 0) and `offset` within the sequence,
    with no gaps. Pieces of equal length are ranked in input order. All rows are packed, including
    duplicates and rows with a null id. Null text is treated as empty. Other columns are ignored.
    """
    with small_batches(docs.sparkSession):
        pieces = write_scratch_table(
            _split_documents(docs, capacity, tokenizer_path, end_id)
        )
    counts = write_scratch_table(pieces.groupBy("length", "shard").count())
    histogram = dict(collect_small(counts.groupBy("length").sum("count"), capacity))
    slots = create_local_df(
        docs.sparkSession,
        list(_generate_slots(plan_patterns(histogram, capacity))),
        _SLOT_SCHEMA,
    )

    # Rank full-length pieces separately: they need only one offset per shard, which can be broadcast.
    full_pieces, partial_pieces = (
        _rank_within_length(pieces.filter(length_filter), counts.filter(length_filter))
        for length_filter in (col("length") == capacity, col("length") < capacity)
    )
    # Safe to broadcast: the slot count is bounded by the capacity, regardless of document count.
    with_slots = full_pieces.union(partial_pieces).join(broadcast(slots), "length")
    return with_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "first_sequence + (rank - first_rank) % uses AS sequence_id",
        "offset + (rank - first_rank) DIV uses * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate `pack_documents` pieces into unpadded `ids` and `doc_ids` per `sequence_id`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.withColumns({"ids": ids, "doc_ids": col("pieces.doc_id")}).drop(
        "pieces"
    )


def _split_documents(
    docs: DataFrame, capacity: int, tokenizer_path: str | None, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    `shard` is the partition id, and `place` is the index among same-length pieces in that shard.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in slice_text_batches(batches, "text"):
            ids, doc_lengths = get_encoder().encode(batch["text"]).terminated(end_id)
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            starts = positions_within_runs(n_pieces) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)

            counts = np.bincount(lengths, minlength=capacity + 1)
            local_ranks = running_counts[lengths]
            local_ranks[np.argsort(lengths, kind="stable")] += positions_within_runs(
                counts
            )
            running_counts += counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": array_from_buffer(
                        ids, sizes_to_offsets(lengths), pa.large_binary()
                    ).cast(pa.binary()),
                    "shard": np.full(len(lengths), TaskContext.get().partitionId()),
                    "place": local_ranks,
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _rank_within_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a global `rank` among same-length pieces. Each window partition has one row per shard."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    join_keys = ["length", "shard"]
    shard_offsets = counts.select(*join_keys, rank_offset.alias("before"))
    joined = lookup(
        pieces,
        shard_offsets,
        join_keys,
        spread_by=["place"],
        how="inner",
        keys_in=pieces,
    )
    return joined.withColumn("rank", col("before") + col("place"))


def _generate_slots(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row with the rank range assigned to each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * n_sequences,
            )
            yield length, first_rank, next_rank[
                length
            ], n_sequences, first_sequence, offset
            offset += length * count
        first_sequence += n_sequences
