"""Compact token files: documents in id order, range-coded in independent, checksummed blocks.

Each block holds whole documents and is self-contained, so blocks are read in parallel and
corruption is isolated to one block. Blocks are stored as rows of uncompressed Parquet files, so
Spark's writer handles retries, atomic commits and remote file systems.

    block = magic, CRC-32 of the rest, CRC-32 of the token ids, index size, index, encoded ids
    index = three little-endian int64 arrays, zlib-compressed: doc_id, null flag, token count
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from saleday.llm.batches import array_from_buffer, sizes_to_offsets, slice_text_batches
from saleday.llm.range_coder import decode_ids, encode_ids
from saleday.llm.text import text_or_empty
from saleday.llm.tokenizer import distribute_encoder
from saleday.operators.joins import lookup

_MAGIC = b"TOK1"
_ENVELOPE, _HEADER = "<4sI", "<II"
_BLOCK_SCHEMA = "shard long, shard_start long, n_ids long, block binary"
_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a token block fails its integrity checks."""


class DocumentBatch(NamedTuple):
    """Consecutive documents: a (doc_id, null flag, token count) index and their flat token ids."""

    index: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each (doc_id, text) row, append `end_id` and write to the new directory `path`.

    Documents are sorted by ascending id, nulls first; rows with duplicate ids are all written,
    ordered by text hash. Null text is treated as empty. A block is flushed after the document that
    brings it to at least `block_ids` tokens. Empty input produces a directory with no blocks.
    Other columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[DocumentBatch]:
        for batch in slice_text_batches(batches, "text"):
            ids, token_counts = get_encoder().encode(batch["text"]).terminated(end_id)
            columns = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_null(),
                token_counts,
            ]
            yield DocumentBatch(np.column_stack(columns), ids)

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for documents in _rebatch_documents(tokenize(batches), block_ids):
            row = {
                "shard": shard,
                "shard_start": shard_offset,
                "n_ids": len(documents.ids),
            }
            yield pa.RecordBatch.from_pylist([row | {"block": pack_block(documents)}])
            shard_offset += len(documents.ids)

    sort_keys = ["doc_id", "text_hash"]
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", text_or_empty().alias("text"))
    )
    sorted_docs.mapInArrow(encode_blocks, _BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"], batch["block"], strict=True):
                index, ids = unpack_block(block.as_py())
                doc_ids, is_null, token_counts = index.T
                offsets = sizes_to_offsets(token_counts)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=is_null == 1),
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": token_counts,
                        "ids": array_from_buffer(ids, offsets, pa.large_binary()).cast(
                            pa.binary()
                        ),
                    }
                )

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    ids_before = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_offsets = shard_sizes.select("shard", ids_before.alias("ids_before"))
    return (
        lookup(blocks, shard_offsets, ["shard"], spread_by=["shard_start"], how="inner")
        .selectExpr("ids_before + shard_start AS start", "block")
        .mapInArrow(decode_blocks, "doc_id long, start long, n_tokens long, ids binary")
    )


def pack_block(documents: DocumentBatch) -> bytes:
    index = zlib.compress(documents.index.T.astype("<i8").tobytes())
    header = struct.pack(_HEADER, zlib.crc32(documents.ids), len(index))
    body = header + index + encode_ids(documents.ids)
    return struct.pack(_ENVELOPE, _MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> DocumentBatch:
    body = block[struct.calcsize(_ENVELOPE) :]
    if not block.startswith(struct.pack(_ENVELOPE, _MAGIC, zlib.crc32(body))):
        raise CorruptBlockError("a token block fails its checksum")
    checksum, index_size = struct.unpack_from(_HEADER, body)
    ids_offset = struct.calcsize(_HEADER) + index_size
    index = np.frombuffer(
        zlib.decompress(body[struct.calcsize(_HEADER) : ids_offset]), "<i8"
    )
    ids = decode_ids(body[ids_offset:])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a token block decodes to other ids than were written")
    return DocumentBatch(index.reshape(3, -1).T, ids)


def _rebatch_documents(
    batches: Iterable[DocumentBatch], block_ids: int
) -> Iterator[DocumentBatch]:
    """Yield a batch of whole documents each time `block_ids` tokens accrue, then the remainder."""
    buffer = None
    for batch in batches:
        buffer = (
            DocumentBatch(*map(np.concatenate, zip(buffer, batch, strict=True)))
            if buffer
            else batch
        )
        while len(buffer.ids) >= block_ids:
            offsets = sizes_to_offsets(buffer.index[:, -1])
            n_docs = np.searchsorted(offsets, block_ids)
            yield DocumentBatch(buffer.index[:n_docs], buffer.ids[: offsets[n_docs]])
            buffer = DocumentBatch(buffer.index[n_docs:], buffer.ids[offsets[n_docs] :])
    if buffer and len(buffer.ids):
        yield buffer
