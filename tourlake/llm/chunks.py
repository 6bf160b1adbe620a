"""Compute exact corpus-wide counts of hashed n-grams and join them back to the texts that contain them.

The corpus is checkpointed as chunks, each holding the tokens of a few megabytes of text. A chunk requests each of its
distinct keys once, along with its local count, so even a hot key costs at most one entry per chunk.
Requests are shuffled by hash range, as packed arrays rather than one row per key. Responses preserve the request
order, so they omit the keys. Together they take about ten bytes per n-gram.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tourlake.llm import words
from tourlake.llm.frames import CheckpointFn, to_valid_utf8, shuffle_partitions

_FEWEST_BUCKET_KEYS = 1 << 15
_MOST_BUCKET_KEYS = 1 << 19
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33
_COUNTS = "small binary, large binary"
_FULL_BYTE = 255


class Chunk(NamedTuple):
    """A decoded chunk of texts: their passthrough columns, concatenated token hashes and token counts."""

    rows: pa.StructArray
    tokens: np.ndarray
    lengths: np.ndarray


def to_chunks(docs: DataFrame, text: str, **passthrough_cols: Column) -> DataFrame:
    """Lowercase ASCII letters, tokenize the texts and group them into chunks for ``save_chunks``."""
    texts = docs.select(
        F.struct(*(col.alias(name) for name, col in passthrough_cols.items())),
        to_valid_utf8(text),
    )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in words.iter_slices(batch[1]):
                rows = batch[0][row_slice]
                tokenized = words.split_words(pc.ascii_lower(batch[1][row_slice]))
                yield pa.record_batch(
                    {
                        "size": [len(tokenized.ids) + len(rows)],
                        "vocabulary": [
                            words.hash_words(tokenized.vocabulary).tobytes()
                        ],
                        "ids": [_compress_ids(tokenized.ids)],
                        "lengths": [tokenized.lengths],
                        "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
                    }
                )

    schema = StructType.fromDDL(
        "size long, vocabulary binary, ids binary, lengths array<long>"
    )
    schema.add("rows", ArrayType(texts.schema.toNullable()[0].dataType))
    return texts.toDF("row", "text").mapInArrow(encode_chunks, schema)


def save_chunks(chunks: DataFrame, save: CheckpointFn) -> DataFrame:
    """Assign chunk IDs and checkpoint, so requests and responses refer to the same texts after any recomputation."""
    checkpointed = save(
        chunks.withColumn("task", F.spark_partition_id()).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )
    [(num_partitions,)] = checkpointed.selectExpr(
        "coalesce(max(task), 0) + 1"
    ).collect()
    # Interleave IDs across partitions: nearly contiguous IDs keep round-robin partitioning balanced.
    return checkpointed.withColumn(
        "chunk", F.col("chunk") % 2**_ROW_NUMBER_BITS * num_partitions + F.col("task")
    ).drop("task")


def count_keys(
    chunks: DataFrame,
    local_count_fn: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
    save: CheckpointFn,
) -> DataFrame:
    """Sum key counts across chunks. ``local_count_fn`` returns a chunk's distinct keys, ascending, and their counts.

    Returns checkpointed responses for ``map_with_counts`` and ``count_distinct_keys``.
    """
    [(total_size,)] = chunks.agg(F.zeroifnull(F.sum("size"))).collect()
    num_partitions = min(
        shuffle_partitions(chunks.sparkSession), total_size // _FEWEST_BUCKET_KEYS + 1
    )
    num_buckets = num_partitions * max(
        math.ceil(total_size / num_partitions / _MOST_BUCKET_KEYS), 2
    )
    bucket_width = np.uint64(2**64 // num_buckets + 1)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                keys, counts = local_count_fn(_decode_chunk(batch, row_index))
                bucket_ids = (keys // bucket_width).astype(np.int64)
                bounds = words.run_bounds(bucket_ids)
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(batch["chunk"][row_index], len(bounds) - 1),
                        "bucket": bucket_ids[bounds[:-1]],
                        "keys": _pack_array(keys, bounds),
                        **_pack_counts(counts, bounds),
                    }
                )

    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        _, key_indices = np.unique(
            _unpack_array(bucket_requests["keys"], np.uint64), return_inverse=True
        )
        totals = np.bincount(key_indices, _unpack_counts(bucket_requests)).astype(
            np.int64
        )
        bounds = words.offsets(
            pc.binary_length(bucket_requests["keys"]).to_numpy() // 8
        )
        return pa.table(
            {
                "chunk": bucket_requests["chunk"],
                "bucket": bucket_requests["bucket"],
                "in_bucket": np.full(
                    bucket_requests.num_rows, np.count_nonzero(totals)
                ),
                **_pack_counts(totals[key_indices], bounds),
            }
        )

    requests = chunks.mapInArrow(
        build_requests, f"chunk long, bucket long, keys binary, {_COUNTS}"
    )
    by_bucket = _group_round_robin(requests, "bucket", num_partitions)
    return save(
        by_bucket.applyInArrow(
            aggregate_bucket, f"chunk long, bucket long, in_bucket long, {_COUNTS}"
        )
    )


def count_distinct_keys(responses: DataFrame) -> int:
    """Return the number of distinct keys with a positive count."""
    bucket_counts = responses.groupBy("bucket").agg(F.max("in_bucket").alias("keys"))
    return bucket_counts.agg(F.zeroifnull(F.sum("keys"))).first()[0]


def map_with_counts(
    chunks: DataFrame,
    responses: Sequence[DataFrame],
    map_fn: Callable[[Chunk, list[np.ndarray]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``map_fn`` with each chunk and the global counts of its keys, one array per DataFrame in ``responses``."""
    response_indices = range(len(responses))
    tagged_responses = (
        responses[i].selectExpr(
            "chunk AS asker", "bucket", "small", "large", f"{i} AS count"
        )
        for i in response_indices
    )
    matched_responses = reduce(DataFrame.unionByName, tagged_responses).join(
        chunks.selectExpr("chunk AS asker"), "asker", "left_semi"
    )

    def map_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        chunk_responses = chunk_responses.sort_by("bucket")
        totals = [
            _unpack_counts(
                chunk_responses.filter(pc.equal(chunk_responses["count"], i))
            )
            for i in response_indices
        ]
        return map_fn(_decode_chunk(chunk, 0), totals)

    num_partitions = min(
        shuffle_partitions(chunks.sparkSession), max(chunks.count(), 1)
    )
    return (
        _group_round_robin(chunks, "chunk", num_partitions)
        .cogroup(_group_round_robin(matched_responses, "asker", num_partitions))
        .applyInArrow(map_chunk, schema)
    )


def _group_round_robin(
    df: DataFrame, group_col: str, num_partitions: int
) -> GroupedData:
    """Assign groups to partitions round-robin by ID. Groups are few and large, so hashing would cause skew."""
    return (
        df.withColumn("group", F.col(group_col).cast("int"))
        .repartitionById(num_partitions, "group")
        .groupBy("group")
    )


def _decode_chunk(chunks: pa.Table | pa.RecordBatch, row_index: int) -> Chunk:
    vocabulary = np.frombuffer(chunks["vocabulary"][row_index].as_py(), np.uint64)
    lengths = chunks["lengths"][row_index].values.to_numpy()
    token_ids = _decompress_ids(chunks["ids"][row_index].as_py(), int(lengths.sum()))
    return Chunk(chunks["rows"][row_index].values, vocabulary[token_ids], lengths)


def _compress_ids(token_ids: np.ndarray) -> bytes:
    """Byte-shuffle and compress token IDs. Grouping the mostly zero high bytes improves compression."""
    return pa.compress(
        token_ids.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_ids(compressed: bytes, num_tokens: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * num_tokens, "zstd", asbytes=True), np.uint8
    )
    return byte_planes.reshape(4, num_tokens).T.flatten().view(np.int32)


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each, as nearly all fit. Larger ones saturate the byte and are also stored as int64."""
    is_large = counts >= _FULL_BYTE
    return {
        "small": _pack_array(np.minimum(counts, _FULL_BYTE).astype(np.uint8), bounds),
        "large": _pack_array(
            counts[is_large].astype(np.int64), words.offsets(is_large)[bounds]
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = _unpack_array(table["small"], np.uint8).astype(np.int64)
    counts[counts == _FULL_BYTE] = _unpack_array(table["large"], np.int64)
    return counts


def _pack_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
