"""Read and write token ids as compressed binary files, in ascending `doc_id` order.

A directory holds one file per *shard*, a range of `doc_id` values. Each file contains *segments* of whole
documents, and each segment contains range-coded blocks (see `range_coder`) and a document index. Parquet is
only the container format, with one row per segment. This lets Spark commit the files on any file system,
even after executor loss, and split them on read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.arrays import lengths_to_offsets, chunk_by_size, to_binary
from daytally.llm.columns import select_texts
from daytally.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from daytally.llm.tasks import Batches, text_slices
from daytally.llm.tokenizing import (
    TOKENIZER_SLICE,
    DocumentTokenizer,
    broadcast_tokenizer,
)
from daytally.operators.skew import broadcast_if_small

_SEGMENT_SCHEMA = "start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
_IDS_PER_SEGMENT = 2**19
# The range coder is only efficient on large batches of blocks.
_IDS_PER_CALL = 2**23


class _Segment(NamedTuple):
    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_size: int = 4_096,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to the new directory `path`.

    A null or empty text is encoded as just `end_id`. Rows with a null `doc_id` come first, and rows with the
    same `doc_id` are adjacent. Writes at most `spark.sql.shuffle.partitions` shards.

    Args:
        block_size: token ids per block. Larger blocks compress better but are slower to encode and decode.
    """
    get_tokenizer = broadcast_tokenizer(tokenizer_path, end_id)

    def encode_shard(batches: Batches) -> Batches:
        ids_written = 0
        for segments in _batch_segments(_tokenize_segments(batches, get_tokenizer())):
            segment_blocks = [
                np.split(segment.ids, range(block_size, len(segment.ids), block_size))
                for segment in segments
            ]
            encoded = iter(
                encode_blocks(
                    [block for blocks in segment_blocks for block in blocks],
                    get_tokenizer().vocabulary_size,
                )
            )
            for segment, blocks in zip(segments, segment_blocks):
                yield pa.record_batch(
                    {
                        "start_in_shard": [ids_written],
                        "n_ids": [len(segment.ids)],
                        "doc_ids": pa.array([segment.doc_ids], pa.list_(pa.int64())),
                        "lengths": [segment.lengths],
                        "blocks": [list(islice(encoded, len(blocks)))],
                    }
                )
                ids_written += len(segment.ids)

    sorted_texts = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = sorted_texts.mapInArrow(encode_shard, _SEGMENT_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    shards.write.option("parquet.block.size", 2**25).parquet(path, compression="none")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (token offset across all files), `n_tokens` and `ids`.

    Token ids are little-endian uint32. A checksum mismatch in any block fails the job.
    """
    segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, shard int").parquet(path)
    # This unpartitioned window only processes one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select(
        "shard",
        F.coalesce(F.sum("n_ids").over(preceding_shards), F.lit(0)).alias(
            "shard_start"
        ),
    )
    with_offsets = segments.join(broadcast_if_small(shards), "shard")
    with_offsets = with_offsets.select(
        F.expr("shard_start + start_in_shard AS start"),
        "n_ids",
        "doc_ids",
        "lengths",
        "blocks",
    )
    return with_offsets.mapInArrow(
        _decode_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_segments(
    batches: Batches, tokenizer: DocumentTokenizer
) -> Iterator[_Segment]:
    id_dtype = np.min_scalar_type(tokenizer.vocabulary_size)
    for batch in text_slices(batches, TOKENIZER_SLICE):
        ids, offsets = tokenizer.encode(batch["text"])
        lengths = np.diff(offsets)
        for start, stop in chunk_by_size(lengths, _IDS_PER_SEGMENT):
            token_ids = ids[offsets[start] : offsets[stop]].astype(id_dtype)
            yield _Segment(
                batch["doc_id"][start:stop].to_pylist(), lengths[start:stop], token_ids
            )


def _batch_segments(segments: Iterable[_Segment]) -> Iterator[list[_Segment]]:
    batch, num_ids = [], 0
    for segment in segments:
        batch.append(segment)
        num_ids += len(segment.ids)
        if num_ids >= _IDS_PER_CALL:
            yield batch
            batch, num_ids = [], 0
    if batch:
        yield batch


def _decode_segments(batches: Batches) -> Batches:
    for batch in batches:
        for chunk_start, chunk_stop in chunk_by_size(
            batch["n_ids"].to_numpy(), _IDS_PER_CALL
        ):
            segments = batch[chunk_start:chunk_stop]
            decoded = iter(decode_blocks(segments["blocks"].flatten().to_pylist()))
            for start, _, doc_ids, lengths, blocks in zip(*segments.columns):
                ids = np.concatenate(
                    list(islice(decoded, len(blocks))), dtype="<u4", casting="unsafe"
                )
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "The blocks of a segment do not hold as many ids as its index says."
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": to_binary(ids, offsets),
                    }
                )
