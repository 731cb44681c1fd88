"""Write and read a tokenised corpus as range-coded blocks ordered by document id.

Blocks are stored in Parquet, so files become visible only once complete and work on any file system Spark supports.
Each row contains a block's `shard` (a range partition of document ids), its `first_token` offset within that shard,
`n_tokens`, its `documents` with their lengths, and the encoded `block`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from tellerline.llm import arrays
from tellerline.llm.corpus import select_id_and_text
from tellerline.llm.range_coder import decode_block, encode_block
from tellerline.llm.tokens import (
    EncodedBatch,
    TextEncoder,
    map_encoded,
    append_eos_tokens,
)

_BLOCK_SCHEMA = "first_token long, n_tokens long, documents array<struct<doc_id long, length long>>, block binary"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 8 << 20,
) -> None:
    """Tokenise every row, append the EOS token `end_id`, and write the token ids to a new directory at `path`.

    Each block contains whole documents totalling about `block_bytes` of text, so a long document produces a larger
    block. A null or empty text is encoded as just the EOS token. Every row is written: null ids sort last, and rows
    with the same id are ordered by a hash of their text. Other columns are ignored. Empty input produces a directory
    with no blocks.
    """

    def encode_blocks(
        encoded_batches: Iterator[EncodedBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for doc_ids, *encoded in encoded_batches:
            token_ids, offsets = append_eos_tokens(*encoded, end_id)
            documents = pa.StructArray.from_arrays(
                [doc_ids, np.diff(offsets)], ["doc_id", "length"]
            )
            columns = {
                "first_token": [tokens_written],
                "n_tokens": [len(token_ids)],
                "documents": arrays.to_list_array(documents, [0, len(documents)]),
                "block": [encode_block(token_ids)],
            }
            yield pa.record_batch(columns)
            tokens_written += len(token_ids)

    # The last two sort keys prevent skew by letting range partitioning split even large numbers of identical rows.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    texts_df = select_id_and_text(docs).withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    blocks_df = map_encoded(
        sorted_df,
        TextEncoder(tokenizer_path),
        encode_blocks,
        _BLOCK_SCHEMA,
        block_bytes,
    )
    blocks_df.withColumn("shard", spark_partition_id()).write.mode(
        "errorifexists"
    ).options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `token_ids`.

    Token ids are little-endian unsigned 32-bit integers. A checksum mismatch in any block fails the job.
    """
    blocks_df = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(path)
    # One row per write task regardless of document count, so the unpartitioned window and the broadcast stay small.
    shard_sizes_df = blocks_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets_df = shard_sizes_df.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("shift"),
    )
    block_start = (col("shift") + col("first_token")).alias("start")
    blocks_with_start_df = blocks_df.join(broadcast(shard_offsets_df), "shard").select(
        block_start, "documents", "block"
    )
    return blocks_with_start_df.mapInArrow(
        _decode_token_blocks, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _decode_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, documents, block in zip(*batch.columns):
            doc_ids, lengths = documents.values.flatten()
            offsets = arrays.lengths_to_offsets(lengths.to_numpy())
            token_ids = arrays.pack_binary(decode_block(block.as_py()), offsets)
            doc_starts = block_start.as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": doc_starts,
                    "n_tokens": lengths,
                    "token_ids": token_ids,
                }
            )
