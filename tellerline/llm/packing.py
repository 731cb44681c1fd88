"""Packing tokenised documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so one packing plan for the whole corpus is built from a histogram of chunk
lengths. The plan's size depends only on the capacity. Each chunk is then assigned to a slot in the plan by its rank.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tellerline.llm import arrays
from tellerline.llm.corpus import select_id_and_text, write_checkpoint
from tellerline.llm.tokens import (
    EncodedBatch,
    TextEncoder,
    map_encoded,
    append_eos_tokens,
)
from tellerline.operators.numbering import add_row_numbers

_PLAN_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise every row, append `end_id`, and split into chunks of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `token_ids`
    (little-endian uint32). Null or empty text produces one chunk containing `end_id`, and long text is not truncated.
    Rows with null or duplicate ids each get their own chunks. Other columns are ignored. Empty input gives no rows.
    """

    def split_into_chunks(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, *encoded in batches:
            ids, offsets = append_eos_tokens(*encoded, end_id)
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_indices = arrays.concat_ranges(0, chunk_counts)
            bounds = np.append(
                0,
                offsets[doc_indices + 1]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity,
            )
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_indices],
                "length": np.diff(bounds),
                "token_ids": arrays.pack_binary(ids, bounds),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_encoded(
        select_id_and_text(docs), TextEncoder(tokenizer_path), split_into_chunks, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a zero-based `sequence_id` and a contiguous `offset` within it.

    Chunks of equal length are assigned in `doc_id` and `piece` order, and duplicate rows each get a slot. Other columns
    pass through unless an output has the same name. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_id_col = "_" * max(map(len, chunks.columns)) + "row"
    checkpointed = write_checkpoint(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    plan = chunks.sparkSession.createDataFrame(
        _build_packing_plan(length_counts, capacity)
    )
    sort_columns = ["length", "doc_id", "piece", row_id_col]
    ranked = add_row_numbers(checkpointed.select(*sort_columns), "rank", sort_columns)
    planned = ranked.join(broadcast(plan), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    assignments = planned.select(
        row_id_col,
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )
    return checkpointed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_chunks` output into one row per sequence: `token_ids` and the chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack items given as a count per length. Yields each bin's item lengths and its number of consecutive repeats.

    Each bin is filled greedily with the longest item that fits. If it then holds more than one item, the shortest is
    swapped for the two unpacked items that best fill the resulting gap, provided that they leave less unused space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        available = remaining.copy()
        lengths = []
        gap = capacity
        while len(candidates := np.flatnonzero(available[: gap + 1])):
            lengths.append(int(candidates[-1]))
            available[lengths[-1]] -= 1
            gap -= lengths[-1]
        if (
            gap
            and len(lengths) > 1
            and sum(pair := _find_best_pair(available, gap + lengths[-1])) > lengths[-1]
        ):
            lengths[-1:] = pair
            np.subtract.at(available, pair, 1)
        # The same bin repeats for as long as all the items considered for it remain available.
        used = np.bincount(lengths, minlength=capacity + 1)
        repeats = int((available[used > 0] // used[used > 0]).min()) + 1
        remaining -= repeats * used
        yield lengths, repeats


def _find_best_pair(available: np.ndarray, max_total: int) -> list[int]:
    """Return the available pair with the largest sum up to `max_total` (most balanced on ties), or [] if none fits."""
    lengths = np.flatnonzero(available)
    shorter = lengths[2 * lengths <= max_total]
    longer = lengths[np.searchsorted(lengths, max_total - shorter, "right") - 1]
    is_feasible = (longer > shorter) | (available[shorter] > 1)
    pairs = np.column_stack((longer, shorter))[is_feasible][::-1]
    return pairs[pairs.sum(1).argmax()].tolist() if len(pairs) else []


def _build_packing_plan(length_counts: dict[int, int], capacity: int) -> pa.Table:
    """Build one row per bin pattern and chunk length, with the rank range (ordered by length) of its chunks."""
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(
            lengths,
            arrays.lengths_to_offsets([length_counts[length] for length in lengths])
            + 1,
        )
    )
    rows, sequence_id = [], 0
    for bin_lengths, repeats in best_two_fit(length_counts, capacity):
        offset = 0
        for length, per_sequence in Counter(bin_lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += repeats * per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T), _PLAN_COLUMNS
    )
