"""Minimizer-based prefilter for duplicate windows of words or bytes.

A window's anchor is the minimum hash of its n-grams (a minimizer; Roberts et al., 2004). Identical windows have
identical anchors, and adjacent windows usually share one. One row per run of windows is therefore enough to prune most
of a corpus, with no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from tellerline.llm.arrays import (
    concat_ranges,
    run_start_mask,
    rebatch_by_text_size,
    rolling_hashes,
)
from tellerline.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    write_checkpoint,
    checkpoint_and_cleanup,
)
from tellerline.operators.skew import skew_aware_join

# Maps texts to a flat array with one well-mixed 64-bit hash per word or byte, plus each text's offsets into that array.
SymbolExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SLICE_BYTES = 1 << 19


def with_candidate_runs(
    texts_df: DataFrame, symbols: SymbolExtractor, window: int, gram: int
) -> DataFrame:
    """Return the texts that may contain a duplicate window, with the candidate windows in a `runs` column.

    A run covers at most `window` windows, whose start positions are in the range [`start`, `end`). They share one
    `anchor`, and `uses` is an upper bound on the number of runs with that anchor in the whole corpus.
    """

    def collect_runs_by_text() -> DataFrame:
        find_runs = partial(
            _find_candidate_runs, symbols=symbols, window=window, gram=gram
        )
        schema = f"{KEY_SCHEMA}, start int, end int, anchor long, weight int"
        runs_df = write_checkpoint(
            texts_df.select(*KEY_COLUMNS, "text").mapInArrow(find_runs, schema),
            "anchor-runs",
        )
        repeated_anchors_df = (
            runs_df.groupBy("anchor")
            .agg(F.sum("weight").alias("uses"))
            .filter(col("uses") > 1)
        )
        candidates_df = skew_aware_join(
            runs_df, repeated_anchors_df, ["anchor"], "inner"
        )
        return candidates_df.groupBy(*KEY_COLUMNS).agg(
            collect_set(struct("start", "end", "anchor", "uses")).alias("runs")
        )

    return skew_aware_join(
        texts_df,
        checkpoint_and_cleanup(
            texts_df.sparkSession, collect_runs_by_text, "candidate-runs"
        ),
        KEY_COLUMNS,
        "inner",
    )


def _find_candidate_runs(
    batches: Iterator[pa.RecordBatch], symbols: SymbolExtractor, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        symbol_hashes, offsets = symbols(batch["text"])
        if len(symbol_hashes) < window:
            continue
        ngram_hashes = rolling_hashes(symbol_hashes, gram)
        anchor_positions = _sliding_window_argmin(ngram_hashes, window - gram + 1)
        anchors = ngram_hashes[anchor_positions]
        row_indices, starts, ends = _split_runs_by_text(anchors, offsets, window)
        columns = {
            **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "end": (ends - offsets[row_indices]).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            # Count a run twice if its anchor occurs at two positions, since it may contain duplicates of its own windows.
            "weight": 1
            + (anchor_positions[starts] != anchor_positions[ends - 1]).astype(np.int32),
        }
        yield pa.record_batch(columns)


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    packed_minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & index_mask).view(np.int64)


def _split_runs_by_text(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of each run of equal anchors, excluding windows that cross a text boundary."""
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[np.minimum(np.append(offsets, start_limits), len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_counts = -(-np.diff(boundaries) // window)
    starts = np.repeat(boundaries[:-1], chunk_counts) + window * concat_ranges(
        0, chunk_counts
    )
    ends = np.append(starts[1:], len(anchors))
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[row_indices]
    return row_indices[in_bounds], starts[in_bounds], ends[in_bounds]
