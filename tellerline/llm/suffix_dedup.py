"""Remove every long byte sequence that occurs more than once, using suffix arrays.

Candidate duplicate regions of the corpus are split into segments and partitioned into shards by anchor. Each shard's
suffix array makes equal windows adjacent, and its LCP array identifies which are equal. A skewed anchor with too many
segments for one shard is salted across several. Those shards emit their distinct windows as sorted runs, which are
merged using binary search to find cross-shard duplicates. Hashes are only used to bring candidates together; every
match is an exact byte comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    inline,
    length,
    pmod,
    struct,
    xxhash64,
)

from tellerline.llm import arrays
from tellerline.llm.anchors import with_candidate_runs
from tellerline.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    SPANS_TYPE,
    Corpus,
    write_checkpoint,
    checkpoint_and_cleanup,
)
from tellerline.llm.suffix_array import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    build_suffix_array,
)
from tellerline.operators.skew import skew_aware_join

_SLICE_BYTES = 1 << 19
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
# Sentinel `start` value in a sorted run for a window whose duplicates have already been reported.
_REPORTED = -1
# Merging uses far less memory per byte than suffix sorting, so a merge partition can be this many times the shard size.
_SHARDS_PER_PART = 16


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that also occurs elsewhere, in the same or another document.

    Returns each input row with the remaining bytes as `kept`, plus `n_bytes`, `n_removed`, and `removed_spans` as
    maximal ranges of byte positions. `kept` is binary because a removal can split a multi-byte character. `shard_bytes`
    limits memory per task and does not affect the result.

    A null text is treated as empty, and long texts are not truncated. Ids do not affect matching, so they may be null
    or non-unique, and identical rows count as duplicates of each other. Other columns pass through unless they share a
    name with an output column. Empty input produces empty output.
    """
    if not 0 < 2 * window <= shard_bytes <= MAX_SHARD_BYTES // 3:
        raise ValueError(
            f"A shard must hold two windows and at most {MAX_SHARD_BYTES // 3} bytes"
        )
    corpus = Corpus(docs)
    spans_df = checkpoint_and_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(corpus.texts, window, shard_bytes),
        "repeats",
    )
    remove_spans_udf = arrow_udf(
        _remove_byte_spans,
        f"kept binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    deduped_df = skew_aware_join(corpus.rows, spans_df, KEY_COLUMNS).withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return corpus.result(
        deduped_df,
        **{name: col("cut")[name] for name in remove_spans_udf.returnType.names},
    )


def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the byte `spans` to remove for each document that has any."""
    candidates_df = with_candidate_runs(
        texts.drop("doc_id"), _byte_symbols, window, gram=-(-window // 3)
    )
    schema = f"{KEY_SCHEMA}, start int, anchor long, uses long, text binary"
    segments_df = candidates_df.mapInArrow(partial(_segments, window=window), schema)

    # A segment is shorter than two windows, so each salted group of an anchor fits in a shard.
    num_salts = ceil(col("uses") * (2 * window) / shard_bytes)
    salted_key = xxhash64("anchor", pmod(xxhash64(*KEY_COLUMNS, "start"), num_salts))
    salted_df = segments_df.select(
        *KEY_COLUMNS,
        "start",
        "text",
        salted_key.alias("group"),
        (num_salts > 1).alias("is_spread"),
    )
    partitioned_df = salted_df.repartition("group").sortWithinPartitions("group")
    search_shards = partial(_search_shards, window=window, shard_bytes=shard_bytes)
    shard_results_df = write_checkpoint(
        partitioned_df.mapInArrow(
            search_shards, f"spans array<struct<{_SPAN_SCHEMA}>>, run binary"
        ),
        "shard-findings",
    )

    spans_df = shard_results_df.select(inline("spans")).unionByName(
        _find_cross_shard_spans(shard_results_df.select("run"), window, shard_bytes)
    )
    return spans_df.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _find_cross_shard_spans(
    runs: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the spans of windows that appear in multiple runs. The merge is hash-partitioned evenly by window."""
    total_bytes = runs.agg(F.sum(length("run"))).first()[0] or 0
    num_partitions = total_bytes // (_SHARDS_PER_PART * shard_bytes) + int(
        runs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = runs.mapInArrow(
        partial(_partition_runs, window=window, parts=num_partitions),
        "part long, run binary",
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_runs(batches, window)

    return partitioned_df.groupBy("part").applyInArrow(merge_partition, _SPAN_SCHEMA)


def _byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.unpack_binary(texts)
    return arrays.mix64(np.arange(1, 257, dtype=np.uint64)).take(data), offsets


def _segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each run of candidate duplicate windows."""
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        data, offsets = arrays.unpack_binary(batch["text"])
        runs = batch["runs"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy()
        )
        starts = runs.field("start").to_numpy()
        lengths = runs.field("end").to_numpy() - starts + window - 1
        columns = {
            **{name: batch[name].take(rows) for name in KEY_COLUMNS},
            **{name: runs.field(name) for name in ("start", "anchor", "uses")},
            "text": arrays.pack_binary(
                data[arrays.concat_ranges(offsets[rows] + starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            ),
        }
        yield pa.record_batch(columns)


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack segments into shards without splitting a group. The input must be sorted by group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_offsets = arrays.run_offsets(buffer["group"].to_numpy())
        group_sizes = arrays.row_sums(
            pc.binary_length(buffer["text"]).to_numpy(), group_offsets
        )
        *complete_shards, (first_pending_group, _) = arrays.split_by_size(
            group_sizes, shard_bytes
        )
        for start, end in complete_shards:
            yield buffer[group_offsets[start] : group_offsets[end]]
        buffer = buffer[group_offsets[first_pending_group] :]
    if buffer is not None:
        yield buffer


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segments in _build_shards(batches, shard_bytes):
        shard = _Shard(segments, window)
        spans = shard.repeated_spans().to_struct_array()
        yield pa.record_batch(
            {
                "spans": arrays.to_list_array(spans, [0, len(spans)]),
                "run": [shard.sorted_run().tobytes()],
            }
        )


class _Shard:
    """Sorted index of the windows in a batch of segments. Identical segments are stored once and weighted by count."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        self._segments, self._window = segments, window
        encoded = segments["text"].dictionary_encode()
        self._laid_at = encoded.indices.to_numpy()
        self._text, self._offsets = arrays.unpack_binary(encoded.dictionary)

        # Windows that cross a segment boundary get zero weight and are ignored.
        window_counts = np.diff(self._offsets) - window + 1
        weights = np.zeros(len(self._text), np.int32)
        weights[arrays.concat_ranges(self._offsets[:-1], window_counts)] = np.repeat(
            np.bincount(self._laid_at), window_counts
        )

        suffix_array = build_suffix_array(self._text)
        group_ids = np.cumsum(
            build_lcp_array(self._text, suffix_array, window) < window
        )
        valid_indices = np.flatnonzero(weights[suffix_array])
        starts = suffix_array[valid_indices]
        group_offsets = arrays.run_offsets(group_ids[valid_indices])
        self._repeated = np.zeros(len(self._text), bool)
        self._repeated[starts] = np.repeat(
            arrays.row_sums(weights[starts], group_offsets) > 1, np.diff(group_offsets)
        )
        self._distinct_windows = starts[group_offsets[:-1]]

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the document spans of windows that occur more than once in this shard."""
        dictionary_indices, starts, ends = arrays.mask_to_runs(
            self._repeated, self._offsets
        )
        span_offsets = np.searchsorted(
            dictionary_indices, np.arange(len(self._offsets))
        )
        span_counts = np.diff(span_offsets)[self._laid_at]
        span_indices = arrays.concat_ranges(span_offsets[self._laid_at], span_counts)
        origins = self._origins(
            np.repeat(np.arange(len(span_counts)), span_counts), starts[span_indices]
        )
        return _build_span_batch(
            origins, (ends - starts)[span_indices] + self._window - 1
        )

    def sorted_run(self) -> np.ndarray:
        """Return the distinct windows of anchors salted across shards, sorted and with their source positions."""
        is_salted = self._segments["is_spread"].to_numpy(zero_copy_only=False)
        first_rows = np.unique(self._laid_at, return_index=True)[1]
        rows = np.repeat(first_rows, np.diff(self._offsets))[self._distinct_windows]
        rows, starts = rows[is_salted[rows]], self._distinct_windows[is_salted[rows]]

        entries = np.empty(len(starts), _entry_dtype(self._window))
        entries["window"] = sliding_window_view(self._text, self._window)[starts].view(
            f"S{self._window}"
        )[:, 0]
        for name, values in self._origins(
            rows, starts - self._offsets[self._laid_at[rows]]
        ).items():
            entries[name] = values
        entries["start"][self._repeated[starts]] = _REPORTED
        return entries

    def _origins(
        self, rows: np.ndarray, relative_starts: np.ndarray
    ) -> dict[str, np.ndarray]:
        origins = {
            name: self._segments[name].to_numpy()[rows]
            for name in [*KEY_COLUMNS, "start"]
        }
        return {**origins, "start": origins["start"] + relative_starts}


def _entry_dtype(window: int) -> np.dtype:
    return np.dtype(
        [
            ("window", f"S{window}"),
            *((name, "<i8") for name in KEY_COLUMNS),
            ("start", "<i4"),
        ]
    )


def _build_span_batch(
    origins: np.ndarray | dict[str, np.ndarray], lengths: np.ndarray | int
) -> pa.RecordBatch:
    starts = origins["start"].astype(np.int32)
    keys = {name: np.ascontiguousarray(origins[name]) for name in KEY_COLUMNS}
    return pa.record_batch(
        {**keys, "start": starts, "end": (starts + lengths).astype(np.int32)}
    )


def _partition_runs(
    batches: Iterator[pa.RecordBatch], window: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in batch["run"]):
        entries = np.frombuffer(run.as_buffer(), _entry_dtype(window))
        partition_ids = (
            np.fromiter(map(crc32, entries["window"].tolist()), np.int64) % parts
        )
        order = np.argsort(partition_ids, kind="stable")
        partition_offsets = arrays.run_offsets(partition_ids[order])
        yield pa.record_batch(
            {
                "part": partition_ids[order][partition_offsets[:-1]],
                "run": arrays.pack_binary(entries[order], partition_offsets),
            }
        )


def _merge_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge one partition's sorted runs, similar sizes first, and yield spans of duplicate windows."""
    stack: list[np.ndarray] = []

    def merge_last_two() -> np.ndarray:
        smaller, larger = sorted((stack.pop(), stack.pop()), key=len)
        positions = np.searchsorted(larger["window"], smaller["window"])
        is_match = (
            larger["window"][np.minimum(positions, len(larger) - 1)]
            == smaller["window"]
        )
        matches = np.concatenate((smaller[is_match], larger[positions[is_match]]))
        larger["start"][positions[is_match]] = _REPORTED
        stack.append(np.insert(larger, positions[~is_match], smaller[~is_match]))
        return matches[matches["start"] != _REPORTED]

    for batch in batches:
        duplicates = [np.empty(0, _entry_dtype(window))]
        for run in batch["run"]:
            stack.append(np.frombuffer(run.as_buffer(), _entry_dtype(window)).copy())
            while len(stack) > 1 and 2 * len(stack[-1]) > len(stack[-2]):
                duplicates.append(merge_last_two())
        yield _build_span_batch(np.concatenate(duplicates), window)
    while len(stack) > 1:
        yield _build_span_batch(merge_last_two(), window)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in arrays.rebatch_by_text_size(
        [pa.record_batch({"text": texts, "spans": spans})], _SLICE_BYTES
    ):
        data, offsets = arrays.unpack_binary(batch["text"])
        is_removed = arrays.spans_to_mask(batch["spans"], offsets)
        removed_counts = arrays.row_sums(is_removed, offsets)
        columns = {
            "kept": arrays.pack_binary(
                data[~is_removed], offsets - arrays.lengths_to_offsets(removed_counts)
            ),
            "n_bytes": np.diff(offsets),
            "n_removed": removed_counts,
            "removed_spans": arrays.mask_to_spans(is_removed, offsets),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)
