"""Remove passages that already appear in an earlier document, using De Bruijn graph compaction.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1 words, so a
passage is a walk in the graph. A node is a junction if walks traverse it through more than one pair of edges. Joining
the walks to the junctions splits them into maximal non-branching paths in a fixed number of steps, regardless of path
length (Minkin, Pham and Medvedev, 2017). A walk that contains one edge of such a path contains the whole path, so each
path is deduplicated as a single row. The graph is built from hashes, but two occurrences of a path match only if the
words at their source positions are equal.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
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
from tellerline.llm.expressions import with_column_once
from tellerline.llm.words import WordBatch
from tellerline.operators.skew import skew_aware_join

_SLICE_BYTES = 1 << 20


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    Returns each input row with its deduplicated `text`, `n_words`, `n_removed`, and `removed_spans` as word positions
    in the input. Each word is removed along with its trailing whitespace; the rest of the text is preserved.

    A null or empty text is unchanged and has zero words, and long texts are not truncated. Rows that share an id,
    identical or not, are not deduplicated against each other. A row with a null id has no ordering, so it is left
    unchanged and causes no removals from other rows. Other columns pass through unless they share a name with an
    output column. Empty input produces empty output.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    corpus = Corpus(docs)
    spans_df = checkpoint_and_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(corpus.texts, window),
        "repeated-passages",
    )
    remove_spans_udf = arrow_udf(
        _remove_word_spans,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    deduped_df = with_column_once(
        skew_aware_join(corpus.rows, spans_df, KEY_COLUMNS),
        "cut",
        remove_spans_udf("text", "spans"),
    )
    return corpus.result(
        deduped_df,
        **{name: col("cut")[name] for name in remove_spans_udf.returnType.names},
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word `spans` to remove for each document that has any."""
    candidates_df = with_candidate_runs(texts, _word_symbols, window, gram=window // 2)
    schema = f"{KEY_SCHEMA}, doc_id long, first_word int, text binary"
    passages_df = write_checkpoint(
        candidates_df.mapInArrow(
            partial(_extract_candidate_passages, window=window), schema
        ),
        "stretches",
    )

    # Deduplicate passages so that each is processed once, however many documents contain it.
    walks_df = passages_df.groupBy("text").agg(F.min("doc_id").alias("first_doc"))
    walks_df = write_checkpoint(
        walks_df.withColumns(
            {"walk": monotonically_increasing_id(), "content": _content_hash()}
        ),
        "walks",
    )
    paths_df = write_checkpoint(compact_paths(walks_df, window), "paths")

    owners_df = paths_df.groupBy("digest").agg(F.min("first_doc").alias("owner"))
    paths_with_owner_df = skew_aware_join(paths_df, owners_df, ["digest"], "inner")
    paths_by_walk_df = paths_with_owner_df.groupBy("walk").agg(
        collect_list(struct("start", "end", "owner")).alias("paths")
    )
    paths_by_content_df = paths_by_walk_df.join(
        walks_df.select("walk", "content"), "walk"
    )
    occurrences_df = skew_aware_join(
        passages_df.withColumn("content", _content_hash()),
        paths_by_content_df,
        ["content"],
        "inner",
    )
    duplicates_df = occurrences_df.select(
        *KEY_COLUMNS, "doc_id", "first_word", inline("paths")
    ).filter(col("owner") < col("doc_id"))
    span = struct(
        *((col("first_word") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return duplicates_df.groupBy(*KEY_COLUMNS).agg(collect_set(span).alias("spans"))


def compact_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split walks (`walk`, `first_doc` and a `text` of at least `window` words) into maximal non-branching paths.

    Each path has `start` and `end` word positions within its walk and a `digest` of the words in that range.
    """
    schema = "walk long, step int, node long, edges long"
    visits_df = walks.select("walk", "text").mapInArrow(
        partial(_emit_node_visits, window=window), schema
    )
    nodes_df = visits_df.groupBy("node").agg(
        (F.min("edges") != F.max("edges")).alias("branches")
    )
    junctions_df = write_checkpoint(
        nodes_df.filter("branches").select("node"), "junctions"
    )
    splits_df = (
        skew_aware_join(visits_df, junctions_df, ["node"], "left_semi")
        .groupBy("walk")
        .agg(collect_list("step").alias("cuts"))
    )
    walks_with_splits_df = walks.select("walk", "first_doc", "text").join(
        splits_df, "walk", "left"
    )
    schema = "walk long, first_doc long, start int, end int, digest binary"
    return walks_with_splits_df.mapInArrow(
        partial(_split_walks_into_paths, window=window), schema
    )


def _content_hash() -> Column:
    return unhex(sha2("text", 256))


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts)
    return words.hashes(), words.offsets


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the words covered by each contiguous run of candidate duplicate windows."""
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        words = WordBatch(batch["text"])
        rows, starts, ends = arrays.mask_to_runs(
            arrays.spans_to_mask(batch["runs"], words.offsets), words.offsets
        )
        passages = words.phrases(
            words.offsets[rows] + starts, ends - starts + window - 1
        )
        doc_keys = {name: batch[name].take(rows) for name in [*KEY_COLUMNS, "doc_id"]}
        yield pa.record_batch(
            {**doc_keys, "first_word": starts.astype(np.int32), "text": passages}
        )


def _emit_node_visits(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per node of each walk, with a combined hash of its incoming and outgoing edges."""
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        symbols, offsets = _word_symbols(batch["text"])
        node_counts = np.diff(offsets) - window + 2
        rows = np.repeat(np.arange(len(node_counts)), node_counts)
        steps = arrays.concat_ranges(0, node_counts)
        positions = offsets[rows] + steps
        edge_hashes = np.append(arrays.rolling_hashes(symbols, window), np.uint64(0))
        in_edges = np.where(steps > 0, edge_hashes[positions - 1], 0)
        out_edges = np.where(steps < node_counts[rows] - 1, edge_hashes[positions], 0)
        columns = {
            "walk": batch["walk"].take(rows),
            "step": steps.astype(np.int32),
            "node": arrays.rolling_hashes(symbols, window - 1)[positions].view(
                np.int64
            ),
            "edges": (arrays.mix64(in_edges) + out_edges).view(np.int64),
        }
        yield pa.record_batch(columns)


def _split_walks_into_paths(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        words = WordBatch(batch["text"])
        first_nodes = words.offsets[:-1]
        last_nodes = words.offsets[1:] - window + 1
        split_counts = pc.list_value_length(batch["cuts"]).fill_null(0).to_numpy()
        junctions = (
            np.repeat(first_nodes, split_counts) + batch["cuts"].flatten().to_numpy()
        )
        boundaries = np.unique(np.concatenate([first_nodes, junctions, last_nodes]))
        is_path_start = ~np.isin(boundaries[:-1], last_nodes)
        starts = boundaries[:-1][is_path_start]
        ends = boundaries[1:][is_path_start] + window - 1
        rows = np.searchsorted(first_nodes, starts, "right") - 1
        phrases = words.phrases(starts, ends - starts).to_numpy(zero_copy_only=False)
        columns = {
            "walk": batch["walk"].take(rows),
            "first_doc": batch["first_doc"].take(rows),
            "start": (starts - first_nodes[rows]).astype(np.int32),
            "end": (ends - first_nodes[rows]).astype(np.int32),
            "digest": pa.array(
                [sha256(phrase).digest() for phrase in phrases], pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in arrays.rebatch_by_text_size(
        [pa.record_batch({"text": texts, "spans": spans})], _SLICE_BYTES
    ):
        words = WordBatch(batch["text"])
        is_removed = arrays.spans_to_mask(batch["spans"], words.offsets)
        rows, starts, ends = arrays.mask_to_runs(is_removed, words.offsets)
        byte_starts = words.starts[words.offsets[rows] + starts]
        next_word_starts = np.append(words.starts, len(words.data))[
            words.offsets[rows] + ends
        ]
        byte_lengths = (
            np.minimum(next_word_starts, words.byte_offsets[rows + 1]) - byte_starts
        )
        bytes_removed_before = arrays.lengths_to_offsets(byte_lengths)[
            np.searchsorted(rows, np.arange(len(words.offsets)))
        ]
        deduped_texts = arrays.pack_binary(
            np.delete(words.data, arrays.concat_ranges(byte_starts, byte_lengths)),
            words.byte_offsets - bytes_removed_before,
        )
        columns = {
            "text": pc.if_else(
                batch["text"].is_valid(), deduped_texts.view(pa.string()), None
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": arrays.row_sums(is_removed, words.offsets),
            "removed_spans": arrays.mask_to_spans(is_removed, words.offsets),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)
