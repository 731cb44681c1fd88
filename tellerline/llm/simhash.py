"""Near-duplicate document detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

For any set of at most r bits, a covering family of bit masks contains a mask that excludes all of them. Two
fingerprints within Hamming distance r are therefore equal under some mask and land in the same bucket, so there are no
false negatives. Fingerprints in an oversized bucket can only differ outside its mask, so the bucket is split
recursively with a covering family over the remaining bits until every bucket is small enough to compare pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)
from xxhash import xxh64_intdigest

from tellerline.llm import arrays
from tellerline.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Corpus,
    write_checkpoint,
    checkpoint_and_cleanup,
)
from tellerline.llm.words import WordBatch
from tellerline.operators.graph import connected_components
from tellerline.operators.reshaping import union_by_name
from tellerline.operators.skew import skew_aware_join

_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching parameters. `bucket_limit` caps the bucket size and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_limit: int = 256

    def __post_init__(self):
        if self.bucket_limit < 2**self.max_distance:
            raise ValueError(
                "A bucket must have room for 2 ** max_distance fingerprints"
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased word
    shingles. A text shorter than one shingle is treated as a single shingle, and long texts are not truncated. A text
    that is null or has no words gets fingerprint zero and is matched like any other. Every row is returned, including
    duplicates. Rows with a null id still connect other rows, and a cluster with only null ids has a null
    `component_id`. Other columns are ignored. Empty input produces empty output.
    """
    clusters_df = _assign_clusters(Corpus(docs), settings)
    return clusters_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then by the other columns.
    """
    corpus = Corpus(docs)
    leaders_df = (
        _assign_clusters(corpus, settings)
        .select("leader.*")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    tiebreaker = struct(*(name for name in corpus.rows.columns if name != "text")).cast(
        "string"
    )
    ranked_df = corpus.rows.withColumn(
        "copy", row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(tiebreaker))
    )
    return corpus.result(
        ranked_df.filter(col("copy") == 1).join(leaders_df, KEY_COLUMNS, "left_semi")
    )


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks that include `base_mask`, such that any `radius` other bits are all excluded by at least one mask.

    Each free bit is labelled with a nonzero vector of `radius + 1` bits. Each such vector v defines a mask of the bits
    whose label has an odd inner product with v, and for any `radius` labels some v is orthogonal to all of them. Unit
    vectors are assigned first so that every mask gains a bit as long as more than `radius` bits are free.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = {
        sum(1 << bit for bit in free_bits if (labels[bit] & vector).bit_count() % 2)
        for vector in vectors
    }
    return sorted(base_mask | (mask - (mask >> 63 << 64)) for mask in masks)


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Assign a `component` label to each distinct `fingerprint` that has a neighbour within `max_distance`."""
    pending_df, oversized_masks, small_bucket_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while oversized_masks:
        mask_families = (
            f"{mask}L, array({_to_sql_long_literals(covering_masks(mask, settings.max_distance))})"
            for mask in oversized_masks
        )
        entries_df = pending_df.select(
            "fingerprint",
            explode(expr(f"map({', '.join(mask_families)})[mask]")).alias("mask"),
        )
        # Deduplicate after the first pass, since different oversized buckets can split into the same sub-bucket.
        entries_df = (
            entries_df.distinct() if small_bucket_dfs else entries_df
        ).withColumn("bucket", expr("fingerprint & mask"))
        bucket_sizes_df = (
            entries_df.groupBy("mask", "bucket").count().filter(col("count") > 1)
        )
        collisions_df = write_checkpoint(
            skew_aware_join(entries_df, bucket_sizes_df, ["mask", "bucket"], "inner"),
            "shared-buckets",
        )
        small_bucket_dfs.append(
            collisions_df.filter(col("count") <= settings.bucket_limit)
        )
        pending_df = collisions_df.filter(col("count") > settings.bucket_limit)
        oversized_masks = [
            row.mask for row in pending_df.select("mask").distinct().collect()
        ]

    buckets_df = (
        union_by_name(*small_bucket_dfs)
        .groupBy("mask", "bucket")
        .agg(collect_set("fingerprint").alias("members"))
    )
    cluster_buckets = partial(_cluster_within_buckets, radius=settings.max_distance)
    groups_df = write_checkpoint(
        buckets_df.select("members").mapInArrow(
            cluster_buckets, "node long, group long"
        ),
        "linked-groups",
    )
    return connected_components(groups_df).withColumnRenamed("node", "fingerprint")


def _assign_clusters(corpus: Corpus, settings: SimHashSettings) -> DataFrame:
    """Return each row's id and fingerprint, plus the id and key of its cluster's representative as `leader`."""

    def build_clusters() -> DataFrame:
        schema = f"{KEY_SCHEMA}, doc_id long, fingerprint long"
        fingerprints_df = write_checkpoint(
            corpus.texts.mapInArrow(
                partial(_compute_fingerprints, settings=settings), schema
            ),
            "fingerprints",
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *KEY_COLUMNS)
        distinct_df = write_checkpoint(
            fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader")),
            "distinct-fingerprints",
        )
        components_df = cluster_fingerprints(
            distinct_df.select("fingerprint"), settings
        )
        clustered_df = write_checkpoint(
            distinct_df.join(components_df, "fingerprint"), "linked-fingerprints"
        )
        leaders_df = clustered_df.groupBy("component").agg(
            F.min("leader").alias("class_leader")
        )
        with_leader_df = skew_aware_join(
            clustered_df.drop("leader"), leaders_df, ["component"], "inner"
        )
        leader = coalesce("class_leader", "leader").alias("leader")
        leader_lookup_df = distinct_df.join(
            with_leader_df, "fingerprint", "left"
        ).select("fingerprint", leader)
        return skew_aware_join(
            fingerprints_df.select("doc_id", "fingerprint"),
            leader_lookup_df,
            ["fingerprint"],
            "inner",
        )

    return checkpoint_and_cleanup(
        corpus.rows.sparkSession, build_clusters, "near-duplicate-classes"
    )


def _to_sql_long_literals(values: list[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        words = WordBatch(pc.ascii_lower(batch["text"]))
        shingle_sizes = np.minimum(np.diff(words.offsets), settings.shingle_words)
        shingle_counts = np.diff(words.offsets) - shingle_sizes + (shingle_sizes > 0)
        shingles = words.phrases(
            arrays.concat_ranges(words.offsets[:-1], shingle_counts),
            np.repeat(shingle_sizes, shingle_counts),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles.to_numpy(False), repeat(settings.seed)),
            np.uint64,
        )
        offsets = arrays.lengths_to_offsets(shingle_counts)
        fingerprints = np.zeros(len(batch), np.uint64)
        for bit in range(64):
            set_bit_counts = arrays.row_sums(hashes.view(np.int64) >> bit & 1, offsets)
            fingerprints |= (2 * set_bit_counts > shingle_counts).astype(
                np.uint64
            ) << bit
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _cluster_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise, emitting one row per matched fingerprint rather than one per pair."""
    for batch in batches:
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        members = batch["members"].flatten().to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        positions = np.arange(len(members))
        remaining_in_bucket = (
            np.repeat(bucket_sizes, bucket_sizes)
            - 1
            - arrays.concat_ranges(0, bucket_sizes)
        )
        for offset in range(1, bucket_sizes.max()):
            positions = positions[remaining_in_bucket[positions] >= offset]
            matches = positions[
                np.bitwise_count(members[positions] ^ members[positions + offset])
                <= radius
            ]
            roots = _union_find(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {
                "node": nodes[has_match].view(np.int64),
                "group": nodes[roots[has_match]].view(np.int64),
            }
        )


def _union_find(
    roots: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Merge the sets of each pair of left and right nodes, and return every node's root."""
    while (roots[left_nodes] != roots[right_nodes]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left_nodes], roots[right_nodes]),
            np.minimum(roots[left_nodes], roots[right_nodes]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
