"""Approximate maximum inner product search using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots and is added to each of those pivots' posting lists
along with the pivot's position. A query scans only the posting lists of its own nearest pivots, ranks vectors by
Spearman's footrule distance between the two orderings, and reranks the top candidates by exact inner product.

Pivots capture only a vector's direction, so the index is sharded by norm. Queries run against the shards in blocks.
The required rerank depth depends on the data, so it is calibrated per block: a few probe queries are also run by brute
force, and the depth is set to reach the target recall on their true neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tellerline.llm import arrays
from tellerline.llm.corpus import checkpoint_and_cleanup
from tellerline.operators.numbering import add_row_numbers


@dataclass(frozen=True)
class IndexSettings:
    """Index build and search parameters."""

    # Maximum number of vectors to sample as pivots. No other training is needed.
    pivots: int = 1024
    # Number of nearest pivots used to represent a vector.
    prefix: int = 64
    target_recall: float = 0.98
    # Queries per block used to calibrate the rerank depth, and the minimum depth as a multiple of the neighbour count.
    probes: int = 128
    min_depth_factor: int = 10
    shard_size: int = 16_384
    block_size: int = 2_048


@dataclass(frozen=True)
class PermutationIndex:
    """The L2-normalised `pivots`, plus one checkpointed row per shard holding its vectors and posting lists."""

    pivots: np.ndarray
    shards: DataFrame
    settings: IndexSettings

    def search(self, queries: DataFrame, neighbours: int) -> DataFrame:
        """Return the `rank`, `vec_id` and `score` of each `query_id`'s approximate neighbours, excluding its own id.

        The score is the double-precision inner product. Rank 1 is the highest score, with ties broken by smaller id.
        Queries are validated like the input to `build_index` and must match the index's dimension.
        """
        settings = self.settings
        valid_queries = _get_valid_vectors(queries).filter(
            size("vector") == self.pivots.shape[1]
        )
        shard_count = self.shards.count()
        block_count = -(-valid_queries.count() // settings.block_size)
        block = pmod(xxhash64("vec_id"), lit(max(block_count, 1))).alias("block")
        block_queries = sort_array(
            collect_list(struct(F.hash("vec_id").alias("luck"), "vec_id", "vector"))
        )
        blocks = valid_queries.groupBy(block).agg(block_queries.alias("queries"))

        def replicate(df: DataFrame, key_col: str, count: int) -> DataFrame:
            replicas = df.withColumn(
                key_col, explode(sequence(lit(0).cast("long"), lit(max(count - 1, 0))))
            )
            # Shard-block pairs are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
            return replicas.repartition(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "shard",
                "block",
            )

        shard_blocks = replicate(self.shards, "block", block_count).hint("merge")
        shard_blocks = shard_blocks.join(
            replicate(blocks, "shard", shard_count), ["shard", "block"]
        )
        search_fn = partial(
            _search_shards, pivots=self.pivots, neighbours=neighbours, settings=settings
        )
        candidates = shard_blocks.mapInArrow(
            search_fn, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= neighbours)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> PermutationIndex:
    """Build a permutation index from (`vec_id`, `embedding`) rows.

    A row is dropped if its id is null, or its vector is null, is all zeros, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored. An empty index returns no results.
    """
    valid_df = _get_valid_vectors(embeddings)
    dimension = valid_df.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
    valid_df = valid_df.filter(size("vector") == dimension)
    sample = valid_df.orderBy(xxhash64("vec_id")).limit(settings.pivots).collect()
    pivots = np.unique(
        _l2_normalize(np.array([row.vector for row in sample]).reshape(-1, dimension)),
        axis=0,
    )

    def build_shards() -> DataFrame:
        ranked = add_row_numbers(
            valid_df.withColumn("norm", _squared_norm(col("vector"))),
            "place",
            ["norm", "vec_id"],
        )
        sharded = ranked.select(
            "vec_id",
            "vector",
            expr(f"(place - 1) DIV {settings.shard_size}").alias("shard"),
        )
        schema = "shard long, ids binary, vectors binary, files binary, members binary, closeness binary"
        return sharded.groupBy("shard").applyInArrow(
            lambda table: _build_shard_index(table, pivots, settings.prefix), schema
        )

    return PermutationIndex(
        pivots,
        checkpoint_and_cleanup(
            embeddings.sparkSession, build_shards, "permutation-index"
        ),
        settings,
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, nearest first."""
    chunks = np.array_split(vectors, -(-len(vectors) // 1024))
    return np.concatenate(
        [
            np.argsort(-chunk @ pivots.T, axis=1)[:, :prefix_len].astype(np.int32)
            for chunk in chunks
        ]
    )


def _build_shard_index(
    table: pa.Table, pivots: np.ndarray, prefix_len: int
) -> pa.Table:
    """Build one shard's inverted index.

    Each posting holds a vector's index within the shard and its `closeness`: the prefix length minus the pivot's
    position in the prefix.
    """
    table = table.sort_by("vec_id")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    pivot_ids = _nearest_pivots(vectors, pivots, prefix_len)
    vector_indices, positions = np.divmod(
        np.argsort(pivot_ids, axis=None, kind="stable"), pivot_ids.shape[1]
    )
    columns = {
        "ids": table["vec_id"].to_numpy(),
        "vectors": vectors,
        "files": arrays.lengths_to_offsets(
            np.bincount(pivot_ids.ravel(), minlength=len(pivots))
        ),
        "members": vector_indices.astype(np.int32),
        "closeness": (pivot_ids.shape[1] - positions).astype(np.int16),
    }
    return pa.table(
        {
            "shard": table["shard"][:1],
            **{name: [values.tobytes()] for name, values in columns.items()},
        }
    )


class _Shard:
    """A deserialised index shard, with its vectors sorted by id."""

    def __init__(self, row: pa.RecordBatch):
        self.ids = arrays.unpack_binary(row["ids"], np.int64)[0]
        self._vectors = arrays.unpack_binary(row["vectors"], np.float64)[0].reshape(
            len(self.ids), -1
        )
        posting_offsets = arrays.unpack_binary(row["files"], np.int64)[0][1:-1]
        self._members = np.split(
            arrays.unpack_binary(row["members"], np.int32)[0], posting_offsets
        )
        self._closeness = np.split(
            arrays.unpack_binary(row["closeness"], np.int16)[0], posting_offsets
        )

    def by_footrule(self, pivot_ids: np.ndarray) -> np.ndarray:
        """Return all vector indices sorted by footrule distance to a query's nearest pivots.

        A pivot missing from a prefix is treated as ranked just past its end.
        """
        prefix_len = len(pivot_ids)
        postings = np.concatenate([self._members[pivot] for pivot in pivot_ids])
        overlap = np.concatenate(
            [
                np.minimum(self._closeness[pivot], prefix_len - i)
                for i, pivot in enumerate(pivot_ids)
            ]
        )
        distances = prefix_len * (prefix_len + 1) - 2 * np.bincount(
            postings, overlap, len(self.ids)
        )
        return np.argsort(
            distances.astype(np.min_scalar_type(prefix_len * (prefix_len + 1))),
            kind="stable",
        )

    def rerank(
        self, candidates: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` candidates and their exact scores, excluding the query's own id."""
        candidates = candidates[self.ids[candidates] != query_id]
        # Sum row by row so that identical vectors get identical scores regardless of their position.
        scores = (self._vectors[candidates] * query).sum(axis=1)
        top_k_with_ties = np.flatnonzero(
            scores >= np.sort(scores)[-k:].min(initial=np.inf)
        )
        top_k = top_k_with_ties[
            np.lexsort((candidates[top_k_with_ties], -scores[top_k_with_ties]))[:k]
        ]
        return candidates[top_k], scores[top_k]


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    neighbours: int,
    settings: IndexSettings,
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        shard, block = _Shard(row), row["queries"].flatten()
        ids = block.field("vec_id").to_numpy()
        vectors = block.field("vector").flatten().to_numpy().reshape(len(ids), -1)
        queries = list(
            zip(ids, vectors, _nearest_pivots(vectors, pivots, settings.prefix))
        )

        all_indices = np.arange(len(shard.ids))
        required_depths = [0]
        for query_id, vector, pivot_ids in queries[: settings.probes]:
            true_neighbours, _ = shard.rerank(all_indices, query_id, vector, neighbours)
            required_depths.extend(
                np.flatnonzero(np.isin(shard.by_footrule(pivot_ids), true_neighbours))
                + 1
            )
        depth = np.quantile(required_depths, settings.target_recall, method="higher")
        depth = max(depth, settings.min_depth_factor * neighbours + 1)

        results = (
            shard.rerank(
                shard.by_footrule(pivot_ids)[:depth], query_id, vector, neighbours
            )
            for query_id, vector, pivot_ids in queries
        )
        indices, scores = zip(*results)
        query_ids = np.repeat(ids, list(map(len, indices)))
        neighbour_ids = shard.ids[np.concatenate(indices)]
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": neighbour_ids,
                "score": np.concatenate(scores),
            }
        )
