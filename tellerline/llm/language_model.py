"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood estimates of each order.
The weights depend on how often the token's context was seen. To learn them, a subset of the training documents is
deleted from the counts, and expectation-maximisation (EM) finds the weights under which the rest best predicts it.

Counts are never pruned or broadcast. The corpus is split into blocks, and n-grams are hash-partitioned into shards (the
`tally` column). Each block sends its distinct n-grams to their shards and receives their corpus-wide counts in the same
order, so a frequent n-gram costs only one entry per block. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tellerline.llm import arrays
from tellerline.llm.corpus import (
    select_id_and_text,
    write_checkpoint,
    checkpoint_and_cleanup,
)
from tellerline.llm.words import WordBatch
from tellerline.operators.reshaping import union_by_name

_UNSEEN, _RETAINED, _DELETED = range(3)
_START, _END = np.uint64(1), np.uint64(2)
# Contexts are bucketed by the bit length of their count, so each order has this many buckets.
_BUCKETS_PER_ORDER = 64
# Most counts are small, so they are serialised as single bytes. The maximum byte value marks a count stored in `large`.
_COUNTS_TYPE = "struct<small binary, large binary>"
_OVERFLOW_MARKER = 255
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram order, weight learning and per-task data size."""

    order: int = 3
    deleted_one_in: int = 10
    max_iterations: int = 20
    # EM stops once an iteration improves the log10 probability per token by less than this.
    tolerance: float = 1e-4
    # Added to every unigram count for `base_score`.
    base_smoothing: float = 0.1
    block_bytes: int = 4 << 20
    tokens_per_tally: int = 1 << 20


@dataclass(frozen=True)
class _CorpusTotals:
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    The tokens are a text's words, ASCII-lowercased, plus one end token. Returns `doc_id`, `held_out` (not used for
    training), `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the text's log10 probability under
    an additively smoothed unigram model (`base_score`) and under the interpolated model (`score`).

    Null or empty text consists of only the end token, and long text is not truncated. Rows with null or duplicate ids
    are counted and returned. A null `is_training` is treated as false. Without training data, every token maps to the
    single unknown token and scores zero. Other columns are ignored. Empty input produces empty output.
    """
    is_deleted = (
        pmod(xxhash64(col("doc_id").cast("long")), lit(settings.deleted_one_in)) == 0
    )
    role = (
        when(is_training & is_deleted, _DELETED)
        .when(is_training, _RETAINED)
        .otherwise(_UNSEEN)
    )
    texts = select_id_and_text(docs, role.cast("byte").alias("role"))
    return checkpoint_and_cleanup(
        docs.sparkSession, lambda: _train_and_score(texts, settings), "scores"
    )


def learn_weights(events: DataFrame, settings: ModelSettings) -> np.ndarray:
    """Fit per-bucket mixture weights by EM on held-out events with a `bucket`, a `count` and estimates `p0`, `p1`, ...

    Each iteration is one aggregation over all events. Every component available to a bucket gets a pseudocount of one,
    so no weight falls to zero. A bucket without events inherits the weights of the next lower bucket of its order.
    """
    components = range(settings.order + 1)
    highest_orders = (
        np.arange(settings.order * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER + 1
    )
    prior = (np.array(components) <= highest_orders[:, None]).astype(float)
    weights, seen_buckets, log_likelihood = (
        prior / prior.sum(1, keepdims=True),
        set(),
        -np.inf,
    )
    for _ in range(settings.max_iterations):
        weight_arrays = [
            expr(f"array({', '.join(f'{weight!r}D' for weight in row)})")
            for row in weights.T.tolist()
        ]
        terms = [weight_arrays[k][col("bucket")] * col(f"p{k}") for k in components]
        mixture, count = sum(terms), col("count")
        responsibilities = array(
            *(F.sum(count * term / mixture) for term in terms)
        ).alias("credits")
        bucket_stats = (
            events.groupBy("bucket")
            .agg(responsibilities, F.sum(count * log10(mixture)).alias("score"))
            .collect()
        )
        expected_counts = prior.copy()
        for row in bucket_stats:
            expected_counts[row.bucket] += row.credits
        weights, seen_buckets = expected_counts / expected_counts.sum(
            1, keepdims=True
        ), {row.bucket for row in bucket_stats}
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(row.score for row in bucket_stats) / max(
            (expected_counts - prior).sum(), 1
        )
        if log_likelihood - prev_log_likelihood < settings.tolerance:
            break
    for bucket in range(len(weights)):
        if bucket not in seen_buckets and bucket % _BUCKETS_PER_ORDER:
            weights[bucket] = weights[bucket - 1]
    return weights


def _train_and_score(texts: DataFrame, settings: ModelSettings) -> DataFrame:
    schema = "documents array<struct<doc_id long, role byte, length long>>, vocabulary binary, tokens binary"
    blocks = texts.mapInArrow(
        partial(_build_token_blocks, block_bytes=settings.block_bytes), schema
    )
    blocks = write_checkpoint(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )
    doc_counts, token_counts = [0, 0, 0], [0, 0, 0]
    counts_by_role = (
        blocks.select(inline("documents"))
        .groupBy("role")
        .agg(F.count("*"), F.sum("length"))
    )
    for role, *role_counts in counts_by_role.collect():
        doc_counts[role], token_counts[role] = role_counts

    # Count one order at a time, highest first, to minimise peak disk usage.
    num_shards = sum(token_counts) // settings.tokens_per_tally + 1
    replies = [
        _count_ngrams(blocks, order, num_shards)
        for order in range(settings.order, 0, -1)
    ]
    vocab_size = replies[-1].agg(F.sum("trained_ngrams")).first()[0] or 0
    retained_totals = _CorpusTotals(
        doc_counts[_RETAINED], token_counts[_RETAINED], vocab_size
    )
    trained_totals = _CorpusTotals(
        retained_totals.documents + doc_counts[_DELETED],
        retained_totals.tokens + token_counts[_DELETED],
        vocab_size,
    )

    def map_blocks(
        func: Callable[[_TokenBlock, pa.Table], pa.Table],
        count_column: str,
        schema: str,
    ) -> DataFrame:
        counts = union_by_name(*replies).select(
            "block", "order", "tally", col(count_column).alias("counts")
        )
        cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_replies: func(_TokenBlock(block), block_replies), schema
        )

    estimate_columns = [f"p{k}" for k in range(settings.order + 1)]
    schema = f"bucket int, {', '.join(f'{name} double' for name in estimate_columns)}"
    events = map_blocks(
        partial(_compute_held_out_estimates, totals=retained_totals), "retained", schema
    )
    weights = learn_weights(
        write_checkpoint(
            events.groupBy("bucket", *estimate_columns).count(), "deleted-events"
        ),
        settings,
    )
    score_fn = partial(
        _score_block,
        totals=trained_totals,
        weights=weights,
        smoothing=settings.base_smoothing,
    )
    return map_blocks(score_fn, "trained", _SCORES_SCHEMA)


def _build_token_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its documents, its vocabulary, and its tokens as indices into that vocabulary.

    The indices are stored as separate byte planes, so that their nearly constant high bytes compress well.
    """
    for batch in arrays.rebatch_by_text_size(batches, block_bytes):
        words = WordBatch(pc.ascii_lower(batch["text"]))
        vocabulary, indices = words.vocabulary()
        tokens = np.insert(indices, words.offsets[1:], len(vocabulary))
        documents = batch.select(["doc_id", "role"]).append_column(
            "length", pa.array(np.diff(words.offsets) + 1)
        )
        columns = {
            "documents": arrays.to_list_array(
                documents.to_struct_array(), [0, len(batch)]
            ),
            "vocabulary": [np.append(vocabulary, _END).tobytes()],
            "tokens": [tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()],
        }
        yield pa.record_batch(columns)


class _TokenBlock:
    """The deserialised tokens of one checkpointed block."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids, roles, lengths = row["documents"][0].values.flatten()
        self.roles = roles.to_numpy()
        self.offsets = arrays.lengths_to_offsets(lengths.to_numpy())
        self.token_roles = np.repeat(self.roles, lengths.to_numpy())
        self._vocabulary = arrays.unpack_binary(row["vocabulary"], np.uint64)[0]
        self._tokens = (
            np.column_stack(arrays.unpack_binary(row["tokens"])[0].reshape(4, -1))
            .view("<i4")
            .ravel()
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram ending at it."""
        if order == 1:
            distinct, indices = np.unique(self._vocabulary, return_inverse=True)
            return distinct, indices[self._tokens]
        ngram_hashes = token_hashes = self._vocabulary[self._tokens]
        for _ in range(order - 1):
            ngram_hashes = (
                arrays.mix64(self._previous(ngram_hashes, _START)) + token_hashes
            )
        return np.unique(ngram_hashes, return_inverse=True)

    def counts(self, replies: pa.Table) -> list[np.ndarray]:
        """Return the corpus-wide count of the n-gram ending at each token, for each order starting at one."""
        orders = replies["order"].to_numpy()
        shard_ids = replies["tally"].to_numpy()
        counts = []
        for order in range(1, orders.max() + 1):
            row_indices = np.flatnonzero(orders == order)
            ngram_counts = _unpack_counts(
                replies["counts"].take(row_indices[np.argsort(shard_ids[row_indices])])
            )
            counts.append(ngram_counts[self.ngrams(order)[1]])
        return counts

    def estimates(
        self, counts: list[np.ndarray], totals: _CorpusTotals
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket, based on its longest seen context, and its estimates from order zero up.

        An unseen context backs off to the estimate of the next shorter context.
        """
        num_tokens = len(self._tokens)
        context_counts = [
            np.full(num_tokens, totals.tokens),
            *(
                self._previous(lower_counts, totals.documents)
                for lower_counts in counts[:-1]
            ),
        ]
        buckets = np.zeros(num_tokens, np.int32)
        estimates = [np.full(num_tokens, 1 / (totals.vocabulary + 1))]
        for index, (count, context_count) in enumerate(zip(counts, context_counts)):
            buckets = np.where(
                context_count > 0,
                index * _BUCKETS_PER_ORDER + np.frexp(context_count)[1],
                buckets,
            )
            estimates.append(
                np.divide(
                    count,
                    context_count,
                    out=estimates[-1].copy(),
                    where=context_count > 0,
                )
            )
        return buckets, estimates

    def _previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def _count_ngrams(blocks: DataFrame, order: int, tallies: int) -> DataFrame:
    """For each block and shard, count the block's n-grams across all training rows and across the retained rows."""
    common_schema = (
        f"block long, tally int, trained {_COUNTS_TYPE}, retained {_COUNTS_TYPE}"
    )
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order=order, tallies=tallies),
        f"{common_schema}, ngrams binary",
    )
    # Shards are equally sized, so round-robin assignment balances the partitions better than hash partitioning.
    num_partitions = min(
        tallies, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned = requests.repartitionById(num_partitions, "tally")
    replies = repartitioned.groupBy("tally").applyInArrow(
        _aggregate_count_requests, f"{common_schema}, trained_ngrams long"
    )
    return write_checkpoint(replies.withColumn("order", lit(order)), "ngram-counts")


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, tallies: int
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = _TokenBlock(row)
        ngrams, indices = block.ngrams(order)
        shard_ids = ((ngrams >> 32) * np.uint64(tallies) >> 32).astype(np.int32)
        offsets = arrays.run_offsets(shard_ids)
        columns = {
            "block": pa.repeat(row["block"][0], len(offsets) - 1),
            "tally": shard_ids[offsets[:-1]],
        }
        for name, mask in (
            ("trained", block.token_roles != _UNSEEN),
            ("retained", block.token_roles == _RETAINED),
        ):
            columns[name] = _pack_counts(
                np.bincount(indices[mask], minlength=len(ngrams)), offsets
            )
        yield pa.record_batch(
            {**columns, "ngrams": arrays.pack_binary(ngrams, offsets)}
        )


def _aggregate_count_requests(requests: pa.Table) -> pa.Table:
    """Sum the counts across one shard's requests. The first reply also holds its number of distinct trained n-grams."""
    ngrams, offsets = arrays.unpack_binary(requests["ngrams"], np.uint64)
    indices = np.unique(ngrams, return_inverse=True)[1]
    totals = {
        name: np.bincount(indices, _unpack_counts(requests[name])).astype(np.int64)
        for name in ("trained", "retained")
    }
    trained_ngrams = np.zeros(len(requests), np.int64)
    trained_ngrams[0] = np.count_nonzero(totals["trained"])
    counts = {
        name: _pack_counts(values[indices], offsets) for name, values in totals.items()
    }
    key_columns = {name: requests[name] for name in ("block", "tally")}
    return pa.table({**key_columns, **counts, "trained_ngrams": trained_ngrams})


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    small = arrays.pack_binary(
        np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
    )
    large = arrays.pack_binary(
        counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
    )
    return pa.StructArray.from_arrays([small, large], ["small", "large"])


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    small, large = column.flatten()
    counts = arrays.unpack_binary(small)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = arrays.unpack_binary(large, np.int64)[0]
    return counts


def _compute_held_out_estimates(
    block: _TokenBlock, replies: pa.Table, totals: _CorpusTotals
) -> pa.Table:
    buckets, estimates = block.estimates(block.counts(replies), totals)
    is_deleted = block.token_roles == _DELETED
    return pa.table(
        {
            "bucket": buckets[is_deleted],
            **{f"p{k}": values[is_deleted] for k, values in enumerate(estimates)},
        }
    )


def _score_block(
    block: _TokenBlock,
    replies: pa.Table,
    totals: _CorpusTotals,
    weights: np.ndarray,
    smoothing: float,
) -> pa.Table:
    counts = block.counts(replies)
    buckets, estimates = block.estimates(counts, totals)
    mixture_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_probs = (counts[0] + smoothing) / (
        totals.tokens + smoothing * (totals.vocabulary + 1)
    )
    columns = {
        "doc_id": block.doc_ids,
        "held_out": block.roles == _UNSEEN,
        "n_tokens": np.diff(block.offsets),
        "n_known": arrays.row_sums(counts[0] > 0, block.offsets),
        "train_tokens": np.full(len(block.roles), totals.tokens),
        "base_score": arrays.row_sums(np.log10(unigram_probs), block.offsets, float),
        "score": arrays.row_sums(np.log10(mixture_probs), block.offsets, float),
    }
    return pa.table(columns)
