import numpy as np
import pytest

from tellerline.llm.permutation_index import IndexSettings, build_index
from tests.builders import table
from tests.llm.plain import compute_recall

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("norm_spread", [0, 1])
def test_recall_across_multiple_shards_and_blocks(spark, norm_spread):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(4000, 24)) * rng.lognormal(0, norm_spread, (4000, 1))
    ).astype(np.float32)
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df,
        IndexSettings(
            pivots=200, prefix=20, probes=30, shard_size=1500, block_size=100
        ),
    )
    assert index.shards.count() == 3
    assert (
        compute_recall(
            index.search(embeddings_df.filter("vec_id % 20 = 0"), 10).collect(),
            vectors,
            10,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (4, [9, 9]),
        (6, [3, 0]),
    ]
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0, 0]),
        (23, [9, None]),
        (24, [9, np.nan]),
        (25, [np.inf, 0]),
        (26, [9, 9, 9]),
    ]
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [*valid_rows, *invalid_rows, (None, [9, 0])]
    ).selectExpr("*", "1 AS vector", "2 AS shard")
    result = (
        build_index(embeddings_df)
        .search(embeddings_df.filter("vec_id = 0 OR vec_id >= 20"), 20)
        .orderBy("rank")
        .collect()
    )
    assert result == [(0, 1, 6, 3.0), (0, 2, 3, 2.0), (0, 3, 5, 2.0), (0, 4, 4, -1.0)]


def test_many_identical_vectors_return_smallest_ids(spark):
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)]
    )
    result_df = (
        build_index(embeddings_df, IndexSettings(shard_size=200))
        .search(embeddings_df.filter("vec_id = 2"), 3)
        .orderBy("rank")
    )
    assert [row.vec_id for row in result_df.collect()] == [0, 1, 3]


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, given):
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, given)
    assert build_index(embeddings_df).search(embeddings_df, 5).collect() == []
