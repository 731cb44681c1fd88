import os
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerline.llm.suffix_array import build_lcp_array, build_suffix_array
from tellerline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.plain import reference_suffix_dedup
from tests.llm.texts import (
    assert_preserves_extra_columns,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)


def to_sorted_tuples(rows: list) -> list[tuple]:
    return sort_null_safe(
        (
            r.doc_id,
            bytes(r.kept),
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
        )
        for r in rows
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), max_size=60),
    st.integers(1, 5),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_naive_sort(values, repeats, limit):
    text = bytes(values) * repeats
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert build_lcp_array(
        np.frombuffer(text, np.uint8), suffix_array, limit
    ).tolist() == [min(n, limit) for n in expected_lcp]


@pytest.mark.parametrize(
    "window, shard_bytes", [(24, 48), (24, 1000), (24, 1 << 19), (1, 200)]
)
def test_matches_reference_on_duplicates_within_and_across_shards(
    spark, window, shard_bytes
):
    rows = [(seed, make_random_text(seed, seed, vocabulary=5)) for seed in range(45)]
    result = remove_repeated_bytes(
        documents(spark, rows), window, shard_bytes
    ).collect()
    assert to_sorted_tuples(result) == reference_suffix_dedup(rows, window)


def test_matches_reference_on_boundaries_self_overlaps_frequent_passages_and_edge_cases(
    spark,
):
    first, second, third, passage = (
        make_random_text(seed, 80).replace("é", "i") for seed in range(4)
    )
    rows = [
        (1, f"<{first[:200]}>"),
        (2, f"({first[:200]})"),
        (3, f"<{second[:199]}>"),
        (4, f"({second[:199]})"),
    ]
    rows += [
        (5, "y" * 200),
        (6, "z" * 201),
        (7, "\x00é" * 90),
        (8, third[:150]),
        (9, third[150:300]),
        (10, third),
    ]
    rows += [(11, make_random_text(11, 20) * 3), *make_edge_case_rows()]
    rows += [
        (seed, f"{make_random_text(seed, 9)}{passage}{seed}") for seed in range(20, 90)
    ]
    result = remove_repeated_bytes(documents(spark, rows), shard_bytes=4000).collect()
    assert to_sorted_tuples(result) == reference_suffix_dedup(rows, 200)
    assert_preserves_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
