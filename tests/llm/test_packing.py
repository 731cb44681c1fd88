from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tellerline.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from tellerline.llm.queries import BYTE_TOKENIZER
from tellerline.llm.tokens import get_tokenizer_path
from tests.builders import table
from tests.llm.plain import assert_contiguous_packing, expected_pieces
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_bin_packing(items: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(items, reverse=True), []
    while unpacked:
        contents = []
        for item in list(unpacked):
            if sum(contents) + item <= capacity:
                contents.append(item)
                unpacked.remove(item)
        available_capacity = capacity - sum(contents[:-1])
        candidate_pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if contents[-1] < sum(pair) <= available_capacity
        ]
        if candidate_pairs and len(contents) > 1:
            best_pair = max(candidate_pairs, key=lambda pair: (sum(pair), pair[1]))
            unpacked = sorted(
                (Counter([*unpacked, contents.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            contents += best_pair
        bins.append(contents)
    return bins


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=9))
def test_packing_plan_matches_reference(counts):
    bins = [
        contents
        for contents, repeats in best_two_fit(counts, 24)
        for _ in range(repeats)
    ]
    assert bins == reference_bin_packing(list(Counter(counts).elements()), 24)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(list(best_two_fit(counts, 1024))) < 4 * 1024


def test_packs_each_token_exactly_once_on_edge_cases(spark):
    rows = [
        (seed, make_random_text(seed, seed % 40)) for seed in range(120)
    ] + make_edge_case_rows()
    chunks_df = tokenize_and_chunk(
        documents(spark, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        capacity=64,
    )
    packed_df = pack_chunks(chunks_df, 64)
    packed_rows = packed_df.collect()
    assert sort_null_safe(row[:5] for row in packed_rows) == sort_null_safe(
        expected_pieces(rows, 64)
    )
    assert (
        assert_contiguous_packing(packed_rows, 64)
        <= sum(row.length for row in packed_rows) / 64 + 4
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in packed_rows
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    extra_columns = {name: lit("old") for name in ("rank", "first_rank", "offset")}
    row = pack_chunks(
        table(spark, PIECES_SCHEMA, [(1, 0, 5)]).withColumns(extra_columns), 8
    ).first()
    assert (row.rank, row.first_rank, row.sequence_id, row.offset) == (
        "old",
        "old",
        0,
        0,
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            table(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 2, 64
            ),
            64,
        ).collect()
        == []
    )
