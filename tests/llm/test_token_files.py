from itertools import accumulate

import numpy as np
import pytest

from tellerline.llm.queries import BYTE_TOKENIZER
from tellerline.llm.range_coder import (
    MAX_TOKEN_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tellerline.llm.token_files import read_token_files, write_token_files
from tellerline.llm.tokens import get_tokenizer_path
from tests.llm.plain import encode_with_reference_tokeniser, pack_token_ids
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("greatest", [0, 1, 300, MAX_TOKEN_ID])
def test_block_encode_decode_round_trip(count, greatest):
    bits_per_id(np.random.default_rng(count).integers(0, greatest + 1, count))


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(1), 200_000
    assert 7.9 < bits_per_id(rng.integers(0, 256, size)) < 8.4
    assert bits_per_id(rng.geometric(0.5, size)) < 2.6
    # The period is prime, so the lanes are out of phase and benefit from each other's context statistics.
    assert bits_per_id(np.resize(rng.permutation(257), size)) < 0.6
    # Second-order recurrence: each ID is determined by the previous two, but not by the previous one alone.
    ids = [1, 1]
    while len(ids) < size:
        ids.append((ids[-1] + 3 * ids[-2]) % 47)
    assert len(set(zip(ids, ids[1:]))) > 500 and bits_per_id(np.array(ids)) < 1


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    # Deliberately corrupt the block with bit flips and truncation.
    block = encode_block(np.arange(2000) % 50)
    for offset in (0, 5, len(block) // 2, len(block) - 1):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(CorruptBlockError):
        decode_block(block[:-9])
    with pytest.raises(ValueError, match="cannot be stored"):
        encode_block(np.array([MAX_TOKEN_ID + 1]))


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        (seed * 37 % 101, make_random_text(seed, seed)) for seed in range(60)
    ] + make_edge_case_rows()
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        path,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        block_bytes=4000,
    )
    result = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (
            doc_id,
            pack_token_ids([*encode_with_reference_tokeniser(BYTE_TOKENIZER, text), 2]),
        )
        for doc_id, text in rows
    ]
    assert sort_null_safe(
        (row.doc_id, row.token_ids) for row in result
    ) == sort_null_safe(expected)
    assert [row.doc_id for row in result] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda i: (i is None, i)
    )
    assert [row.start for row in result] == [
        0,
        *accumulate(len(row.token_ids) // 4 for row in result[:-1]),
    ]
    assert spark.read.parquet(path).count() > 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        path := str(tmp_path / "tokens"),
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, path).collect() == []
