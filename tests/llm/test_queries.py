"""Compare the built-in queries with the reference implementations on a realistic corpus."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tellerline.llm import queries
from tests.comparison import get_data_dir
from tests.llm import plain
from tests.llm.texts import sort_null_safe


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def read(table_name: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{get_data_dir('sf0.001')}/{table_name}.parquet"
    ).to_pydict()
    return sorted(zip(*map(values.get, columns)))


@pytest.fixture(scope="module")
def rows():
    return read("documents", "doc_id", "text")


@pytest.fixture
def report(spark):
    def run_query(query, expected_schema: str) -> list:
        result_df = query(spark, get_data_dir("sf0.001"))
        assert (
            ", ".join(map(" ".join, result_df.dtypes)).replace("bigint", "long")
            == expected_schema
        )
        return result_df.collect()

    return run_query


def test_nearest_neighbours(report):
    result = report(
        queries.nearest_neighbours, "query_id long, rank int, vec_id long, score double"
    )
    vectors = np.array(
        [vector for _, vector in read("embeddings", "vec_id", "embedding")]
    )
    assert plain.compute_recall(result, vectors, 20) >= 0.95


def test_substring_dedup(report, rows):
    result = report(
        queries.substring_dedup,
        "doc_id long, n_words long, n_removed long, kept_sha256 string",
    )
    expected = plain.reference_substring_dedup(rows, 13)
    assert sort_null_safe(result) == sort_null_safe(
        (*counts, digest(" ".join(words))) for *counts, words in expected
    )


def test_sequence_packing(report, rows):
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    result = report(queries.sequence_packing, schema)
    expected = [
        (*chunk_fields, crc32(ids))
        for *chunk_fields, ids in plain.expected_pieces(rows, 1024)
    ]
    assert sort_null_safe(row[:5] for row in result) == sort_null_safe(expected)
    assert (
        plain.assert_contiguous_packing(result, 1024)
        <= 1.03 * sum(row.length for row in result) / 1024
    )


def test_quality_rules(report, rows):
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    status_fields = "base_failed boolean, kept boolean, rejected_by string"
    result = report(
        queries.quality_rules, f"doc_id long, {count_fields}, {status_fields}"
    )
    assert sort_null_safe(row[:7] for row in result) == sort_null_safe(
        plain.reference_base_counts(*row) for row in rows
    )
    predictions = {row.doc_id: row.kept for row in result}
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality in read("labels", "doc_id", "quality")
            ]
        )
        > 0.93
    )


def test_language_model_scores(report, rows):
    count_fields = "n_tokens long, n_known long, train_tokens long"
    schema = f"doc_id long, held_out boolean, {count_fields}, base_score double, score double"
    result = sorted(report(queries.language_model_scores, schema))
    training_mask = [crc32(str(doc_id).encode()) % 10 != 0 for doc_id, _ in rows]
    expected = plain.reference_trigram_scores(
        rows, training_mask, weights=np.full((192, 4), 0.25)
    )
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row.base_score for row in result] == pytest.approx(
        [row[5] for row in expected]
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_suffix_array_dedup(report, rows):
    schema = (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    deduplicated = plain.reference_suffix_dedup(rows, 200)
    expected = [
        (doc_id, *sizes, len(spans), digest(retained))
        for doc_id, retained, *sizes, spans in deduplicated
    ]
    assert sort_null_safe(report(queries.suffix_array_dedup, schema)) == sort_null_safe(
        expected
    )


def test_token_file_round_trip(report, rows):
    result = report(
        queries.token_file_round_trip,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
    encoded = [
        [*plain.encode_with_reference_tokeniser(queries.BYTE_TOKENIZER, text), 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), crc32(plain.pack_token_ids(ids)))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(result) == expected


def test_personal_data_spans(report, rows):
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    for row, (doc_id, text) in zip(
        sorted(report(queries.personal_data_spans, schema)), rows, strict=True
    ):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in plain.find_identifier_spans(text)
        )
        assert row[:6] == (
            doc_id,
            *map(expected_spans.count, plain.IDENTIFIER_RULES),
            digest(expected_spans),
        )
        assert row.spans.startswith(expected_spans)


def test_simhash_classes(report, rows):
    result = report(
        queries.simhash_classes, "doc_id long, fingerprint string, component_id long"
    )
    expected = plain.reference_simhash_components(rows)
    assert sorted(result) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]


def test_bpe_round_trip(report, rows):
    result = report(
        queries.bpe_round_trip,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    for row, (doc_id, text) in zip(sorted(result), rows, strict=True):
        ids = plain.encode_with_reference_tokeniser(queries.WORD_TOKENIZER, text)
        decoded = plain.library(queries.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        assert row == (
            doc_id,
            len(ids),
            digest(plain.pack_token_ids(ids)),
            digest(decoded),
        )
