"""End-to-end tests for the corpus pipeline. The email address in the test data is fictitious."""

import re

import pytest

import corpus_pipeline
from tellerline.llm.corpus import write_checkpoint
from tests.builders import table
from tests.llm.plain import assert_contiguous_packing, expected_pieces
from tests.llm.texts import (
    LABELS_SCHEMA,
    assert_preserves_extra_columns,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)

PASSAGE = make_random_text(1, 60)
CLEAN_DOCS = [
    (doc_id, make_random_text(doc_id, 40 + doc_id)) for doc_id in range(10, 30)
]
LOW_QUALITY_DOCS = [
    (doc_id, make_random_text(doc_id, 40 + doc_id % 20).upper())
    for doc_id in range(30, 40)
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        *((doc_id, 1) for doc_id, _ in CLEAN_DOCS[:15]),
        *((doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:7]),
    ]
    table(spark, LABELS_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    first = make_random_text(2, 90)
    second = make_random_text(3, 90)
    third = make_random_text(4, 700)
    third = " ".join([third, *reversed(first.split())])
    rows = [
        (1, f"{first} {PASSAGE}"),
        (2, f"{PASSAGE} {second}"),
        (3, f"{third} Zyzzex jo@x.example"),
    ]
    rows += [
        (4, "too short"),
        (5, PASSAGE),
        (50, CLEAN_DOCS[0][1]),
        (51, CLEAN_DOCS[1][1].replace(" ", "  ")),
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
    ]
    documents(spark, rows, clashing=False).write.parquet(f"{folder}/documents.parquet")
    packed_rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    non_pii_docs = [rows[0], (2, second), *CLEAN_DOCS]
    safe_words = {
        word for _, text in non_pii_docs for word in re.findall(r"\w+", text.lower())
    }
    safe_stems = {word[:3]: f"{word[:3]}*" for word in safe_words if len(word) > 3}

    def redact_word(match):
        # In a corpus this small, a word or stem discloses the email address if and only if no other document has it.
        word = match[0].lower()
        if word in safe_words:
            return match[0]
        return safe_stems.get(word[:3], "[REMOVED]") if len(word) > 3 else "[REMOVED]"

    expected_docs = [
        *non_pii_docs,
        (3, re.sub(r"\w+", redact_word, third) + " [REMOVED] [EMAIL]"),
    ]
    assert sort_null_safe(row[:5] for row in packed_rows) == sort_null_safe(
        expected_pieces(expected_docs, 1024)
    )
    assert_contiguous_packing(packed_rows, 1024)


def test_stages_preserve_columns_on_edge_cases(spark, folder):
    docs_df = documents(spark, [*CLEAN_DOCS, *make_edge_case_rows()]).selectExpr(
        "*", "bigint(length(text)) n_chars", "7 kept", "8 spans"
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_checkpoint(stage(spark, docs_df, folder), name)
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert all(
            (row.n_chars, row.kept, row.spans) == (len(row.text), 7, 8) for row in rows
        )
        assert set(CLEAN_DOCS) <= {(row.doc_id, row.text) for row in rows}
        assert_preserves_extra_columns(rows)
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, folder)
        .filter("piece = 0")
        .count()
        == docs_df.count()
    )


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
