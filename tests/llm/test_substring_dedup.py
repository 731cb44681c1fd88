import random

import pytest
from pyspark.sql.functions import lit

from tellerline.llm.substring_dedup import compact_paths, remove_repeated_passages
from tests.builders import table
from tests.llm.plain import reference_substring_dedup
from tests.llm.texts import (
    assert_preserves_extra_columns,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
    split_words,
)


def to_sorted_tuples(rows: list) -> list[tuple]:
    return sort_null_safe(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


@pytest.mark.parametrize("window, vocabulary", [(13, 2), (4, 6), (2, 60)])
def test_matches_reference_on_densely_branching_graph(spark, window, vocabulary):
    rows = [
        (seed, make_random_text(seed, random.Random(seed).randrange(120), vocabulary))
        for seed in range(60)
    ]
    rows += [
        (60, "loop " * 200),
        (61, "loop " * 30),
        (62, "to fro " * 50),
        (63, "fro to " * 9),
    ]
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), window).collect()
    ) == reference_substring_dedup(rows, window)


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    original = make_random_text(1, 300)
    passage = make_random_text(2, 55)
    edited = original.split()
    edited[100] = edited[110] = edited[200] = "changed"
    rows = (
        [(doc_id, original) for doc_id in range(40)]
        + [(40, "\n".join(edited))]
        + make_edge_case_rows()
    )
    rows += [
        (
            doc_id,
            f"{make_random_text(doc_id, 30)} {passage} {make_random_text(-doc_id - 500, 9)}",
        )
        for doc_id in range(50, 90)
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert to_sorted_tuples(result) == reference_substring_dedup(rows, 13)
    assert all((row.doc_id, row.text) in rows for row in result if not row.n_removed)
    assert_preserves_extra_columns(result)


def test_preserves_whitespace_and_overwrites_conflicting_columns(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\ty\na b  c z\n\nw a b")], clashing=False
    )
    row = (
        remove_repeated_passages(docs_df.withColumn("N_WORDS", lit("old")), window=3)
        .filter("doc_id = 2")
        .first()
    )
    assert tuple(row) == (2, " x\ty\nz\n\nw a b", 9, 3, [(2, 5)])


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    remove_repeated_passages(documents(spark, [(1, "a b c")])).filter(
        "n_removed = 0"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_splits_walks_only_at_branch_nodes(spark):
    walks_df = table(
        spark,
        "walk long, first_doc long, text binary",
        [(1, 1, b"a b c d e f"), (2, 2, b"x c d e y")],
    )
    paths = {
        (row.walk, row.start, row.end): row.digest
        for row in compact_paths(walks_df, window=3).collect()
    }
    assert sorted(paths) == [
        (1, 0, 4),
        (1, 2, 5),
        (1, 3, 6),
        (2, 0, 3),
        (2, 1, 4),
        (2, 2, 5),
    ]
    assert paths[1, 2, 5] == paths[2, 1, 4] and len(set(paths.values())) == 5


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
