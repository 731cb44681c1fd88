import numpy as np

from tellerline.llm.decision_list import Threshold, learn_rules
from tellerline.llm.quality import apply_quality_rules, train_quality_rules
from tests.builders import table, values
from tests.llm.plain import reference_base_counts
from tests.llm.texts import (
    LABELS_SCHEMA,
    assert_preserves_extra_columns,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_counts_match_reference(spark):
    repeated_text = "a b c d e 1 a b c d e"
    rows = [
        (seed, make_random_text(seed, seed * 3, vocabulary=3)) for seed in range(30)
    ] + make_edge_case_rows()
    rows += [
        (40, f"{repeated_text} {make_random_text(1, 39)}"),
        (41, f"{repeated_text} {make_random_text(1, 38)}"),
        (42, make_random_text(1, 10)),
        (43, "x " * 6),
    ]
    rows += [(44, "one\n\none\n \n \none\r\none \none"), (45, "<b>#1</b> & 5% | $*")]
    result_df = apply_quality_rules(documents(spark, rows), [])
    assert sort_null_safe(result_df.select(BASE_COLUMNS).collect()) == sort_null_safe(
        reference_base_counts(*row) for row in rows
    )
    assert sorted(
        row.doc_id
        for row in result_df.filter("kept AND doc_id BETWEEN 40 AND 45").collect()
    ) == [40, 42]
    assert_preserves_extra_columns(result_df.collect())
    assert_no_python_udfs(result_df)


def test_rejected_by_reports_first_matching_rule(spark):
    short_uppercase_rule = (
        Threshold("capital_share", True, 0.5),
        Threshold("n_words", False, 20),
    )
    rules = [short_uppercase_rule, (Threshold("n_words", False, 30),)]
    rows = [
        (1, make_random_text(1, 20).upper()),
        (2, make_random_text(1, 21).upper()),
        (3, make_random_text(1, 31).upper()),
    ]
    result = (
        apply_quality_rules(documents(spark, rows), rules)
        .orderBy("doc_id")
        .select("rejected_by", "kept")
        .collect()
    )
    assert result == [
        ("capital_share > 0.5 AND n_words <= 20", False),
        ("n_words <= 30", False),
        (None, True),
    ]


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(8000) for name in "abcd"}
    true_labels = (features["a"] > 0.9) | (features["b"] > 0.6) & (features["c"] <= 0.3)
    noisy_labels = true_labels ^ (rng.random(8000) < 0.05)
    rules = learn_rules(
        {name: column[:6000] for name, column in features.items()}, noisy_labels[:6000]
    )
    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == true_labels)[6000:].mean() > 0.98 and sum(
        map(len, rules)
    ) <= 10


def test_learned_rules_reject_only_low_quality_held_out_documents(spark):
    # Every fourth document is deliberately corrupted, either by uppercasing or by inserting symbols.
    def make_text(seed):
        clean_text = make_random_text(seed, 30 + seed % 50)
        return {0: clean_text.upper(), 4: clean_text.replace(" ", "### ")}.get(
            seed % 8, clean_text
        )

    docs_df = documents(
        spark, [(seed, make_text(seed)) for seed in range(400)] + make_edge_case_rows()
    )
    labels = [(seed, int(seed % 4 > 0)) for seed in range(200)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (3, 0),
        (5000, 0),
    ]
    rules = train_quality_rules(
        docs_df, table(spark, LABELS_SCHEMA, labels), max_examples=150
    )
    held_out = (
        apply_quality_rules(docs_df, rules)
        .filter("doc_id BETWEEN 200 AND 399")
        .collect()
    )
    assert len(held_out) == 200 and all(
        row.kept == (row.doc_id % 4 > 0) for row in held_out
    )


def test_low_lexical_diversity_rule_keeps_very_long_document(spark):
    rows = [
        (seed, make_random_text(seed, 60, vocabulary=12 if seed % 4 == 0 else 5000))
        for seed in range(80)
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (80, make_random_text(80, 30_000)),
            (81, make_random_text(81, 60, vocabulary=12)),
        ],
    )
    rules = train_quality_rules(
        docs_df,
        table(spark, LABELS_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(80)]),
    )
    assert values(
        apply_quality_rules(docs_df, rules).filter("doc_id >= 80"), "doc_id", "kept"
    ) == [(80, True), (81, False)]


def test_learns_no_rules_from_empty_or_single_class_labels(spark):
    docs_df = documents(
        spark, [(seed, make_random_text(seed, 20 + seed)) for seed in range(9)]
    )
    for labels in (
        [],
        [(seed, 0) for seed in range(9)],
        [(seed, 1) for seed in range(9)],
    ):
        assert train_quality_rules(docs_df, table(spark, LABELS_SCHEMA, labels)) == []
    assert apply_quality_rules(documents(spark, []), []).collect() == []
