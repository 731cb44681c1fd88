"""Tests for PII redaction. All addresses and numbers in the test data are fictitious."""

import random
from collections import defaultdict
from math import log

import pytest

from tellerline.llm.sanitisation import DisclosureRules, sanitise
from tests.llm.plain import IDENTIFIER_RULES, find_identifier_spans
from tests.llm.texts import (
    assert_preserves_extra_columns,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)

IDENTIFIER_ONLY_RULES = DisclosureRules(threshold=2)


def sanitise_texts(spark, texts, rules=DisclosureRules()):
    return [
        row.text
        for row in sanitise(documents(spark, list(enumerate(texts))), rules)
        .orderBy("doc_id")
        .collect()
    ]


def test_identifier_spans_match_reference_patterns(spark):
    fragments = [*"ab_@@..-+ (09😀é\n", "a@b.c", "255", "256", "0007", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999"]
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=14))) for doc_id in range(600)
    ] + make_edge_case_rows()
    result_df = sanitise(documents(spark, rows), IDENTIFIER_ONLY_RULES)
    result = result_df.collect()
    expected = [(doc_id, find_identifier_spans(text)) for doc_id, text in rows]
    assert sort_null_safe(
        (row.doc_id, list(map(tuple, row.spans))) for row in result
    ) == sort_null_safe(expected)
    assert {
        span.kind for row in result for span in row.spans
    } == IDENTIFIER_RULES.keys()
    assert all((row.doc_id, row.text) in rows for row in result if not row.spans)
    assert_preserves_extra_columns(result)
    assert_no_python_udfs(result_df)


def test_redaction_handles_overlapping_spans_and_very_long_inputs(spark):
    expected_by_input = {
        "😀 jo@example.com, 10.0.0.1 é": "😀 [EMAIL], [IP] é",
        "x10.0.0.1@example.com!": "[EMAIL]!",
        "+1 234 10.0.0.1@example.com!": "[PHONE][EMAIL]!",
        "4111-1111-1111-1111 or 4111-1111-1111-1112": "[CARD] or 4111-1111-1111-1112",
        "é 1.1.1.1 " * 20_000: "é [IP] " * 20_000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "7" * 300_000 + ".1 @ +": "7" * 300_000 + ".1 @ +",
    }
    result = (
        sanitise(
            documents(spark, list(enumerate(expected_by_input))), IDENTIFIER_ONLY_RULES
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == list(expected_by_input.values())


def test_generalises_or_removes_terms_that_disclose_an_entity(spark):
    rows = [
        (doc_id, f"write to the market {make_random_text(doc_id, 10)}")
        for doc_id in range(10, 60)
    ]
    rows += [
        (1, "write to Marlowe of Zyzzex: jo@example.com once"),
        (
            2,
            f"JO@example.com is the Zyzzex Marlowe qq {make_random_text(2, 30)} Marlowe",
        ),
        # Duplicates count as a single text, so these rows do not reach min_texts=2.
        *((doc_id, "Quibble has 10.0.0.1") for doc_id in (3, 4, 4, None)),
    ]
    result = {
        row.doc_id: row
        for row in sanitise(
            documents(spark, rows), DisclosureRules(min_texts=2)
        ).collect()
    }
    assert result[1].text == "write to mar* of [REMOVED]: [EMAIL] once"
    assert result[1].spans == [
        ("email", 28, 42),
        ("generalised", 9, 16),
        ("removed", 20, 26),
    ]
    assert (
        result[2].text
        == f"[EMAIL] is the [REMOVED] mar* qq {make_random_text(2, 30)} mar*"
    )
    assert {result[doc_id].text for doc_id in (3, 4, None)} == {"Quibble has [IP]"}
    assert all(result[doc_id].text == text for doc_id, text in rows[:50])


def test_redacts_name_unique_to_one_document_regardless_of_distance_from_entity(spark):
    body = "write to the market " * 30
    texts = [f"Solitary {body}Marlowe jo@example.com", "write to the market", "Hermit"]
    assert sanitise_texts(spark, texts) == [f"[REMOVED] {body}mar* [EMAIL]", *texts[1:]]


def test_distant_mentions_count_as_cooccurrences_and_are_redacted(spark):
    gaps = ["and " * length for length in (1, 2, 3, *range(50, 57))]
    non_pii_texts = [f"and {number}" for number in range(90)]
    texts = [f"Zyzzex {gap}jo@example.com" for gap in gaps]
    assert (
        sanitise_texts(spark, texts + non_pii_texts)
        == [f"[REMOVED] {gap}[EMAIL]" for gap in gaps] + non_pii_texts
    )


def test_entity_present_in_all_documents_does_not_trigger_term_redaction(spark):
    texts = ["Zyzzex jo@example.com", "Quibble jo@example.com 10.0.0.1"]
    assert sanitise_texts(spark, texts) == ["Zyzzex [EMAIL]", "[REMOVED] [EMAIL] [IP]"]


def test_redacts_all_names_in_near_duplicate_long_address_lists(spark):
    address_list = "".join(f"name{n} " for n in range(5000)) + "".join(
        f"u{n}@example.com " for n in range(5000)
    )
    redacted = "[REMOVED] " * 5000 + "[EMAIL] " * 5000
    assert sanitise_texts(
        spark, [address_list + suffix for suffix in ".!?"] + ["other"]
    ) == [redacted + suffix for suffix in ".!?"] + ["other"]


@pytest.mark.parametrize(
    "rules",
    [DisclosureRules(), DisclosureRules(0.6), DisclosureRules(0.5, min_texts=2)],
)
def test_redacted_terms_match_brute_force_cooccurrence_counts(spark, rules):
    rng, texts = random.Random(2), []
    for _ in range(300):
        person_ids = [int(rng.paretovariate(0.6)) for _ in range(rng.randrange(4))]
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(60)]
        words += [f"{person_id}name" for person_id in person_ids if rng.random() < 0.8]
        words += [
            f"u{person_id}@example.com"
            for person_id in person_ids
            if rng.random() < 0.9
        ]
        texts.append(rng.sample(words, len(words)))

    def stem(word):
        return word[:3] + "*" if len(word) > 3 and "@" not in word else word

    inverted_index = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for term in (*words, *map(stem, words)):
            inverted_index[term].add(doc_id)

    def discloses(term, entity):
        cooccurrences = len(inverted_index[term] & inverted_index[entity])
        inverse_doc_freq = len(texts) / len(inverted_index[entity])
        return (
            cooccurrences >= rules.min_texts
            and log(cooccurrences / len(inverted_index[term]) * inverse_doc_freq)
            / log(inverse_doc_freq)
            >= rules.threshold
        )

    def redact_word(word, words):
        entities = [token for token in words if "@" in token]
        safe_terms = (
            term
            for term in (word, stem(word))
            if not any(discloses(term, entity) for entity in entities)
        )
        return "[EMAIL]" if word in entities else next(safe_terms, "[REMOVED]")

    expected = [" ".join(redact_word(word, words) for word in words) for words in texts]
    assert sanitise_texts(spark, list(map(" ".join, texts)), rules) == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
