import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tellerline.llm import language_model
from tellerline.llm.language_model import ModelSettings, learn_weights, score_documents
from tests.builders import table
from tests.llm.plain import reference_trigram_scores
from tests.llm.texts import documents, make_edge_case_rows, make_random_text

SMALL_TASK_SETTINGS = ModelSettings(block_bytes=2000, tokens_per_tally=5000)


def test_scores_match_reference_on_edge_cases(spark, monkeypatch):
    captured_weights = []

    def spy_learn_weights(*args):
        captured_weights.append(learn_weights(*args))
        return captured_weights[0]

    monkeypatch.setattr(language_model, "learn_weights", spy_learn_weights)
    rows = [
        (seed, make_random_text(seed, seed % 50, 12).title()) for seed in range(150)
    ] + make_edge_case_rows()
    result = score_documents(
        documents(spark, rows), col("doc_id") % 5 != 0, SMALL_TASK_SETTINGS
    ).collect()
    expected = reference_trigram_scores(
        rows,
        [doc_id is not None and doc_id % 5 != 0 for doc_id, _ in rows],
        captured_weights[0],
    )
    assert np.allclose(captured_weights[0].sum(axis=1), 1) and len(result) == len(
        expected
    )
    for actual_row, expected_row in zip(
        *(
            sorted(map(tuple, records), key=lambda row: repr(row[:5]))
            for records in (result, expected)
        )
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:]
        )


def test_fluent_held_out_text_scores_above_baseline_and_shuffled_text(spark):
    rng = random.Random(1)
    phrases = [make_random_text(seed, 6, 40) for seed in range(25)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=8))) for doc_id in range(301)]
    rows.append((301, " ".join(rng.sample(rows[300][1].split(), 48))))
    scores_df = (
        score_documents(documents(spark, rows), col("doc_id") < 300)
        .filter("held_out")
        .orderBy("doc_id")
    )
    fluent, shuffled = scores_df.collect()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > 0.5 * fluent.base_score and shuffled.score < fluent.base_score


def test_expectation_maximisation_recovers_mixture_weights(spark):
    # With two symbols, mixing 0.3 * uniform and 0.7 * (0.9, 0.1) gives (0.78, 0.22).
    rows = [(5, 78_000, 0.5, 0.9), (5, 22_000, 0.5, 0.1)]
    events_df = table(spark, "bucket int, count long, p0 double, p1 double", rows)
    weights = learn_weights(
        events_df, ModelSettings(order=1, max_iterations=25, tolerance=0)
    )
    assert (
        weights[5] == pytest.approx([0.3, 0.7], abs=0.01)
        and (weights[6] == weights[5]).all()
    )


def test_scores_are_zero_without_training_rows(spark):
    result = score_documents(documents(spark, [(1, "a b")]), lit(False)).first()
    assert tuple(result) == (1, True, 3, 0, 0, pytest.approx(0), pytest.approx(0))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(True)).collect() == []
