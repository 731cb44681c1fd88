"""Document quality filtering with two fixed rules and a learned decision list, applied as native Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tellerline.llm.corpus import Corpus, select_id_and_text, write_checkpoint
from tellerline.llm.decision_list import Rule, first_matching_rule, learn_rules
from tellerline.llm.expressions import bind_once, with_column_once
from tellerline.llm.words import WORD_PATTERN
from tellerline.sources.scratch import scratch_scope

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Character classes to count, keyed by output field name.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_punctuation": r"[\p{P}\p{S}]",
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the counts used for quality filtering. Null text is treated as empty.

    `word_chars` counts code points within words, `n_lines` counts lines containing a word, and `n_dup_lines` counts how
    many of those duplicate an earlier line. `n_repeat_words` counts words covered by a 5-gram that occurs more than
    once in the text.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in CHARACTER_CLASSES.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts(words, lines)
        ),
    )


def quality_statistics(counts: Column) -> dict[str, Column]:
    """Derive the features for learned rules from `compute_text_counts`. Zero denominators are replaced with 1."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        # Use a ratio of logarithms (Herdan's C) because the plain type-token ratio decreases with text length.
        "word_variety": log1p(counts["n_distinct_words"])
        / log1p(greatest(counts["n_words"], lit(1))),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that identify documents whose `quality` in `labels` is 0.

    Trains on at most `max_examples` labelled documents, sampled by id hash. Labels with a null id or quality are
    ignored, as are documents with conflicting labels. Duplicate rows count once. Returns no rules unless both good and
    bad examples are present.
    """
    id_hash = xxhash64("doc_id")
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_and(col("quality") == 0).alias("bad"),
        bool_or(col("quality") == 0).alias("ever_bad"),
    )
    valid_labels = doc_labels.filter(
        isnotnull("doc_id") & (col("bad") == col("ever_bad"))
    ).select("doc_id", "bad")
    features = quality_statistics(col("counts"))
    with scratch_scope(docs.sparkSession):
        sampled_labels = write_checkpoint(
            valid_labels.orderBy(id_hash).limit(max_examples), "chosen-labels"
        )
        labelled_df = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
        counts_df = with_column_once(
            labelled_df, "counts", compute_text_counts(col("text"))
        )
        examples = counts_df.select(
            "doc_id", "bad", array(*features.values()).alias("statistics")
        ).distinct()
        rows = examples.orderBy(id_hash, "statistics").limit(max_examples).collect()
    feature_matrix = np.array([row.statistics for row in rows]).reshape(
        len(rows), len(features)
    )
    return learn_rules(
        dict(zip(features, feature_matrix.T)), np.array([row.bad for row in rows], bool)
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `compute_text_counts` fields, `base_failed`, `rejected_by` (first matching rule, if any) and `kept`.

    A text fails the base rules if it has fewer than 10 words (including null or empty text) or if more than 20% of its
    words are in repeated 5-grams; exactly 20% passes. Long texts are not truncated. Rows are evaluated independently,
    so ids may be null or duplicated. Other columns pass through unless an output column has the same name. Empty input
    produces empty output.
    """
    corpus, counts = Corpus(docs), col("counts")
    counts_df = with_column_once(
        corpus.rows, "counts", compute_text_counts(col("text"))
    )
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    rejected_by = first_matching_rule(rules, quality_statistics(counts))
    return corpus.result(
        counts_df,
        **{name: counts[name] for name in counts_df.schema["counts"].dataType.names},
        base_failed=base_failed,
        rejected_by=rejected_by,
        kept=~base_failed & rejected_by.isNull(),
    )


def _count_repeated_words(words: Column) -> Column:
    num_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), num_ngrams - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    # Fast path: hashing cheaply shows that most texts have no duplicate n-grams. The rest are compared word for word.
    all_unique = (
        size(
            array_distinct(transform(starts, lambda start: xxhash64(*ngram_at(start))))
        )
        == num_ngrams
    )
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *ngram_at(i)).alias("words"), i.alias("start")),
    )
    num_repeated = bind_once(
        bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(num_ngrams < 2, 0).when(all_unique, 0).otherwise(num_repeated)
