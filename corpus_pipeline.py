"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact PII, tokenise and pack.

Each stage consumes the output of the previous one. All but the last preserve the input columns and keep `n_chars` in
sync with the text. Null, empty and long texts, unusual ids and extra columns are handled as documented by each stage's
operator; extra columns are never modified, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tellerline.llm.corpus import Corpus, checkpoint_and_cleanup
from tellerline.llm.packing import tokenize_and_chunk, pack_chunks
from tellerline.llm.quality import apply_quality_rules, train_quality_rules
from tellerline.llm.queries import (
    BYTE_TOKENIZER,
    EOS_TOKEN_ID,
    SIMHASH_SETTINGS,
    DEDUP_WINDOW_WORDS,
    SEQUENCE_LENGTH,
    read_table,
)
from tellerline.llm.sanitisation import sanitise
from tellerline.llm.simhash import drop_near_duplicates
from tellerline.llm.substring_dedup import remove_repeated_passages
from tellerline.llm.tokens import get_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules trained on the labels in `sf_dir`."""
    rules = train_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    corpus = Corpus(docs)
    return corpus.result(apply_quality_rules(corpus.rows, rules).filter("kept"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SIMHASH_SETTINGS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed."""
    not_fully_removed = "n_removed = 0 OR n_removed < n_words"
    return _apply_text_transform(
        docs,
        lambda df: remove_repeated_passages(df, DEDUP_WINDOW_WORDS).filter(
            not_fully_removed
        ),
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that could reveal them."""
    return _apply_text_transform(docs, sanitise)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    chunks_df = tokenize_and_chunk(
        docs, get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and deleted once the next one completes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return checkpoint_and_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    corpus = Corpus(docs)
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return corpus.result(transform(corpus.rows), **length_columns)
