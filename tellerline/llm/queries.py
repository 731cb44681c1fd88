"""Predefined queries that each run one operator on a full table in a folder and summarise its output with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tellerline.llm.bpe import encode_and_decode
from tellerline.llm.identifiers import PII_TYPES
from tellerline.llm.language_model import score_documents
from tellerline.llm.packing import tokenize_and_chunk, pack_chunks
from tellerline.llm.permutation_index import build_index
from tellerline.llm.quality import apply_quality_rules, train_quality_rules
from tellerline.llm.sanitisation import sanitise
from tellerline.llm.simhash import SimHashSettings, cluster_near_duplicates
from tellerline.llm.substring_dedup import remove_repeated_passages
from tellerline.llm.suffix_dedup import remove_repeated_bytes
from tellerline.llm.token_files import read_token_files, write_token_files
from tellerline.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tellerline.llm.words import WHITESPACE_PATTERN
from tellerline.sources.files import HadoopFolder
from tellerline.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
DEDUP_WINDOW_WORDS = 13
SIMHASH_SETTINGS = SimHashSettings(shingle_words=3, max_distance=2)

_BYTES_PER_SMALL_TASK = 2 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet file or directory.

    Spark reads a small file in a single task, but text processing is CPU-heavy, so small inputs are repartitioned to
    use more cores.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")
    num_files = len(df.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    if num_files >= num_cores:
        return df
    num_partitions = (
        HadoopFolder(spark, folder).size(f"{table_name}.parquet")
        // _BYTES_PER_SMALL_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_files < num_partitions <= 4 * num_cores
        else df
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), neighbours=20
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document and summarise the remaining text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), DEDUP_WINDOW_WORDS
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1024-token training sequences and return each chunk's position."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the base and learned rules, and which learned rule rejects it, if any."""
    docs = read_table(spark, folder, "documents")
    evaluated_df = apply_quality_rules(
        docs, train_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the corpus."""
    is_training = crc32(col("doc_id").cast("string")) % 10 != 0
    return score_documents(read_table(spark, folder, "documents"), is_training)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus and summarise the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, folder, "documents"), window=200
    )
    summary_cols = [
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write range-coded token files, read them back and return each document's offset and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"),
        path,
        get_tokenizer_path(BYTE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans and the spans of terms that could disclose that PII."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pii_kinds = [pii_type.kind for pii_type in PII_TYPES]
    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    clusters = cluster_near_duplicates(
        read_table(spark, folder, "documents"), SIMHASH_SETTINGS
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    decoded_df = encode_and_decode(
        read_table(spark, folder, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return decoded_df.select(
        "doc_id",
        (length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
