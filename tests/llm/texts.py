"""Small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"
# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "doc_key",
        "text_key",
        "_carried_2",
        "runs",
        "cut",
        "counts",
        "entities",
        "content",
        "terms",
        "hidden",
    ),
    *(
        "copy",
        "leader",
        "role",
        "block",
        "origin",
        "start",
        "length",
        "count",
        "rank",
        "a.b",
        "a`b",
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words, sampled uniformly from a vocabulary of the given size."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    numeric_text = " ".join(str(word_id * 7919 % 100_003) for word_id in word_ids)
    return numeric_text.translate(str.maketrans("0123456789", "aeéourstln"))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank, Unicode and very long texts, duplicate rows and duplicate ids."""
    shared_text = make_random_text(900, 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "no\u00a0break\u2003em \x00nul\x1c 😀 İ ΟΔΟΣ e\u0301 漢字\n\n"),
        (904, f"{make_random_text(901, 30_000)}\n{shared_text} "),
        (905, "x" * 20_000),
        (906, make_random_text(902, 50)),
        (906, make_random_text(902, 50)),
        (907, f"{make_random_text(903, 20)} {shared_text}"),
        (907, f"{make_random_text(904, 20)} {make_random_text(903, 20)}"),
        (-908, f"  {make_random_text(904, 20)}\t"),
        (None, shared_text),
        (None, make_random_text(905, 40)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = True
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    If `clashing` is true, add the `CONFLICTING_COLUMN_NAMES` columns, each with its own name as its value.
    """
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    return (
        docs_df.select(
            "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else docs_df
    )


def sort_null_safe(rows) -> list[tuple]:
    """Convert rows to tuples and sort them by `repr`, so that nulls do not break comparisons."""
    return sorted(map(tuple, rows), key=repr)


def assert_preserves_extra_columns(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
