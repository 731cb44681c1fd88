"""Pre-load validation of landed CSV files, using a table of their numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tellerline.operators.reshaping import (
    drop_null_rows,
    union_by_name,
    with_columns_once,
)
from tellerline.sources.csv_files import FEEDS, parse_records


def count_records_by_file(landed_lines: DataFrame) -> DataFrame:
    """Count the read, accepted and rejected records per file, including files without records."""
    read_count = count_if("is_record")
    rejected_count = count("reject_reason")
    lines_by_file = _validate_lines(landed_lines).groupBy("file_name", "feed")
    return lines_by_file.agg(
        read_count.alias("records_read"),
        (read_count - rejected_count).alias("records_accepted"),
        rejected_count.alias("records_rejected"),
    )


def get_rejected_lines(landed_lines: DataFrame) -> DataFrame:
    """Return the file, line number and reason for each record a load would reject, so the sender can correct it."""
    rejected = drop_null_rows(_validate_lines(landed_lines), "reject_reason")
    return rejected.select(
        "file_name", "line_number", "feed", "reject_reason", "line_text"
    )


def _validate_lines(landed_lines: DataFrame) -> DataFrame:
    """Validate the lines of known feeds. Headers and empty lines are not records and get no `reject_reason`."""
    parsed_feeds = (
        parse_records(landed_lines.filter(col("feed") == feed), schema)
        for feed, schema in FEEDS.items()
    )
    parsed = union_by_name(
        *(
            lines.select(*landed_lines.columns, col("reject_reason").alias("flaw"))
            for lines in parsed_feeds
        )
    )
    is_record = (col("line_number") > 1) & (col("line_text") != "")
    return with_columns_once(
        parsed, {"is_record": is_record, "reject_reason": when(is_record, col("flaw"))}
    )
