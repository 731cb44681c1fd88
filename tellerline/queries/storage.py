"""Storage queries: landed CSV validation, exports, clustering and archiving."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline import schemas
from tellerline.operators.file_checks import count_records_by_file, get_rejected_lines
from tellerline.operators.trends import archive_attributes
from tellerline.plans.storage import archive_transactions, cluster_transactions
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tellerline.sources.csv_files import export_csv, read_export
from tellerline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Inclusive (start, end) date range of each migration run. Ranges may overlap.
ARCHIVE_RUNS = (
    (date(2019, 1, 1), date(2025, 1, 20)),
    (date(2025, 1, 10), date(2025, 6, 29)),
)


def landed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed CSV file against its feed's schema and count accepted and rejected records."""
    return count_records_by_file(Snapshot(spark, data_dir).landed_lines)


def unreadable_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed landed record with its file name, line number and first validation error."""
    return get_rejected_lines(Snapshot(spark, data_dir).landed_lines)


def transaction_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transactions to CSV and read them back as a downstream consumer would."""
    snapshot = Snapshot(spark, data_dir)
    export_dir = snapshot.warehouse.path("exports/transactions")
    export_csv(
        snapshot.transactions.select(*schemas.TRANSACTION_RECORD.names), export_dir
    )
    return read_export(spark, export_dir, schemas.TRANSACTION_RECORD)


def transaction_clustering(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write raw transactions clustered by month, day and customer so date range queries scan less data."""
    snapshot = Snapshot(spark, data_dir, as_of)
    cluster_transactions(snapshot.warehouse, snapshot.transactions, as_of)
    return snapshot.warehouse.clustered_transactions.read()


def transaction_archive(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    runs: Sequence[tuple[date, date]] = ARCHIVE_RUNS,
) -> DataFrame:
    """Archive each date range into year and month partitions, enriched with the customer's city and risk score."""
    snapshot = Snapshot(spark, data_dir, as_of)
    customers_df = materialize(
        archive_attributes(snapshot.staged, snapshot.risk_profile), "archive-attributes"
    )
    for start, end in runs:
        archived_count = archive_transactions(
            snapshot.warehouse, snapshot.transactions, customers_df, start, end, as_of
        )
        log.info("Archived %d rows dated %s to %s", archived_count, start, end)
    return snapshot.warehouse.archive.read().drop("loaded_at")
