"""Maintain read-optimized transaction storage: the raw table, clustered analytics table and long-term archive."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_date, to_date, trunc

from tellerline import schemas
from tellerline.functions.clock import add_months, in_date_range, timestamp_literal
from tellerline.operators.conform import conform_to_schema
from tellerline.operators.skew import skew_aware_join
from tellerline.operators.trends import archive_rows
from tellerline.sources.inputs import BankInputs
from tellerline.sources.scratch import materialize, scratch_scope
from tellerline.sources.stored_table import Batch
from tellerline.sources.warehouse import Warehouse


def append_raw_transactions(
    warehouse: Warehouse, raw: DataFrame, batch: Batch | None = None
) -> int:
    """Append transactions to the raw table, partitioned by month and sorted by date."""
    table = warehouse.raw_transactions
    with_month = raw.withColumn("transaction_month", trunc("transaction_date", "month"))
    added_count = table.append(conform_to_schema(with_month, table.schema), batch)
    table.compact_recent()
    return added_count


def import_inputs(warehouse: Warehouse, inputs: BankInputs) -> None:
    """Import the source tables into the raw tables, once only. The account master is overwritten on every call."""
    initial_batch = Batch("initial import", 0)
    warehouse.accounts.replace(inputs.accounts)
    warehouse.raw_customers.append(
        conform_to_schema(inputs.customers, warehouse.raw_customers.schema),
        initial_batch,
    )
    warehouse.raw_scores.append(
        conform_to_schema(inputs.credit_scores, warehouse.raw_scores.schema),
        initial_batch,
    )
    append_raw_transactions(warehouse, inputs.transactions, initial_batch)


def prune_month_partitions(
    transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Prune months outside the date range if the input is partitioned by month. Rows with a null month are kept."""
    if "transaction_month" not in transactions.columns:
        return transactions
    month = col("transaction_month")
    return transactions.filter(
        month.isNull() | month.between(date(start.year, start.month, 1), end)
    )


def to_clustered_schema(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Project raw transactions to the clustered table's schema. `transaction_date` keeps its time of day."""
    day = to_date("transaction_date")
    derived_columns = {
        "transaction_day": day,
        "transaction_month": trunc(day, "month"),
        "created_at": timestamp_literal(as_of),
    }
    return raw.withColumns(derived_columns).select(
        *schemas.CLUSTERED_TRANSACTIONS.names
    )


def cluster_transactions(warehouse: Warehouse, raw: DataFrame, as_of: datetime) -> int:
    """Rebuild the clustered table from all raw rows, partitioned by month and sorted by day and customer."""
    return warehouse.clustered_transactions.replace(to_clustered_schema(raw, as_of))


def recluster_incrementally(
    warehouse: Warehouse, incoming: DataFrame, batch: Batch, as_of: datetime
) -> int:
    """Add a batch of new and late-arriving rows, rewriting only the affected month partitions.

    The write is atomic across partitions and idempotent per batch. Returns the number of rows rewritten.
    """
    table = warehouse.clustered_transactions
    new_rows = to_clustered_schema(incoming, as_of)
    months = table.partitions_of(new_rows)
    return table.replace_partitions(
        table.read(months).unionByName(new_rows), months, batch
    )


def read_clustered_range(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Read the clustered transactions dated `start` to `end` without listing other months' partitions."""
    month_count = (end.year - start.year) * 12 + end.month - start.month + 1
    months = [add_months(start.replace(day=1), offset) for offset in range(month_count)]
    return warehouse.clustered_transactions.read(months).filter(
        col("transaction_day").between(start, end)
    )


def archive_transactions(
    warehouse: Warehouse,
    raw: DataFrame,
    customers: DataFrame,
    start: date,
    end: date,
    as_of: datetime,
) -> int:
    """Archive the raw rows dated `start` to `end` that are not yet archived. Returns the number of rows archived.

    `customers` is the output of `archive_attributes`. Rows are matched on all raw columns, including `loaded_at`, so
    exact duplicates are archived together and a late-arriving row is picked up by the next run that covers its day.
    """
    archive = warehouse.archive
    in_range = in_date_range("transaction_date", start, end)
    partition_filter = make_date("archive_year", "archive_month", lit(1)).between(
        start.replace(day=1), end
    )
    to_archive = prune_month_partitions(raw, start, end).filter(in_range)
    join_keys = schemas.RAW_TRANSACTIONS.names
    with scratch_scope(warehouse.spark):
        if not archive.is_empty():
            archived = (
                archive.read()
                .filter(partition_filter & in_range)
                .select(*join_keys)
                .distinct()
            )
            to_archive = skew_aware_join(
                to_archive,
                materialize(archived, "already-archived"),
                join_keys,
                "left_anti",
            )
        return archive.append(archive_rows(to_archive, customers, as_of))
