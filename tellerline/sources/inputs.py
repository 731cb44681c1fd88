"""Input tables from the bank's source systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerline import schemas


def _table_property(name: str, schema: StructType) -> property:
    def read(inputs: "BankInputs") -> DataFrame:
        return inputs.spark.read.schema(schema).parquet(
            f"{inputs.folder}/{name}.parquet"
        )

    return property(read, doc=f"The rows of {name}.parquet.")


@dataclass(frozen=True)
class BankInputs:
    """An input directory with one Parquet file or directory per table. Tables are loaded lazily on access."""

    spark: SparkSession
    folder: str

    transactions = _table_property("bank_transactions", schemas.RAW_TRANSACTIONS)
    transaction_changes = _table_property(
        "transaction_changes", schemas.TRANSACTION_CHANGES
    )
    customers = _table_property("customer_profiles", schemas.RAW_CUSTOMERS)
    customer_changes = _table_property("customer_changes", schemas.CUSTOMER_CHANGES)
    customer_versions = _table_property("customer_versions", schemas.CUSTOMER_VERSIONS)
    accounts = _table_property("bank_accounts", schemas.ACCOUNTS)
    credit_scores = _table_property("credit_scores", schemas.CREDIT_SCORES)
    credit_events = _table_property("credit_events", schemas.CREDIT_EVENTS)
    fraud_reviews = _table_property("fraud_reviews", schemas.FRAUD_REVIEWS)
    landed_lines = _table_property("landed_lines", schemas.LANDED_LINES)
    query_history = _table_property("query_history", schemas.QUERY_HISTORY)
    metering = _table_property("warehouse_metering", schemas.WAREHOUSE_METERING)
    entitlements = _table_property("reader_entitlements", schemas.READER_ENTITLEMENTS)
