"""Paths, schemas and physical layouts of the warehouse tables."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tellerline import schemas
from tellerline.schemas import DATE, LONG, STRING, columns
from tellerline.sources.stored_table import StoredTable


class Warehouse:
    """A catalog of the tables under one root directory. Constructing it performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        table = self.table

        self.raw_customers = table(
            "raw/customers", columns(*schemas.RAW_CUSTOMERS, file_name=STRING)
        )
        self.raw_transactions = table(
            "raw/transactions",
            columns(
                *schemas.RAW_TRANSACTIONS, file_name=STRING, transaction_month=DATE
            ),
            partition_by=["transaction_month"],
            sort_by=["transaction_date"],
        )
        self.accounts = table("raw/accounts", schemas.ACCOUNTS)
        self.raw_scores = table(
            "raw/credit_scores", columns(*schemas.CREDIT_SCORES, file_name=STRING)
        )
        self.transaction_replica = table(
            "raw/transaction_replica",
            columns(*schemas.TRANSACTION_CHANGES, loaded_day=DATE),
            partition_by=["loaded_day"],
            sort_by=["transaction_id"],
        )

        self.staged_records = table(
            "staging/customer_records", schemas.STAGED_CUSTOMERS
        )
        self.staged_customers = table(
            "staging/customers", columns(*schemas.STAGED_CUSTOMERS, merge_action=STRING)
        )
        self.banded_scores = table("staging/banded_scores")

        self.dates = table("marts/dates")
        self.times_of_day = table("marts/times_of_day")
        self.merchants = table("marts/merchants")
        self.channels = table("marts/channels")
        self.customer_dimension = table(
            "marts/customers",
            columns(*schemas.CUSTOMER_DIMENSION, merge_action=STRING),
            sort_by=["customer_id", "effective_date"],
            key="customer_key",
        )
        self.replaced_versions = table(
            "quarantine/customer_versions",
            columns(*schemas.CUSTOMER_DIMENSION, replaced_by=LONG),
        )
        self.customer_history = table("marts/customer_history")
        self.facts = table(
            "marts/transaction_facts",
            schemas.TRANSACTION_FACTS,
            partition_by=["transaction_month"],
            sort_by=["transaction_date", "customer_id"],
            key="transaction_key",
        )
        self.fact_ids = table(
            "marts/transaction_ids",
            columns(transaction_id=STRING, delivery_digest=LONG),
            sort_by=["transaction_id"],
        )
        self.rejected_transactions = table(
            "quarantine/transaction_facts", schemas.REJECTED_TRANSACTIONS
        )
        self.daily_summaries = table(
            "marts/daily_summaries",
            schemas.DAILY_SUMMARIES,
            partition_by=["summary_date"],
            sort_by=["customer_id"],
        )
        self.account_balances = table(
            "marts/account_balances", partition_by=["balance_date"]
        )

        self.clustered_transactions = table(
            "analytics/transactions",
            schemas.CLUSTERED_TRANSACTIONS,
            partition_by=["transaction_month"],
            sort_by=["transaction_day", "customer_id"],
        )
        self.live_risk = table("analytics/live_risk")
        self.baseline_subtotals = table(
            "analytics/baseline_subtotals", sort_by=["customer_id"]
        )
        self.fraud_alerts = table("analytics/fraud_alerts")
        self.velocity_alerts = table(
            "analytics/velocity_alerts", schemas.VELOCITY_ALERTS, partition_by=["day"]
        )
        self.live_daily_totals = table(
            "analytics/live_daily_totals",
            schemas.LIVE_DAILY_TOTALS,
            partition_by=["week"],
            sort_by=["summary_date"],
        )
        self.anomaly_history = table(
            "analytics/anomaly_history", partition_by=["score_month"]
        )
        self.activity_sketches = table("analytics/activity_sketches")
        self.segment_centres = table("analytics/segment_centres")

        self.archive = table(
            "archive/transactions",
            schemas.ARCHIVED_TRANSACTIONS,
            partition_by=["archive_year", "archive_month"],
            sort_by=["transaction_date"],
        )

        self.fact_subtotals = table(
            "monitoring/fact_subtotals",
            columns(
                customer_key=LONG,
                facts=LONG,
                doubtful_amounts=LONG,
                transaction_month=DATE,
            ),
            partition_by=["transaction_month"],
        )
        self.check_results = table("monitoring/check_results")
        self.reconciliations = table(
            "monitoring/reconciliations", partition_by=["check_date"]
        )
        self.step_reports = table("monitoring/step_reports")
        self.hourly_quality = table(
            "monitoring/customer_quality",
            schemas.HOURLY_QUALITY,
            partition_by=["month"],
        )
        self.hourly_query_health = table(
            "monitoring/query_health",
            schemas.HOURLY_QUERY_HEALTH,
            partition_by=["month"],
        )

    def table(
        self, name: str, schema: StructType | None = None, **layout
    ) -> StoredTable:
        """Return the table at a path relative to the warehouse root."""
        return StoredTable(self.spark, self.path(name), schema, **layout)

    def written_tables(self) -> dict[str, StoredTable]:
        """Return the predefined tables that have at least one commit, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, StoredTable) and table.version()
        }

    def unreadable_records(self, feed: str) -> StoredTable:
        """Return the quarantine table for a CSV feed's malformed records."""
        return self.table(f"quarantine/{feed}_files", schemas.UNREADABLE_RECORDS)

    def model(self, name: str) -> StoredTable:
        """Return the table of a trained model's weights."""
        return self.table(f"models/{name}/weights")

    def model_quality(self, name: str) -> StoredTable:
        """Return the table of a model's evaluation metrics on holdout data."""
        return self.table(f"models/{name}/quality")

    def published(self, audience: str, name: str) -> StoredTable:
        """Return a table published for one role or reader, in a separate directory for storage-level access control."""
        return self.table(f"published/{audience.lower()}/{name}")

    def path(self, name: str) -> str:
        """Resolve a relative path against the warehouse root."""
        return f"{self.root}/{name}"
