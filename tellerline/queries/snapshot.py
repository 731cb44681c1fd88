"""Shared context for the built-in queries: a directory of input tables and its snapshot timestamp."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from tellerline.functions.clock import DAY
from tellerline.operators.facts import (
    Dimensions,
    get_accepted_transactions,
    derive_transaction_measures,
    with_customer_key,
)
from tellerline.operators.fraud import detect_transaction_anomalies
from tellerline.operators.risk import customer_risk_profile
from tellerline.operators.staging import stage_customers
from tellerline.plans.marts import MartSources
from tellerline.sources.inputs import BankInputs
from tellerline.sources.scratch import scratch_path
from tellerline.sources.warehouse import Warehouse

# Default `as_of` timestamp for the queries.
SNAPSHOT_TIME = datetime(2025, 6, 30, 15)


@dataclass(frozen=True)
class Snapshot(BankInputs):
    """Input tables and the derived tables shared across queries, all as lazily evaluated DataFrames."""

    as_of: datetime = SNAPSHOT_TIME

    @property
    def yesterday(self) -> date:
        """The last complete day before `as_of`."""
        return self.as_of.date() - DAY

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty warehouse in the shared scratch directory."""
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"))

    @cached_property
    def staged(self) -> DataFrame:
        """Cleaned, deduplicated customers with data quality flags."""
        return stage_customers(self.customers, self.as_of)

    @cached_property
    def risk_profile(self) -> DataFrame:
        """Risk profiles for valid, active customers."""
        return customer_risk_profile(
            self.staged, self.credit_scores, self.transactions, self.as_of
        )

    @cached_property
    def anomalies(self) -> DataFrame:
        """Anomalous transactions from the past week."""
        return detect_transaction_anomalies(self.transactions, self.as_of)

    @cached_property
    def dimensions(self) -> Dimensions:
        """The input customer and account dimensions, plus the static dimensions."""
        return Dimensions.around(self.customer_versions, self.accounts)

    @cached_property
    def mart_sources(self) -> MartSources:
        """Source tables for the data mart loads."""
        return MartSources(
            self.transactions, self.staged, self.credit_scores, self.accounts
        )

    def facts(self, *raw_columns: str) -> DataFrame:
        """Return transaction facts with transaction ID, customer ID, dates, measures and any requested raw columns."""
        columns = ["customer_id", "transaction_date", "amount", *raw_columns]
        return derive_transaction_measures(
            get_accepted_transactions(self.transactions, columns)
        )

    def facts_by_customer_key(self) -> DataFrame:
        """Return `facts` with the surrogate key of each customer's current version."""
        return with_customer_key(self.facts(), self.customer_versions)
