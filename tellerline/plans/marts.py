"""Load the star schema: dimensions, transaction facts, daily summaries and account balances."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, to_date

from tellerline import schemas
from tellerline.functions.clock import (
    DAY,
    WEEK,
    start_of_day,
    in_date_range,
    timestamp_literal,
)
from tellerline.operators import fixed_dimensions
from tellerline.operators.baselines import BASELINE_WINDOW, in_baseline_window
from tellerline.operators.conform import conform_to_schema
from tellerline.operators.customer_dimension import enrich_customers, merge_versions
from tellerline.operators.facts import (
    NULL_REJECT_REASONS,
    Dimensions,
    ScoringInputs,
    raw_row_hash,
    null_reject_reason,
    build_transaction_facts,
    split_accepted_and_rejected,
)
from tellerline.operators.fraud import detect_transaction_anomalies
from tellerline.operators.probing import filter_by_batch_keys
from tellerline.operators.quality import (
    fact_subtotals,
    marts_summary,
    validate_subtotals,
)
from tellerline.operators.reshaping import drop_null_rows, union_by_name
from tellerline.operators.risk import (
    SCORING_FEATURE_COLUMNS,
    behavior_period,
    customer_risk_profile,
    transaction_behavior,
)
from tellerline.operators.skew import with_hash_join_hint, skew_aware_join
from tellerline.operators.staging import stage_customers
from tellerline.operators.summaries import (
    HIGH_RISK_ABOVE,
    account_daily_balances,
    daily_customer_summary,
)
from tellerline.operators.trends import archive_attributes
from tellerline.plans.storage import archive_transactions, prune_month_partitions
from tellerline.sources.scratch import materialize, scratch_scope
from tellerline.sources.warehouse import Warehouse

# Metadata keys for tables derived from the facts: the highest fact key and the month partition versions processed.
COVERED_KEY = "covered_key"
COVERED_MONTHS = "covered_months"


@dataclass(frozen=True)
class MartSources:
    """Source DataFrames for the mart loads."""

    transactions: DataFrame
    staged_customers: DataFrame
    credit_scores: DataFrame
    accounts: DataFrame | None = None

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, as_of: datetime) -> "MartSources":
        """Read the ingested tables. Staged customers take precedence over raw ones, as staging receives CDC updates."""
        from_staging = warehouse.staged_customers.read().drop("merge_action")
        from_raw = stage_customers(warehouse.raw_customers.read(), as_of)
        staged = from_staging.unionByName(
            from_raw.join(from_staging, "customer_id", "left_anti")
        )
        return cls(
            warehouse.raw_transactions.read(),
            staged,
            warehouse.raw_scores.read(),
            warehouse.accounts.read(),
        )

    def risk_profile(
        self, as_of: datetime, behavior: DataFrame | None = None
    ) -> DataFrame:
        """Build the customer risk profiles."""
        transactions = self._behavior_year(as_of)
        return customer_risk_profile(
            self.staged_customers,
            self.credit_scores,
            transactions,
            as_of,
            behavior=behavior,
        )

    def anomalies(self, as_of: datetime, sizes: DataFrame | None = None) -> DataFrame:
        """Detect anomalous transactions in the past week."""
        recent_transactions = prune_month_partitions(
            self.transactions, as_of - BASELINE_WINDOW, as_of.date()
        )
        return detect_transaction_anomalies(recent_transactions, as_of, sizes=sizes)

    def scores(self, as_of: datetime) -> ScoringInputs:
        """Compute risk and fraud scores from the full history, regardless of the days being loaded.

        The fraud baseline lies within the profile's year, so one pass computes both the behavior features and the
        row counts that identify high-volume customers.
        """
        baseline_count = count_if(in_baseline_window(as_of)).alias("count")
        behavior = transaction_behavior(
            self._behavior_year(as_of), as_of, baseline_count
        )
        behavior = materialize(
            behavior.select("customer_id", *SCORING_FEATURE_COLUMNS, "count"),
            "behavior",
        )
        risk_profile = self.risk_profile(as_of, behavior.drop("count"))
        return ScoringInputs(
            risk_profile,
            self.anomalies(as_of, sizes=behavior),
            start_of_day(as_of) - WEEK,
        )

    def _behavior_year(self, as_of: datetime) -> DataFrame:
        return prune_month_partitions(
            self.transactions, behavior_period(as_of)[0], as_of.date()
        )


def populate_dimensions(warehouse: Warehouse, as_of: datetime) -> None:
    """Overwrite the date, time of day, merchant and channel dimensions."""
    spark = warehouse.spark
    audit_columns = {"created_at": timestamp_literal(as_of)}
    warehouse.dates.replace(fixed_dimensions.build_date_dimension(spark))
    warehouse.times_of_day.replace(
        fixed_dimensions.build_time_of_day_dimension(spark).withColumns(audit_columns)
    )
    warehouse.merchants.replace(
        fixed_dimensions.build_merchant_dimension(spark).withColumns(audit_columns)
    )
    warehouse.channels.replace(
        fixed_dimensions.build_channel_dimension(spark).withColumns(audit_columns)
    )


def read_current_dimensions(
    warehouse: Warehouse, accounts: DataFrame | None = None
) -> Dimensions:
    """Return the dimensions, using the currently stored customer versions."""
    return Dimensions.around(warehouse.customer_dimension.read(), accounts)


def import_customer_versions(warehouse: Warehouse, versions: DataFrame) -> int:
    """Initialize the customer dimension from external versions. Missing attributes are set to null."""
    dimension = warehouse.customer_dimension
    required_columns = ("customer_key", "customer_id", "effective_date")
    return dimension.replace(
        conform_to_schema(versions, dimension.schema, required=required_columns)
    )


def merge_customer_dimension(
    warehouse: Warehouse, staged: DataFrame, scores: DataFrame, as_of: datetime
) -> Counter:
    """Merge the staged customers into the stored dimension. Returns the number of versions by `merge_action`."""
    dimension = warehouse.customer_dimension
    customers = enrich_customers(staged, scores, as_of)
    with scratch_scope(warehouse.spark):
        dimension.replace(
            merge_versions(dimension.read(), customers, as_of, dimension.highest_key())
        )
    return Counter(dict(dimension.read().groupBy("merge_action").count().collect()))


def quarantine_transactions(warehouse: Warehouse, rejected: DataFrame) -> int:
    """Append rejected rows to the quarantine table, skipping those already in it. Returns the number of rows added."""
    quarantine = warehouse.rejected_transactions
    rejected = rejected.withColumn("loaded_day", to_date("loaded_at"))
    if not quarantine.is_empty():
        join_keys = schemas.RAW_TRANSACTIONS.names
        min_loaded_day = rejected.agg(F.min("loaded_day").cast("string")).first()[0]
        existing = (
            quarantine.read()
            .filter(col("loaded_day") >= min_loaded_day)
            .select(*join_keys)
            .distinct()
        )
        rejected = skew_aware_join(rejected, existing, join_keys, "left_anti")
    return quarantine.append(rejected)


def load_transaction_facts(
    warehouse: Warehouse,
    raw: DataFrame,
    dimensions: Dimensions,
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
    scores: Callable[[datetime], ScoringInputs] | None = None,
) -> int:
    """Append a fact for each new transaction id dated `start` to `end` (unbounded by default).

    Stored facts are never updated, so rerunning past days adds only late-arriving rows. Invalid and duplicate rows
    are quarantined, and rows without a date are assigned to their `loaded_at` day. `scores`, such as
    `MartSources.scores`, is called only if there are facts to add. Returns the number of facts added.
    """
    facts = warehouse.facts
    if start or end:
        date_range = (start or date.min, end or date.max)
        undated_in_range = isnull("transaction_date") & in_date_range(
            "loaded_at", *date_range
        )
        raw = prune_month_partitions(raw, *date_range).filter(
            in_date_range("transaction_date", *date_range) | undated_in_range
        )
    with scratch_scope(warehouse.spark):
        raw, duplicates = _split_by_stored_ids(raw, warehouse)
        accepted, rejected = split_accepted_and_rejected(raw)
        # Write rejects first: once an id's fact is stored, a rerun no longer evaluates its other rows the same way.
        quarantine_transactions(warehouse, union_by_name(rejected, duplicates))
        added_count = 0
        # Deduplication keeps a row for every id that has a complete one, so any complete row means some were accepted.
        if not drop_null_rows(raw, *NULL_REJECT_REASONS).isEmpty():
            new_facts = build_transaction_facts(
                accepted,
                dimensions,
                as_of,
                scores(as_of) if scores else None,
                facts.laid_out,
            )
            added_count = facts.append(new_facts, arranged=True)
            warehouse.fact_ids.append(
                facts.read_latest(), notes={COVERED_KEY: facts.highest_key()}
            )
    for table in (facts, warehouse.fact_ids, warehouse.rejected_transactions):
        table.compact_recent()
    return added_count


def _split_by_stored_ids(
    raw: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a new id and rejects with an already loaded id, dropping each fact's own source row."""
    if warehouse.facts.is_empty():
        return raw, raw.limit(0)
    joined = skew_aware_join(
        raw,
        with_hash_join_hint(
            filter_by_batch_keys(_read_stored_ids(warehouse), raw, "transaction_id")
        ),
        ["transaction_id"],
    )
    unloaded = materialize(
        joined.filter(~raw_row_hash().eqNullSafe(col("delivery_digest"))),
        "unloaded-rows",
    )
    is_new = isnull("delivery_digest")
    reject_reason = coalesce(null_reject_reason(), lit("ALREADY_LOADED"))
    return unloaded.filter(is_new), unloaded.filter(~is_new).withColumn(
        "reject_reason", reject_reason
    )


def _read_stored_ids(warehouse: Warehouse) -> DataFrame:
    """Read the narrow, sorted fact id index. The facts are scanned only if a load stopped before updating it."""
    facts = warehouse.facts
    id_index = warehouse.fact_ids
    max_indexed_key = id_index.notes().get(COVERED_KEY, 0)
    if max_indexed_key < facts.highest_key():
        id_index.append(
            facts.read().filter(col("transaction_key") > max_indexed_key),
            notes={COVERED_KEY: facts.highest_key()},
        )
    return id_index.read()


def validate_stored_marts(warehouse: Warehouse) -> DataFrame:
    """Run the four quality checks on all stored versions and facts, scanning only months changed since the last run."""
    subtotals = warehouse.fact_subtotals
    current_versions = warehouse.facts.partition_versions()
    processed_versions = subtotals.notes().get(COVERED_MONTHS, {})
    if stale_months := [
        month
        for month in current_versions.keys() | processed_versions.keys()
        if current_versions.get(month) != processed_versions.get(month)
    ]:
        new_subtotals = fact_subtotals(
            warehouse.facts.read(stale_months), "transaction_month"
        )
        subtotals.replace_partitions(
            new_subtotals, stale_months, notes={COVERED_MONTHS: current_versions}
        )
    return validate_subtotals(warehouse.customer_dimension.read(), subtotals.read())


def read_facts_for_day(warehouse: Warehouse, day: date) -> DataFrame:
    """Read one day's facts, scanning only that month's partition."""
    return warehouse.facts.read([day.replace(day=1)]).filter(
        col("transaction_date") == lit(day)
    )


def reprocess_daily_summary(
    warehouse: Warehouse,
    facts: DataFrame,
    day: date,
    as_of: datetime,
    high_risk_above: int = HIGH_RISK_ABOVE,
) -> int:
    """Overwrite one day's summary partition, even if the day has no facts. Returns the number of rows written."""
    summaries = daily_customer_summary(
        facts.filter(col("transaction_date") == lit(day)), as_of, high_risk_above
    )
    return warehouse.daily_summaries.replace_partitions(summaries, [day])


def snapshot_account_balances(
    warehouse: Warehouse, accounts: DataFrame, facts: DataFrame, start: date, end: date
) -> int:
    """Overwrite the daily balance partitions from `start` to `end`. Returns the number of rows written."""
    days = [start + DAY * offset for offset in range((end - start).days + 1)]
    return warehouse.account_balances.replace_partitions(
        account_daily_balances(accounts, facts, start, end), days
    )


def backfill_late_arrivals(
    warehouse: Warehouse,
    sources: MartSources,
    since: datetime,
    as_of: datetime,
    high_risk_above: int = HIGH_RISK_ABOVE,
) -> list[date]:
    """Load past days' transactions ingested at or after `since`, and recompute those days' summaries.

    The nightly load covers only yesterday, so late-arriving transactions would otherwise never reach the marts.
    Returns the affected days.
    """
    is_recent_arrival = col("loaded_at") >= timestamp_literal(since)
    dimensions = read_current_dimensions(warehouse, sources.accounts)
    late_arrivals = sources.transactions.filter(is_recent_arrival)
    yesterday = as_of.date() - DAY
    load_transaction_facts(
        warehouse,
        late_arrivals,
        dimensions,
        as_of,
        end=yesterday,
        scores=sources.scores,
    )

    affected_dates = (
        warehouse.facts.read()
        .filter(is_recent_arrival)
        .select("transaction_date", "date_key")
        .distinct()
        .collect()
    )
    days = sorted(day for day, _ in affected_dates)
    # Filter on date_key because Spark's date literals are unreliable for outlier dates centuries in the past.
    is_affected_day = col("date_key").isin([key for _, key in affected_dates])
    facts = warehouse.facts.read({day.replace(day=1) for day in days}).filter(
        is_affected_day
    )
    warehouse.daily_summaries.replace_partitions(
        daily_customer_summary(facts, as_of, high_risk_above), days
    )
    return days


def bootstrap_marts(
    warehouse: Warehouse,
    sources: MartSources,
    as_of: datetime,
    high_risk_above: int = HIGH_RISK_ABOVE,
) -> DataFrame:
    """Build the star schema from the full history and return a summary of its main tables."""
    populate_dimensions(warehouse, as_of)
    merge_customer_dimension(
        warehouse, sources.staged_customers, sources.credit_scores, as_of
    )
    dimensions = read_current_dimensions(warehouse, sources.accounts)
    load_transaction_facts(
        warehouse, sources.transactions, dimensions, as_of, scores=sources.scores
    )
    facts = warehouse.facts.read()
    warehouse.daily_summaries.replace(
        daily_customer_summary(facts, as_of, high_risk_above)
    )
    return marts_summary(
        dimensions.customers,
        facts,
        warehouse.daily_summaries.read(),
        warehouse.dates.read(),
    )


def archive_days(
    warehouse: Warehouse, sources: MartSources, start: date, end: date, as_of: datetime
) -> int:
    """Archive a date range with each customer's current city and risk score. Returns the number of rows archived."""
    with scratch_scope(warehouse.spark):
        customers = archive_attributes(
            sources.staged_customers, sources.risk_profile(as_of)
        )
        return archive_transactions(
            warehouse, sources.transactions, customers, start, end, as_of
        )
