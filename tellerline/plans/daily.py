"""Daily mart load, run either with a per-step status report or as a resumable nightly task chain."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tellerline.functions.clock import DAY, timestamp_literal
from tellerline.operators.quality import FAIL, reconcile_transactions
from tellerline.operators.summaries import HIGH_RISK_ABOVE
from tellerline.plans import marts
from tellerline.sources.files import HadoopFolder
from tellerline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"
STEP_REPORT_SCHEMA = pa.schema(
    {
        "step_name": pa.string(),
        "status": pa.string(),
        "duration_seconds": pa.int32(),
        "records_processed": pa.int64(),
        "error_message": pa.string(),
    }
)


class StepResult(NamedTuple):
    """Record count and optional error message returned by a load step."""

    records_processed: int = 0
    error_message: str | None = None


@dataclass(frozen=True)
class DailyLoad:
    """Idempotent steps that load `day`. Each step reads the tables written by the earlier ones."""

    warehouse: Warehouse
    sources: marts.MartSources
    day: date
    as_of: datetime
    high_risk_above: int = HIGH_RISK_ABOVE

    def populate_dimensions(self) -> StepResult:
        """Overwrite the four static dimensions."""
        marts.populate_dimensions(self.warehouse, self.as_of)
        return StepResult()

    def merge_customers(self) -> StepResult:
        """Merge the staged customers into the customer dimension."""
        staged_customers = self.sources.staged_customers
        credit_scores = self.sources.credit_scores
        action_counts = marts.merge_customer_dimension(
            self.warehouse, staged_customers, credit_scores, self.as_of
        )
        log.info("Customer versions by action: %s", dict(action_counts))
        return StepResult()

    def load_facts(self) -> StepResult:
        """Append the day's scored facts and report the day's total fact count."""
        warehouse = self.warehouse
        sources = self.sources
        day = self.day
        dimensions = marts.read_current_dimensions(warehouse, sources.accounts)
        marts.load_transaction_facts(
            warehouse,
            sources.transactions,
            dimensions,
            self.as_of,
            day,
            day,
            sources.scores,
        )
        return StepResult(self._facts().count())

    def summarize(self) -> StepResult:
        """Overwrite the day's summaries."""
        return StepResult(
            marts.reprocess_daily_summary(
                self.warehouse,
                self._facts(),
                self.day,
                self.as_of,
                self.high_risk_above,
            )
        )

    def validate(self) -> StepResult:
        """Write the mart quality check results and the day's reconciliation, and report any failed checks."""
        warehouse = self.warehouse
        warehouse.check_results.replace(marts.validate_stored_marts(warehouse))
        reconciliation = reconcile_transactions(
            self.sources.transactions, self._facts(), self.day
        )
        warehouse.reconciliations.replace_partitions(reconciliation, [self.day])
        failed = sorted(
            row.check_type
            for row in warehouse.check_results.read().collect()
            if row.check_result == FAIL
        )
        return StepResult(
            error_message=f"Failed checks: {', '.join(failed)}" if failed else None
        )

    def _facts(self) -> DataFrame:
        return marts.read_facts_for_day(self.warehouse, self.day)


def run_daily_etl(
    warehouse: Warehouse,
    sources: marts.MartSources,
    day: date,
    as_of: datetime,
    high_risk_above: int = HIGH_RISK_ABOVE,
) -> DataFrame:
    """Load and validate `day`, returning one row per step. A failed step is recorded and later steps still run."""
    load = DailyLoad(warehouse, sources, day, as_of, high_risk_above)
    steps = {
        "Populate Dimensions": load.populate_dimensions,
        "Customer Dimension": load.merge_customers,
        "Transaction Facts": load.load_facts,
        "Daily Summaries": load.summarize,
        "Data Quality Validation": load.validate,
    }
    rows = [_run_step(name, step) for name, step in steps.items()]
    report = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(rows, STEP_REPORT_SCHEMA)
    )
    warehouse.step_reports.append(
        report.coalesce(1).withColumns(
            {"day": lit(day), "run_at": timestamp_literal(as_of)}
        )
    )
    return report


def _run_step(name: str, step: Callable[[], StepResult]) -> dict:
    start_time = time.monotonic()
    try:
        status, result = SUCCESS, step()
    except Exception as error:
        log.exception("Step '%s' failed", name)
        status, result = FAILED, StepResult(
            error_message=f"{type(error).__name__}: {error}"
        )
    duration_seconds = round(time.monotonic() - start_time)
    return {
        "step_name": name,
        "status": status,
        "duration_seconds": duration_seconds,
        **result._asdict(),
    }


def run_nightly_chain(
    warehouse: Warehouse,
    sources: marts.MartSources,
    as_of: datetime,
    high_risk_above: int = HIGH_RISK_ABOVE,
    on_written: Callable[[str], None] | None = None,
) -> list[str]:
    """Load yesterday's dimension, facts and summaries in order, stopping at the first error. Returns the tasks run.

    A task is checkpointed after its tables are written and `on_written` has been called with its name. Restarting
    the chain on the same day skips the completed tasks and retries the interrupted one.
    """
    yesterday = as_of.date() - DAY
    load = DailyLoad(warehouse, sources, yesterday, as_of, high_risk_above)
    tasks = {
        "dimension": load.merge_customers,
        "facts": load.load_facts,
        "summaries": load.summarize,
    }
    checkpoint_dir = HadoopFolder(
        warehouse.spark, warehouse.path(f"progress/nightly/{yesterday}")
    )
    pending_tasks = [name for name in tasks if not checkpoint_dir.contains(name)]
    for name in pending_tasks:
        tasks[name]()
        if on_written:
            on_written(name)
        checkpoint_dir.publish_text(name, as_of.isoformat())
    return pending_tasks
