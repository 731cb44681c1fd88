"""Tests for repairing version histories and the foreign keys that reference them, using hand-computed cases."""

import pytest

from tellerline import schemas
from tellerline.plans import marts, repairs
from tellerline.sources.stored_table import StoredTable
from tests import builders
from tests.builders import (
    at,
    day,
    transactions,
    values,
    version,
    make_customer_versions_df,
)


@pytest.mark.parametrize("counted_before", [False, True])
def test_rekeying_scans_facts_once_then_reads_only_affected_partitions(
    spark, warehouse, monkeypatch, counted_before
):
    january, june = day("01-01"), day("06-01")
    rows = [
        ("late", -1, june),
        ("late", -1, june),
        ("late", 9, june),
        ("late", None, june),
        ("late", -1, None),
    ]
    rows += [
        ("", -1, june),
        (None, -1, june),
        ("never", -1, january),
        ("C1", 1, january),
    ]
    columns = ("customer_id", "customer_key", "transaction_month")
    assert repairs.rekey_late_customers(warehouse) == (0, 0)
    warehouse.facts.append(
        builders.table(
            spark, schemas.TRANSACTION_FACTS, (dict(zip(columns, row)) for row in rows)
        )
    )
    marts.import_customer_versions(
        warehouse, make_customer_versions_df(spark, [version(2), version(3, "late")])
    )
    partitions_read = []
    original_read = StoredTable.read

    def spy_read(self, partitions=None):
        if self is warehouse.facts:
            partitions_read.append("all" if partitions is None else set(partitions))
        return original_read(self, partitions)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    precomputed_counts = (
        [repairs.count_fact_keys(warehouse.facts.read())] if counted_before else []
    )
    assert repairs.rekey_late_customers(warehouse, *precomputed_counts) == (3, 3)
    assert partitions_read == ["all", {str(june), None}]
    assert values(
        warehouse.facts.read().filter("customer_id = 'late'"), "customer_key"
    ) == [None, 3, 3, 3, 9]
    assert values(
        warehouse.facts.read().filter("customer_key = -1"), "customer_id"
    ) == [None, "", "never"]
