import pytest

from tellerline import schemas
from tellerline.cli import main
from tellerline.queries.catalog import QUERIES
from tests.awkward_bank import write_tables
from tests.builders import NOW, at, customer, table, make_transaction, values

AS_OF_ARGS = ["--as-of", NOW.isoformat()]


@pytest.fixture
def inputs(tmp_path_factory):
    rows = [
        make_transaction("T1", at("06-28")),
        make_transaction("T2", at("06-29 16:00")),
    ]
    tables = {"bank_transactions": rows, "customer_profiles": [customer()]}
    return ["--data", write_tables(tmp_path_factory.mktemp("bank"), tables)]


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_uses_as_of_timestamp(spark, inputs, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "recent_activity",
            *inputs,
            "--as-of",
            "2025-06-28T12:00",
            "--output",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "last_transaction_date") == [
        at("06-28")
    ]


def test_sql_exposes_queries_as_views(spark, inputs, tmp_path):
    output_path = str(tmp_path / "result")
    statement = (
        "SELECT * FROM CUSTOMER_INSIGHTS JOIN recent_activity USING (customer_id)"
    )
    main(["sql", statement, *inputs, *AS_OF_ARGS, "--output", output_path])
    assert values(
        spark.read.parquet(output_path), "customer_name", "transaction_count_24h"
    ) == [("ADA QUILL", 1)]


def test_jobs_update_specified_warehouse(warehouse, inputs, capsys):
    for command in (
        ["nightly"],
        ["nightly"],
        ["catch-up", "2025-06-30"],
        ["archive", "2025-06-01", "2025-06-28"],
    ):
        main([*command, *inputs, *AS_OF_ARGS, "--warehouse", warehouse.root])
    expected_lines = [
        "Tasks run: dimension, facts, summaries",
        "Tasks run: none",
        "Days redone: 2",
        "Rows migrated: 1",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    assert values(warehouse.facts.read(), "transaction_id") == ["T1", "T2"]


@pytest.mark.parametrize(
    "name, target", [("facts", "facts"), ("live-risk", "live_risk")]
)
def test_stream_processes_all_available_files(
    spark, warehouse, inputs, tmp_path, name, target
):
    feed_path = str(tmp_path / "feed")
    table(spark, schemas.TRANSACTION_CHANGES, [make_transaction()]).write.parquet(
        feed_path
    )
    main(
        [
            "stream",
            name,
            feed_path,
            *inputs,
            *AS_OF_ARGS,
            "--warehouse",
            warehouse.root,
            "--trigger",
            "until drained",
        ]
    )
    assert values(getattr(warehouse, target).read(), "customer_id") == ["C1"]


def test_landing_files_are_loaded_into_marts(warehouse, tmp_path_factory):
    # These records are synthetic test data.
    records = {
        "customers": "C1,Ada,Quill,ada@mail.example,,1980-05-05,,Lakeside,ON,,,2015-01-01,Active",
        "scores": "C1,Equifax,810,2025-06-01,VERY_LOW,Current,,,",
        "transactions": "T1,C1,A1,2025-06-29 10:00:00,Debit,-12.50,Gas,Pump,ATM",
    }
    for feed, record in records.items():
        landing_dir = tmp_path_factory.mktemp(feed)
        (landing_dir / "first.csv").write_text(f"header\n{record}\n")
        main(
            [
                "load-files",
                feed,
                str(landing_dir),
                *AS_OF_ARGS,
                "--warehouse",
                warehouse.root,
            ]
        )
    for command in (["bootstrap"], ["daily", "2025-06-29"]):
        main([*command, *AS_OF_ARGS, "--warehouse", warehouse.root])
    assert values(
        warehouse.facts.read(), "customer_key", "merchant_key", "risk_score"
    ) == [(1, 2, 14)]
    assert values(warehouse.check_results.read(), "check_result") == ["PASS"] * 4
