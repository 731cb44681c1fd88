"""A small bank dataset of edge cases that still conform to the input schemas.

All values, including the deliberately malformed lines, are synthetic. They are sampled from short lists, so ties,
duplicates and boundary values are common. The data is skewed: one customer accounts for a third of the rows.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tellerline import schemas
from tellerline.functions.clock import HOUR, MICROSECOND
from tests.builders import arrow_table, at

SCHEMAS = {
    "bank_transactions": schemas.RAW_TRANSACTIONS,
    "transaction_changes": schemas.TRANSACTION_CHANGES,
    "customer_profiles": schemas.RAW_CUSTOMERS,
    "customer_changes": schemas.CUSTOMER_CHANGES,
    "customer_versions": schemas.CUSTOMER_VERSIONS,
    "bank_accounts": schemas.ACCOUNTS,
    "credit_scores": schemas.CREDIT_SCORES,
    "credit_events": schemas.CREDIT_EVENTS,
    "fraud_reviews": schemas.FRAUD_REVIEWS,
    "landed_lines": schemas.LANDED_LINES,
    "query_history": schemas.QUERY_HISTORY,
    "warehouse_metering": schemas.WAREHOUSE_METERING,
    "reader_entitlements": schemas.READER_ENTITLEMENTS,
}

CUSTOMERS = [f"CUST_{number:07d}" for number in range(40)] + [
    "",
    "cust_0000001",
    "Ünïcode",
    "😀",
    "Ａ",
]
# Boundaries of the jobs' time windows, plus hours skipped or repeated by daylight saving transitions.
BOUNDARY_TIMESTAMPS = [
    *map(
        at,
        (
            "06-30 15:00",
            "06-30 14:00",
            "06-30",
            "06-29 15:00",
            "06-29",
            "06-24",
            "06-23",
            "06-01",
            "05-31",
        ),
    ),
    *map(at, ("04-01", "05-02", "03-09 02:30", "01-10", "01-21", "01-01")),
    *(
        datetime(*parts)
        for parts in (
            (2024, 11, 3, 1, 30),
            (2024, 7, 1),
            (2024, 6, 30),
            (2020, 1, 1),
            (2019, 1, 1),
        )
    ),
    *(datetime(year, 1, 1) for year in (1969, 2030)),
]
AMOUNTS = [
    0,
    0.01,
    20,
    100,
    200,
    300,
    5000,
    5000.01,
    9000,
    10000,
    10000.01,
    1_000_000,
    1_000_000.01,
]
TEXTS = ["Shop", "", " ", " padded ", "NULL", 'say "hi", twice', "back\\slash\\"]
TEXTS += ["two\nlines", "cr\rlf\r\n", "Café ☕", "#", '"']
CATEGORIES = [
    "Grocery",
    "grocery",
    "Gas ",
    "Gaming",
    "Crypto",
    "Cash Advance",
    "ATM",
    "",
]
BIRTH_DATES = [date(2025 - age, 12, 31) for age in (0, 24, 25, 29, 30, 44, 45, 64, 65)]
NAMES = ["Ada", " ada ", "\tAda", "Åsa ", "", "  ", "ヌヅマ", "Élan"]
EMAILS = [
    "a@x.example",
    " Two@At@Mail.Example ",
    "no.at",
    "dot.before@at",
    "",
    "😀😀😀@x.example",
    "line\n@x.\nexample",
]
CSV_FIELDS_BY_TYPE = {
    "string": ["x", "", '""', " x ", '"a,b"', '"a""b"', "\\", "#", "é", '""""', "a\rb"],
    "date": ["2024-02-29", '"2025-07-01"', "1980-01-01", ""],
    "timestamp_ntz": [
        "2025-03-09 02:30:00",
        "2025-06-30 23:59:59.999999",
        "2025-06-30 01:02:03.4",
        "",
    ],
    "decimal(15,2)": ["0", "-0.5", "0012.34", '"7"', "9999999999999.99", ""],
    "int": ["700", "-1", "007", "2147483647", "-2147483648", ""],
}
MALFORMED_CSV_FIELDS = [
    'a"b',
    '"a"b',
    '"open',
    ' "x"',
    "2025-02-29",
    "2025-6-1",
    "2025-06-30 24:00:00",
    "2025-06-30T01:02:03",
]
MALFORMED_CSV_FIELDS += [
    "2025-06-30 01:02:03.1234567",
    "1e3",
    "+1",
    "1.234",
    "1.",
    ".5",
    " 1",
]
MALFORMED_CSV_FIELDS += ["2147483648", "10000000000000", "٣"]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_bank(output_dir: Path) -> str:
    return write_tables(output_dir, {})
