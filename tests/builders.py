"""Builders for small test DataFrames. All names, addresses and numbers are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerline import schemas
from tellerline.operators.staging import stage_customers
from tellerline.session import build_session

NOW = datetime(2025, 6, 30, 15)
TODAY = NOW.date()
OPEN_END_DATE = date(2099, 12, 31)


def local_session() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    spark = build_session("tellerline-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(text: str) -> datetime:
    """Parse 'MM-DD HH:MM' as a timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def day(text: str) -> date:
    """Parse 'MM-DD' as a date in 2025."""
    return at(text).date()


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return spark.createDataFrame(arrow_table(schema, records), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted with nulls first, as tuples (or as scalars for a single column)."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_single_row(df: DataFrame) -> dict:
    """Return the only row of `df` as a dict. Fail unless there is exactly one row."""
    (row,) = df.collect()
    return row.asDict()


def make_transaction(
    transaction_id="T1", when=NOW, amount=-10, customer_id="C1", **other
) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "account_id": "A1",
        "transaction_date": when,
        "transaction_type": "Debit",
        "amount": money(amount),
        "merchant_category": "Grocery",
        "description": "Corner Shop",
        "channel": "ATM",
        "loaded_at": NOW,
        "action": "INSERT",
    } | other


def customer(customer_id="C1", **other) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "email": "ada@mail.example",
        "phone": "403-555-0100",
        "date_of_birth": date(1980, 5, 5),
        "address": "1 Main St",
        "city": "Lakeside",
        "province": "ON",
        "postal_code": "A1A 1A1",
        "sin": "000-111-222",
        "customer_since": date(2015, 1, 1),
        "account_status": "Active",
        "loaded_at": at("06-11 02:00"),
        "action": "INSERT",
    } | other


def score(customer_id="C1", credit_score=700, score_date=TODAY, **other) -> dict:
    return {
        "customer_id": customer_id,
        "bureau_name": "Equifax",
        "credit_score": credit_score,
        "score_date": score_date,
        "risk_category": "MEDIUM",
        "score_type": "Current",
    } | other


def version(
    customer_key,
    customer_id="C1",
    effective_date=date(2024, 1, 1),
    expiration_date=OPEN_END_DATE,
    **other,
) -> dict:
    """Build an SCD Type 2 customer record whose defaults match those of `customer` and `score`."""
    return {
        "customer_key": customer_key,
        "customer_id": customer_id,
        "first_name": "ADA",
        "last_name": "QUILL",
        "province": "ON",
        "customer_segment": "Established Banking",
        "account_status": "Active",
        "credit_score": 700,
        "risk_category": "MEDIUM",
        "effective_date": effective_date,
        "expiration_date": expiration_date,
        "is_current": expiration_date == OPEN_END_DATE,
    } | other


def transactions(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return table(spark, schemas.RAW_TRANSACTIONS, rows)


def customers(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return table(spark, schemas.RAW_CUSTOMERS, rows)


def staged(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return stage_customers(customers(spark, rows), NOW)


def scores(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return table(spark, schemas.CREDIT_SCORES, rows)


def make_customer_versions_df(
    spark: SparkSession, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return table(spark, schemas.CUSTOMER_VERSIONS, rows)
