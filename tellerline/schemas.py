"""Explicit schemas for the bank's tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)


def columns(*base_fields: StructField, **field_types: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in field_types.items()),
        ]
    )


CUSTOMER_RECORD = columns(
    customer_id=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    date_of_birth=DATE,
    address=STRING,
    city=STRING,
    province=STRING,
    postal_code=STRING,
    sin=STRING,
    customer_since=DATE,
    account_status=STRING,
)
RAW_CUSTOMERS = columns(*CUSTOMER_RECORD, loaded_at=TIMESTAMP)
CUSTOMER_CHANGES = columns(*RAW_CUSTOMERS, action=STRING)
STAGED_CUSTOMERS = columns(
    *CUSTOMER_RECORD, processed_at=TIMESTAMP, data_quality_flag=STRING
)

TRANSACTION_RECORD = columns(
    transaction_id=STRING,
    customer_id=STRING,
    account_id=STRING,
    transaction_date=TIMESTAMP,
    transaction_type=STRING,
    amount=MONEY,
    merchant_category=STRING,
    description=STRING,
    channel=STRING,
)
RAW_TRANSACTIONS = columns(*TRANSACTION_RECORD, loaded_at=TIMESTAMP)
TRANSACTION_CHANGES = columns(*RAW_TRANSACTIONS, action=STRING)
REJECTED_TRANSACTIONS = columns(
    *RAW_TRANSACTIONS, reject_reason=STRING, loaded_day=DATE
)
CLUSTERED_TRANSACTIONS = columns(
    *TRANSACTION_RECORD,
    transaction_day=DATE,
    transaction_month=DATE,
    created_at=TIMESTAMP
)

CREDIT_SCORES = columns(
    customer_id=STRING,
    bureau_name=STRING,
    credit_score=INT,
    score_date=DATE,
    risk_category=STRING,
    score_type=STRING,
    loaded_at=TIMESTAMP,
    data_source=STRING,
    score_model=STRING,
)
CREDIT_EVENTS = columns(
    customer_id=STRING,
    event_type=STRING,
    event_date=DATE,
    impact_score=INT,
    description=STRING,
)
FRAUD_REVIEWS = columns(transaction_id=STRING, is_fraud=BOOLEAN, reviewed_at=TIMESTAMP)

LANDED_LINES = columns(
    file_name=STRING,
    line_number=LONG,
    feed=STRING,
    line_text=STRING,
    landed_at=TIMESTAMP,
)
UNREADABLE_RECORDS = columns(
    file_name=STRING, line_text=STRING, reject_reason=STRING, rejected_at=TIMESTAMP
)

QUERY_HISTORY = columns(
    query_id=STRING,
    query_text=STRING,
    user_name=STRING,
    warehouse_name=STRING,
    execution_time=LONG,
    bytes_scanned=LONG,
    rows_produced=LONG,
    start_time=TIMESTAMP,
)
WAREHOUSE_METERING = columns(
    warehouse_name=STRING, credits_used=DecimalType(18, 6), start_time=TIMESTAMP
)
READER_ENTITLEMENTS = columns(
    entitlement_id=LONG,
    reader_name=STRING,
    role_name=STRING,
    regions=ArrayType(STRING),
    valid_from=TIMESTAMP,
)

ACCOUNTS = columns(
    account_id=STRING,
    account_key=LONG,
    customer_id=STRING,
    account_type=STRING,
    account_status=STRING,
    account_opened_date=DATE,
    account_closed_date=DATE,
    product_category=STRING,
    product_subcategory=STRING,
    is_primary_account=BOOLEAN,
    credit_limit=MONEY,
    interest_rate=DecimalType(5, 4),
)

CUSTOMER_VERSIONS = columns(
    customer_key=LONG,
    customer_id=STRING,
    first_name=STRING,
    last_name=STRING,
    province=STRING,
    customer_segment=STRING,
    account_status=STRING,
    credit_score=INT,
    risk_category=STRING,
    effective_date=DATE,
    expiration_date=DATE,
    is_current=BOOLEAN,
    updated_at=TIMESTAMP,
)

CUSTOMER_DIMENSION = columns(
    customer_key=LONG,
    customer_id=STRING,
    first_name=STRING,
    last_name=STRING,
    full_name=STRING,
    email_masked=STRING,
    phone_masked=STRING,
    date_of_birth=DATE,
    age_group=STRING,
    customer_age=INT,
    address=STRING,
    city=STRING,
    province=STRING,
    postal_code=STRING,
    region=STRING,
    customer_since=DATE,
    customer_tenure_years=INT,
    tenure_category=STRING,
    customer_segment=STRING,
    account_status=STRING,
    credit_score=INT,
    risk_category=STRING,
    risk_tier=INT,
    effective_date=DATE,
    expiration_date=DATE,
    is_current=BOOLEAN,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

TRANSACTION_FACTS = columns(
    transaction_id=STRING,
    transaction_key=LONG,
    customer_key=LONG,
    account_key=LONG,
    date_key=INT,
    time_key=INT,
    merchant_key=LONG,
    channel_key=LONG,
    customer_id=STRING,
    account_id=STRING,
    transaction_date=DATE,
    transaction_timestamp=TIMESTAMP,
    transaction_type=STRING,
    transaction_amount=MONEY,
    abs_transaction_amount=MONEY,
    credit_amount=MONEY,
    debit_amount=MONEY,
    is_credit=BOOLEAN,
    is_debit=BOOLEAN,
    is_large_transaction=BOOLEAN,
    description=STRING,
    risk_score=INT,
    fraud_score=DecimalType(5, 2),
    is_flagged_transaction=BOOLEAN,
    merchant_name=STRING,
    transaction_fee=DecimalType(10, 2),
    transaction_count=INT,
    is_international=BOOLEAN,
    location_city=STRING,
    location_country=STRING,
    loaded_at=TIMESTAMP,
    delivery_digest=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    transaction_month=DATE,
)

DAILY_SUMMARIES = columns(
    customer_id=STRING,
    summary_date=DATE,
    customer_key=LONG,
    date_key=INT,
    transaction_count=LONG,
    total_credit_amount=MONEY_TOTAL,
    total_debit_amount=MONEY_TOTAL,
    net_transaction_amount=MONEY_TOTAL,
    atm_transactions=LONG,
    online_transactions=LONG,
    mobile_transactions=LONG,
    branch_transactions=LONG,
    high_risk_transactions=LONG,
    flagged_transactions=LONG,
    max_transaction_amount=MONEY,
    channels_used=LONG,
    merchant_categories_used=LONG,
    created_at=TIMESTAMP,
)

ARCHIVED_TRANSACTIONS = columns(
    transaction_id=STRING,
    customer_id=STRING,
    account_id=STRING,
    transaction_date=TIMESTAMP,
    amount=MONEY,
    transaction_type=STRING,
    merchant_category=STRING,
    channel=STRING,
    description=STRING,
    location_country=STRING,
    location_city=STRING,
    risk_score=INT,
    processed_date=DATE,
    loaded_at=TIMESTAMP,
    archive_year=INT,
    archive_month=INT,
)

LIVE_DAILY_TOTALS = columns(
    customer_id=STRING,
    summary_date=DATE,
    transaction_count=LONG,
    total_credit_amount=MONEY_TOTAL,
    total_debit_amount=MONEY_TOTAL,
    net_transaction_amount=MONEY_TOTAL,
    max_transaction_amount=MONEY,
    week=DATE,
)

VELOCITY_ALERTS = columns(
    customer_id=STRING,
    window_start=TIMESTAMP,
    transaction_count=LONG,
    velocity_score=INT,
    first_transaction=TIMESTAMP,
    last_transaction=TIMESTAMP,
    day=DATE,
)

HOURLY_QUALITY = columns(
    hour_start=TIMESTAMP,
    record_count=LONG,
    valid_count=LONG,
    invalid_email_count=LONG,
    invalid_dob_count=LONG,
    invalid_start_date_count=LONG,
    quality_status=STRING,
    month=DATE,
)

HOURLY_QUERY_HEALTH = columns(
    warehouse_name=STRING,
    hour_start=TIMESTAMP,
    query_count=LONG,
    avg_query_seconds=DoubleType(),
    max_query_seconds=DoubleType(),
    performance_status=STRING,
    month=DATE,
)
