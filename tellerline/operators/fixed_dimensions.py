"""Static date, time, merchant and channel dimensions. Keys are deterministic, so reloads never orphan existing facts."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayname,
    dayofmonth,
    dayofyear,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    trunc,
    weekofyear,
    when,
    year,
)

from tellerline.functions.clock import date_key, day_of_week, is_weekend
from tellerline.functions.rules import at_least, map_values

FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2029, 12, 31)
# The fiscal year starts in April and is named for the calendar year in which it ends.
FISCAL_YEAR_START_MONTH = 4
# Statutory holidays by month and day.
HOLIDAYS = {
    "01-01": "New Year's Day",
    "07-01": "Canada Day",
    "12-25": "Christmas Day",
    "12-26": "Boxing Day",
}
# Day parts keyed by start hour, and the first and last hour (inclusive) in which branches are open.
DAY_PARTS = {22: "Night", 18: "Evening", 12: "Afternoon", 6: "Morning"}
BUSINESS_HOURS = (9, 17)


class Merchant(NamedTuple):
    merchant_category: str
    category_group: str
    category_type: str
    is_high_risk: bool
    category_description: str
    typical_transaction_range: str


class Channel(NamedTuple):
    channel_name: str
    channel_type: str
    is_self_service: bool
    is_assisted: bool
    availability_hours: str


# The bank's merchant categories and channels. Surrogate keys are 1-based positions, so add new rows at the end.
MERCHANTS = (
    Merchant(
        "Grocery", "Retail", "Essential", False, "Food and grocery stores", "$20-200"
    ),
    Merchant(
        "Gas", "Automotive", "Essential", False, "Gas stations and fuel", "$30-150"
    ),
    Merchant(
        "Restaurant",
        "Food Service",
        "Discretionary",
        False,
        "Restaurants and dining",
        "$15-100",
    ),
    Merchant(
        "Retail",
        "Shopping",
        "Discretionary",
        False,
        "General retail and shopping",
        "$25-500",
    ),
    Merchant(
        "Healthcare",
        "Medical",
        "Essential",
        False,
        "Medical and healthcare services",
        "$50-1000",
    ),
    Merchant(
        "Entertainment",
        "Leisure",
        "Discretionary",
        False,
        "Entertainment and recreation",
        "$20-300",
    ),
    Merchant(
        "ATM", "Banking", "Service", False, "ATM withdrawals and deposits", "$20-500"
    ),
    Merchant("Online", "E-commerce", "Mixed", False, "Online purchases", "$10-1000"),
    Merchant("Transfer", "Banking", "Service", False, "Money transfers", "$50-5000"),
    Merchant(
        "Payment",
        "Financial",
        "Service",
        False,
        "Bill payments and services",
        "$25-2000",
    ),
    Merchant("Cash Advance", "Financial", "Credit", True, "Cash advances", "$100-2000"),
    Merchant(
        "Gaming", "Entertainment", "High Risk", True, "Gaming and gambling", "$25-10000"
    ),
    Merchant(
        "Crypto",
        "Financial",
        "High Risk",
        True,
        "Cryptocurrency transactions",
        "$100-50000",
    ),
)
CHANNELS = (
    Channel("ATM", "Physical", True, False, "24/7"),
    Channel("Online", "Digital", True, False, "24/7"),
    Channel("Mobile", "Digital", True, False, "24/7"),
    Channel("Branch", "Physical", False, True, "Business Hours"),
    Channel("Phone", "Voice", False, True, "Extended Hours"),
    Channel("Call Center", "Voice", False, True, "24/7"),
)

CHANNEL_KEYS = {channel.channel_name: key for key, channel in enumerate(CHANNELS, 1)}
HIGH_RISK_CATEGORIES = tuple(
    merchant.merchant_category for merchant in MERCHANTS if merchant.is_high_risk
)
# Channels that get their own usage counts in summaries and risk features.
MAIN_CHANNELS = ("ATM", "Online", "Mobile", "Branch")


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per day, with its ISO week, month, quarter, year, holiday and fiscal period."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_actual")
    )
    day = col("date_actual")
    week_start = trunc(day, "week")
    quarter_start = trunc(day, "quarter")
    holiday = map_values(
        format_string("%02d-%02d", month(day), dayofmonth(day)), HOLIDAYS
    )
    fiscal_date = add_months(day, 13 - FISCAL_YEAR_START_MONTH)
    attributes = {
        "date_key": date_key(day),
        "date_actual": day,
        "day_of_month": dayofmonth(day),
        "day_of_week": day_of_week(day),
        "day_of_week_name": dayname(day),
        "day_of_year": dayofyear(day),
        "week_of_year": weekofyear(day),
        "week_start_date": week_start,
        "week_end_date": date_add(week_start, 6),
        "month_number": month(day),
        "month_name": monthname(day),
        "month_year": format_string("%d-%02d", year(day), month(day)),
        "first_day_of_month": trunc(day, "month"),
        "last_day_of_month": last_day(day),
        "quarter_number": quarter(day),
        "quarter_name": format_string("Q%d", quarter(day)),
        "quarter_year": format_string("%d-Q%d", year(day), quarter(day)),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": last_day(add_months(quarter_start, 2)),
        "year_number": year(day),
        "first_day_of_year": trunc(day, "year"),
        "last_day_of_year": make_date(year(day), lit(12), lit(31)),
        "is_weekend": is_weekend(day),
        "is_holiday": holiday.isNotNull(),
        "is_business_day": holiday.isNull() & ~is_weekend(day),
        "holiday_name": holiday,
        "fiscal_year": year(fiscal_date),
        "fiscal_quarter": quarter(fiscal_date),
        "fiscal_month": month(fiscal_date),
    }
    return days.withColumns(attributes).select(*attributes)


def build_time_of_day_dimension(spark: SparkSession) -> DataFrame:
    """Build the time-of-day dimension, with one row per 15-minute interval."""
    slot = col("id").cast("int")
    hour = floor(slot / 4).cast("int")
    attributes = {
        "time_key": slot,
        "hour_24": hour,
        "hour_12": (hour + 11) % 12 + 1,
        "minute": slot % 4 * 15,
        "am_pm": when(hour < 12, "AM").otherwise("PM"),
        "time_period": at_least(hour, DAY_PARTS, "Night"),
        "business_hours": when(
            hour.between(*BUSINESS_HOURS), "Business Hours"
        ).otherwise("After Hours"),
    }
    return (
        spark.range(24 * 4, numPartitions=1).withColumns(attributes).select(*attributes)
    )


def build_merchant_dimension(spark: SparkSession) -> DataFrame:
    """Build the merchant dimension, with one row per merchant category."""
    return _build_keyed_dimension(spark, "merchant_key", MERCHANTS)


def build_channel_dimension(spark: SparkSession) -> DataFrame:
    """Build the channel dimension, with one row per channel."""
    return _build_keyed_dimension(spark, "channel_key", CHANNELS)


def _build_keyed_dimension(
    spark: SparkSession, key_column: str, members: Sequence[Merchant | Channel]
) -> DataFrame:
    rows = [
        {key_column: position, **member._asdict()}
        for position, member in enumerate(members, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
