from datetime import date, datetime
from decimal import Decimal
from statistics import stdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tellerline.functions import clock, customers, rules
from tellerline.functions.statistics import Moments, percentage
from tests.builders import money, get_single_row, table


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to the input values and collects the results."""

    def apply(column_fn, data_type, inputs):
        df = table(spark, f"value {data_type}", [(value,) for value in inputs])
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return apply


@pytest.mark.parametrize(
    "function, expected",
    [
        (customers.age_group, {24: "18-24", 25: "25-34", 44: "35-44", 45: "45-54"}),
        (customers.age_group, {64: "55-64", 65: "65+", None: "65+"}),
        (
            customers.segment,
            {29: "Young Professional", 30: "Prime Banking", 45: "Established Banking"},
        ),
        (
            customers.segment,
            {
                64: "Established Banking",
                65: "Senior Banking",
                None: "Young Professional",
            },
        ),
        (
            customers.tenure_category,
            {
                1: "New (0-1 years)",
                2: "Developing (2-4 years)",
                None: "New (0-1 years)",
            },
        ),
        (
            customers.tenure_category,
            {5: "Established (5-9 years)", 10: "Long-term (10+ years)"},
        ),
        (
            customers.credit_tier,
            {549: 4, 550: 3, 649: 3, 650: 2, 749: 2, 750: 1, None: 4},
        ),
        (
            customers.score_band,
            {
                299: "UNKNOWN",
                300: "VERY_HIGH",
                549: "VERY_HIGH",
                550: "HIGH",
                600: "MEDIUM_HIGH",
            },
        ),
        (
            customers.score_band,
            {
                650: "MEDIUM",
                750: "LOW",
                800: "VERY_LOW",
                901: "UNKNOWN",
                None: "UNKNOWN",
            },
        ),
    ],
)
def test_classification_boundary_values(evaluate, function, expected):
    assert evaluate(function, "int", expected) == list(expected.values())


def test_region_requires_exact_province_code(evaluate):
    expected = {"QC": "Central", "MB": "Western", "PE": "Atlantic"} | dict.fromkeys(
        ["YT", "qc", None], "Northern"
    )
    assert evaluate(customers.region, "string", expected) == list(expected.values())


def test_matching_labels_preserve_order_and_skip_null_conditions(evaluate):
    def get_labels(col):
        return rules.all_matching_labels({"POSITIVE": col > 0, "EVEN": col % 2 == 0})

    assert evaluate(get_labels, "int", [2, -2, -1, None]) == [
        ["POSITIVE", "EVEN"],
        ["EVEN"],
        [],
        [],
    ]


def test_timestamp_functions_ignore_daylight_saving(evaluate):
    hours = [
        datetime(2025, 3, 9, 2),
        datetime(2024, 11, 3, 1),
        datetime(1969, 12, 31, 23),
    ]
    timestamps = [hour + clock.HOUR - clock.MICROSECOND for hour in hours]
    micros = [
        (timestamp - clock.EPOCH) // clock.MICROSECOND for timestamp in timestamps
    ]
    assert evaluate(clock.hour_start, "timestamp_ntz", timestamps) == hours
    assert evaluate(clock.epoch_micros, "timestamp_ntz", timestamps) == micros


def test_calendar_years_since_counts_year_boundaries(evaluate):
    def compute_tenure(col):
        return clock.calendar_years_since(col, date(2025, 1, 1))

    assert evaluate(
        compute_tenure, "date", [date(2024, 12, 31), date(2025, 1, 1), None]
    ) == [1, 0, None]


def test_add_months_clamps_to_month_end():
    assert clock.add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert clock.add_months(date(2024, 12, 31), 2) == date(2025, 2, 28)


@pytest.mark.parametrize(
    "amounts, mean, deviation",
    [
        ([0.1] * 7, 0.1, 0.0),
        ([100.1, 200.1, 300.1, None], 200.1, 100.0),
        ([5, None], 5.0, None),
        ([None], None, None),
    ],
)
def test_moments_are_exact_across_partitions(spark, amounts, mean, deviation):
    df = table(
        spark, "amount decimal(15,2)", [(money(amount),) for amount in amounts]
    ).repartition(3)
    moments = Moments.of(F.col("amount"))
    assert tuple(df.agg(moments.mean, moments.stddev).first()) == (mean, deviation)


def test_stddev_does_not_overflow_when_sums_exceed_38_digits(spark):
    amounts = [Decimal("9999999999999.99"), Decimal("-1.00")] * 20_000
    df = table(spark, "amount decimal(15,2)", [(amount,) for amount in amounts])
    assert df.agg(Moments.of(F.col("amount")).stddev).first()[0] == pytest.approx(
        float(stdev(amounts))
    )


def test_percentages_round_half_up(spark):
    percentages_df = spark.range(1).select(
        percentage(lit(201), lit(20_000)).alias("tie"),
        percentage(lit(0), lit(0)).alias("of_nothing"),
    )
    assert get_single_row(percentages_df) == {
        "tie": Decimal("1.01"),
        "of_nothing": None,
    }
