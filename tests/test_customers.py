"""Test customer staging, the SCD Type 2 dimension and credit bureau scores against hand-computed results."""

from datetime import date

from pyspark.sql.functions import lit

from tellerline import schemas
from tellerline.operators.credit import compute_credit_event_impact, get_current_scores
from tellerline.operators.customer_dimension import (
    enrich_customers,
    rebuild_history,
    join_point_in_time_version,
)
from tellerline.operators.networks import linked_customer_groups
from tellerline.operators.staging import merge_customer_changes
from tellerline.plans.marts import import_customer_versions, merge_customer_dimension
from tests.builders import (
    NOW,
    OPEN_END_DATE,
    TODAY,
    at,
    customer,
    customers,
    day,
    get_single_row,
    score,
    scores,
    staged,
    table,
    values,
    version,
    make_customer_versions_df,
)
from tests.comparison import assert_same_rows

TOMORROW = day("07-01")


def make_customer_changes_df(spark, rows):
    return table(spark, schemas.CUSTOMER_CHANGES, rows)


def test_data_quality_flag_reports_first_failed_rule(spark):
    rows = [
        customer("1", email="dot.before@at", date_of_birth=TOMORROW),
        customer("2", date_of_birth=TOMORROW, customer_since=TOMORROW),
        customer("3", customer_since=TOMORROW),
        customer("4", date_of_birth=TODAY, customer_since=TODAY),
        customer("5", email=None, date_of_birth=None, customer_since=None),
    ]
    flags = [
        flag
        for _, flag in values(staged(spark, rows), "customer_id", "data_quality_flag")
    ]
    assert flags == [
        "INVALID_EMAIL",
        "INVALID_DOB",
        "INVALID_START_DATE",
        "VALID",
        "VALID",
    ]


def test_staging_keeps_latest_record_and_breaks_ties_on_raw_values(spark):
    rows = [
        customer(first_name="zz", loaded_at=at("06-10")),
        customer(first_name=" zed"),
        customer(first_name="amy\t ", email=" Amy@Mail.Example "),
        customer(None),
    ]
    assert values(staged(spark, rows), "first_name", "email") == [
        ("AMY\t", "amy@mail.example")
    ]


def test_sequential_merge_inserts_first_change(spark):
    changes_df = make_customer_changes_df(
        spark,
        [
            customer(first_name="a", city="First"),
            customer(first_name="b", loaded_at=NOW),
        ],
    )
    for one_by_one, expected_city in ((False, "Lakeside"), (True, "First")):
        merged_df = merge_customer_changes(
            staged(spark), changes_df, NOW, one_by_one=one_by_one
        )
        assert values(merged_df, "first_name", "city") == [("B", expected_city)]


def test_current_score_prefers_latest_date_then_lowest_score_with_nulls_last(spark):
    rows = [
        score("1", 500, day("05-01")),
        score("1", 710),
        score("1", 705, risk_category=None),
        score("1", 705, risk_category="Z"),
        score("1", None),
        score("1", 300, None),
        score("2", None),
        score("3", bureau_name="EQUIFAX"),
        score("3", score_type="Historical"),
    ]
    current_scores = values(
        get_current_scores(scores(spark, rows)),
        "customer_id",
        "credit_score",
        "risk_category",
    )
    assert current_scores == [("1", 705, "Z"), ("2", None, "MEDIUM")]


def test_enrichment_masks_contact_details_and_preserves_existing_segment(spark):
    staged_df = staged(spark, [customer(last_name=None), customer("invalid", email="")])
    enriched = get_single_row(
        enrich_customers(
            staged_df.withColumn("customer_segment", lit("Private")), scores(spark), NOW
        )
    )
    expected = {
        "full_name": None,
        "email_masked": "ad****@mail.example",
        "phone_masked": "XXX-XXX-XXXX",
    }
    assert enriched == enriched | expected | {
        "customer_age": 45,
        "customer_segment": "Private",
        "risk_tier": 4,
    }


def test_dimension_merge_applies_scd2_changes_and_is_idempotent(spark, warehouse):
    initial_date = date(2024, 1, 1)
    existing_versions = [
        version(1, "moved"),
        version(2, "renamed", expiration_date=day("01-01")),
        version(3, "renamed", day("01-01")),
        version(4, "twice today", initial_date),
        version(5, "twice today", TODAY),
        version(6, "blank", first_name=None, credit_score=0, risk_category=""),
        version(70, "gone"),
    ]
    staged_df = staged(
        spark,
        [
            customer("moved", province="BC"),
            customer("renamed", last_name="Reed"),
            customer("twice today", last_name="Reed"),
            customer("blank", first_name=" "),
            customer("new"),
        ],
    )
    scores_df = scores(
        spark,
        [score(customer_id) for customer_id in ("moved", "renamed", "twice today")],
    )
    import_customer_versions(
        warehouse, make_customer_versions_df(spark, existing_versions)
    )

    action_counts = merge_customer_dimension(warehouse, staged_df, scores_df, NOW)
    assert action_counts == {
        "UNTOUCHED": 4,
        "EXPIRED": 2,
        "OVERWRITTEN": 1,
        "INSERTED": 2,
    }
    merged_df = warehouse.customer_dimension.read()
    scd_columns = ("effective_date", "expiration_date", "is_current", "updated_at")
    assert values(
        merged_df, "customer_key", "customer_id", "last_name", *scd_columns
    ) == [
        (1, "moved", "QUILL", initial_date, OPEN_END_DATE, True, None),
        (2, "renamed", "QUILL", initial_date, day("01-01"), False, None),
        (3, "renamed", "QUILL", day("01-01"), TODAY, False, NOW),
        (4, "twice today", "QUILL", initial_date, TODAY, False, NOW),
        (5, "twice today", "REED", TODAY, OPEN_END_DATE, True, NOW),
        (6, "blank", "QUILL", initial_date, OPEN_END_DATE, True, None),
        (70, "gone", "QUILL", initial_date, OPEN_END_DATE, True, None),
        (71, "new", "QUILL", TODAY, OPEN_END_DATE, True, NOW),
        (72, "renamed", "REED", TODAY, OPEN_END_DATE, True, NOW),
    ]
    assert merge_customer_dimension(warehouse, staged_df, scores_df, NOW) == {
        "UNTOUCHED": 9
    }
    assert_same_rows(
        warehouse.customer_dimension.read().drop("merge_action"),
        merged_df.drop("merge_action"),
    )


def test_rebuild_history_creates_version_only_when_tracked_attributes_change(spark):
    change_rows = [
        customer(city="Elsewhere", loaded_at=at("06-20")),
        customer(last_name="Brief", loaded_at=at("06-22 08:00")),
        customer(last_name="Reed", loaded_at=at("06-22 09:00")),
    ]
    score_rows = [
        score("C1", 700, day("01-01")),
        score("C1", 700, day("02-01")),
        score("C1", 650, day("06-25")),
    ]
    history_df = rebuild_history(
        customers(spark, [customer()]),
        make_customer_changes_df(spark, change_rows),
        scores(spark, [*score_rows, score("unknown")]),
    )
    assert values(
        history_df,
        "effective_date",
        "expiration_date",
        "is_current",
        "last_name",
        "credit_score",
    ) == [
        (day("01-01"), day("06-22"), False, "QUILL", 700),
        (day("06-22"), day("06-25"), False, "REED", 700),
        (day("06-25"), OPEN_END_DATE, True, "REED", 650),
    ]


def test_point_in_time_join_falls_back_to_older_version_after_overlap_ends(spark):
    versions = [
        version(1, "C1", day("02-01"), None),
        *(version(key, "C1", day("03-01"), day("04-01")) for key in (2, 3)),
    ]
    versions.append(version(4, "C1", day("02-01"), day("02-02")))
    fact_rows = [
        ("C1", day(date_str), 1)
        for date_str in ("01-31", "02-01", "02-02", "03-31", "04-01")
    ]
    facts_df = table(
        spark, "customer_id string, transaction_date date, customer_key long", fact_rows
    )
    joined_df = join_point_in_time_version(
        facts_df, make_customer_versions_df(spark, versions), ["credit_score"]
    )
    assert [
        row[1:]
        for row in values(
            joined_df, "transaction_date", "customer_key", "differs_from_current"
        )
    ] == [
        (-1, True),
        (4, True),
        (1, False),
        (3, True),
        (1, False),
    ]


def test_score_on_event_date_counts_as_post_event(spark):
    events = [
        ("C1", "MISSED_PAYMENT", day("03-01"), impact) for impact in (-10, -30, None)
    ]
    score_rows = [
        score("C1", 700, day("01-01")),
        score("C1", 999, day("02-01")),
        score("C1", 660, day("03-01")),
    ]
    impact = get_single_row(
        compute_credit_event_impact(
            table(spark, schemas.CREDIT_EVENTS, events), scores(spark, score_rows)
        )
    )
    assert list(impact.values())[3:] == [-30, day("01-01"), 700, day("03-01"), 660, -40]


def test_customer_linking_is_transitive_and_ignores_placeholder_values(spark):
    # The social insurance numbers, phone numbers and email addresses are synthetic test data.
    identifiers = {
        "1": ("12-3", "000", "broken"),
        "2": ("123", "(5) 5", None),
        "3": (None, "55", "same@mail.example"),
        "4": ("000", None, "SAME@mail.example"),
        "5": ("55", "000", "broken"),
    }
    rows = [
        customer(customer_id, sin=sin, phone=phone, email=email)
        for customer_id, (sin, phone, email) in identifiers.items()
    ]
    groups = values(
        linked_customer_groups(staged(spark, rows)),
        "customer_id",
        "group_id",
        "group_size",
    )
    assert groups == [*((customer_id, "1", 4) for customer_id in "1234"), ("5", "5", 1)]
