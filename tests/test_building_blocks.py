"""Test the general-purpose operators against brute-force Python implementations."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tellerline import schemas
from tellerline.functions.clock import DAY, HOUR
from tellerline.operators.conform import conform_to_schema
from tellerline.operators.graph import connected_components, find_nearest_sources
from tellerline.operators.numbering import add_row_numbers
from tellerline.operators.percentiles import exact_percentile, percentile_of_sorted
from tellerline.operators.skew import (
    apply_with_skew_split,
    max_row_per_key,
    min_row_per_key,
    skew_aware_join,
    salted_join,
)
from tellerline.operators.trailing import TrailingMeasure, with_trailing_measures
from tellerline.session import temporary_settings
from tests.builders import money, table, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_min_and_max_row_per_key_order_nulls_first_and_text_by_code_point(spark):
    df = table(
        spark,
        "key int, text string, rest int",
        [(1, "😀", 1), (1, "Ａ", 2), (1, None, 9), (1, None, 3)],
    )
    assert values(min_row_per_key(df, ["key"], ["text", "rest"]), "text", "rest") == [
        (None, 3)
    ]
    assert values(max_row_per_key(df, ["key"], ["text", "rest"]), "text", "rest") == [
        ("😀", 1)
    ]


def test_skew_aware_join_is_null_safe(spark):
    df = table(spark, "key string", [("",), (None,), ("x",)])
    lookup_df = table(spark, "key string, name string", [(None, "null"), ("", "empty")])
    assert values(skew_aware_join(df, lookup_df, ["key"]), "key", "name") == [
        (None, "null"),
        ("", "empty"),
        ("x", None),
    ]


def test_salted_join_spreads_identical_rows_across_partitions_and_matches_each_once(
    spark,
):
    df = spark.range(900, numPartitions=9).select(
        when(col("id") % 3 == 0, col("id")).alias("key")
    )
    with temporary_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = salted_join(
            df, df.groupBy("key").count(), ["key"], "count", busy_above=50
        )
        assert values(joined_df, "count") == [1] * 300 + [600] * 600
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 300
        )


def test_skew_split_separates_hot_keys_by_row_count(spark):
    df = table(spark, "key string", [("a",)] * 3 + [("b",)] * 2 + [(None,)] * 4)
    flagged_df = apply_with_skew_split(
        df,
        "key",
        lambda subset_df, busy: subset_df.withColumn("busy", lit(busy)),
        busy_above=2,
    )
    assert (
        values(flagged_df, "key", "busy")
        == [(None, True)] * 4 + [("a", True)] * 3 + [("b", False)] * 2
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    rows = [(random.Random(n).choice([None, 0, 0, 0, n]), n) for n in range(500)]
    df = table(spark, "size int, id int", rows).repartition(partitions)
    with temporary_settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(
            df, "number", [desc_nulls_last("size"), "id"], after=1000
        )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert values(numbered_df, "number", "size", "id") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1001)
    ]


@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_percentiles_are_exact(spark, percent):
    rng = random.Random(percent)
    amounts_by_key = {
        "wide": [
            rng.choice([-1, 1]) * round(rng.lognormvariate(3, 4), 2) for _ in range(400)
        ],
        "dense": [1000 + rng.randrange(50) / 100 for _ in range(300)],
        "far apart": [-9_999_999_999_999.99, 9_999_999_999_999.99],
        "equal": [0] * 5,
        None: [7.77],
    }
    rows = [
        (key, money(amount))
        for key, amounts in amounts_by_key.items()
        for amount in [*amounts, None]
    ]
    df = table(spark, "key string, amount decimal(15,2)", [*rows, ("only null", None)])
    expected = {
        key: pytest.approx(np.percentile(amounts, percent), rel=1e-12)
        for key, amounts in amounts_by_key.items()
    }
    assert (
        dict(exact_percentile(df, ["key"], "amount", percent, "value").collect())
        == expected
    )
    aggregated_df = df.groupBy("key").agg(
        percentile_of_sorted(sort_array(collect_list("amount")), percent)
    )
    assert dict(aggregated_df.collect()) == {**expected, "only null": None}


@pytest.mark.parametrize("busy", [False, True])
@pytest.mark.parametrize("start", [datetime(2025, 3, 8), datetime(1969, 12, 30)])
def test_trailing_measures_match_brute_force(spark, busy, start):
    rng = random.Random(start.year)
    events = [
        (
            event_id,
            rng.choice("aab"),
            start
            + timedelta(
                hours=rng.randrange(100), microseconds=rng.choice([0, 0, 1, -1])
            ),
            rng.choice([None, -3, 5]),
            rng.choice([None, "x", "x", "X", str(rng.randrange(12))]),
        )
        for event_id in range(300)
    ]
    df = table(
        spark, "id int, key string, time timestamp_ntz, size int, kind string", events
    )
    sum_measures = [
        TrailingMeasure("count", lit(1), HOUR),
        TrailingMeasure("total", col("size"), DAY),
    ]
    result_df = with_trailing_measures(
        df,
        ["key"],
        "time",
        sum_measures,
        [TrailingMeasure("kinds", col("kind"), DAY)],
        busy,
    )

    def compute_expected(event_id, key, time, *_):
        hour_events, day_events = (
            [e for e in events if e[1] == key and time - span <= e[2] <= time]
            for span in (HOUR, DAY)
        )
        return (
            event_id,
            len(hour_events),
            sum(e[3] or 0 for e in day_events),
            len({e[4] for e in day_events} - {None}),
        )

    assert values(result_df, "id", "count", "total", "kinds") == [
        compute_expected(*event) for event in events
    ]


def make_chain_memberships(length, first=0):
    """Return (node, group) pairs that link nodes `first` through `first + length` into a chain."""
    return [
        (f"n{first + step + offset:04d}", f"g{first + step}")
        for step in range(length)
        for offset in (0, 1)
    ]


def compute_distances(memberships, source):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        groups = {group for node, group in memberships if node in frontier}
        frontier, hops = {
            node for node, group in memberships if group in groups
        } - distances.keys(), hops + 1
    return distances


def test_connected_components_with_long_chains_large_groups_and_random_edges(spark):
    rng = random.Random(3)
    memberships = (
        make_chain_memberships(300)
        + make_chain_memberships(2, first=400)
        + [(f"h{n}", "huge") for n in range(200)]
        + [("alone", "single")] * 2
    )
    memberships += [
        (f"r{rng.randrange(150)}", f"random{rng.randrange(150)}") for _ in range(170)
    ]
    components_df = connected_components(
        table(spark, "node string, group string", memberships)
    )
    actual = {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }

    expected = set()
    unvisited = {node for node, _ in memberships}
    while unvisited:
        component = frozenset(compute_distances(memberships, unvisited.pop()))
        unvisited -= component
        expected |= {component} if len(component) > 1 else set()
    assert actual == expected and components_df.count() == sum(map(len, expected))


def test_nearest_sources_match_breadth_first_search(spark):
    rng = random.Random(4)
    memberships = make_chain_memberships(8) + [
        (f"r{rng.randrange(40)}", f"random{rng.randrange(30)}") for _ in range(70)
    ]
    sources = ["n0000", "n0008", "r1", "r2", "r2", "without groups"]
    nearest_df = find_nearest_sources(
        table(spark, "node string, group string", memberships),
        table(spark, "node string", zip(sources)),
    )
    paths = [
        (hops, source, node)
        for source in sources
        for node, hops in compute_distances(memberships, source).items()
    ]
    shortest_paths = {
        node: (hops, source) for hops, source, node in sorted(paths, reverse=True)
    }
    assert shortest_paths["n0004"] == (4, "n0000")
    assert values(nearest_df, "node", "hops", "source") == sorted(
        (node, *path) for node, path in shortest_paths.items()
    )


def test_conform_to_schema_casts_fills_defaults_and_enforces_required_columns(spark):
    schema = schemas.columns(id=schemas.LONG, fee=schemas.MONEY, note=schemas.STRING)
    conformed_df = conform_to_schema(
        table(spark, "extra int, id int", [(0, 1)]), schema, {"fee": 0}, required=["id"]
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("fee", "decimal(15,2)"),
        ("note", "string"),
    ]
    assert tuple(conformed_df.first()) == (1, 0, None)
    with pytest.raises(PySparkException, match="id must not be null"):
        conform_to_schema(
            table(spark, "id int", [(None,)]), schema, required=["id"]
        ).collect()
