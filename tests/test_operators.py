"""Test the generic operators against brute-force references, with hot keys, ties and nulls."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, spark_partition_id

from saleday.operators.intervals import (
    split_overlapping_ranges,
    join_ranges_to_days,
    merge_intervals,
)
from saleday.operators.joins import (
    lookup,
    filter_not_in,
    salted_join,
    salt_count_by_frequency,
)
from saleday.operators.ordered import asof_join, lower_median, running_total
from saleday.operators.snapshots import get_state_transitions
from saleday.sources.scratch import write_scratch_table
from saleday.sources.small import create_local_df
from tests.comparison import assert_same_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcast, rng, how):
    facts = [(rng.choice([1, 1, 1, 2, 3, 4, None]), n % 90) for n in range(100)]
    fact_df = create_local_df(spark, facts, "key int, n int")
    dim_df = create_local_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key int, v string"
    )
    joined_df = lookup(fact_df, dim_df, ["key"], spread_by=["n"], how=how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_only_hot_keys_matches_unsalted_join(spark, no_broadcast, rng, how):
    facts = [
        (rng.choice([1, 1, 2, 2, 4, 4, None, None, n]), n % 90) for n in range(200)
    ]
    fact_df = write_scratch_table(create_local_df(spark, facts, "key int, n int"))
    dim_rows = [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        *((n, "e") for n in range(10, 100)),
    ]
    dim_df = create_local_df(spark, dim_rows, "key bigint, v string")
    joined_df = lookup(fact_df, dim_df, ["key"], spread_by=["n"], how=how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))


def test_salt_count_is_proportional_to_key_frequency(spark, setting):
    fact_df = spark.range(0, 90_000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS key")
    dim_df = spark.range(90_000).selectExpr("id AS key")
    with setting("spark.sql.shuffle.partitions", "302"):
        salt_count = salt_count_by_frequency(fact_df, dim_df, ["key"]).alias("salts")
    assert dim_df.select("key", salt_count).filter("salts != 1").collect() == [(0, 101)]


def test_lookup_counts_keys_without_evaluating_input(spark, no_broadcast):
    keys_df = write_scratch_table(spark.range(100).selectExpr("id % 2 AS key", "id"))
    failing_df = keys_df.filter("assert_true(id < 0) IS NULL")
    dim_df = create_local_df(spark, [(0, "a")], "key bigint, v string")
    assert (
        "v"
        in lookup(
            failing_df, dim_df, ["key"], spread_by=["id"], keys_in=keys_df
        ).columns
    )
    assert lookup(
        write_scratch_table(keys_df.filter("id < 0")), dim_df, ["key"], spread_by=["id"]
    ).isEmpty()


def test_hot_key_lookup_respects_case_insensitive_collation(spark, no_broadcast):
    fact_df = spark.range(60).selectExpr(
        "if(id < 50, 'A', 'B') COLLATE UTF8_LCASE AS key", "id"
    )
    dim_df = spark.range(1).selectExpr("chr(97 + id) COLLATE UTF8_LCASE AS key")
    joined_df = lookup(
        fact_df, dim_df, ["key"], spread_by=["id"], how="inner", keys_in=fact_df
    )
    assert joined_df.count() == 50


def test_lookup_joins_small_input_to_large_dimension(spark, setting):
    fact_df = create_local_df(
        spark, [(3, 1), (3, 2), (-1, 3), (None, 4)], "key bigint, n int"
    )
    dim_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS twice")
    with setting("spark.sql.autoBroadcastJoinThreshold", "50k"):
        joined_df = lookup(fact_df, dim_df, ["key"], spread_by=["n"])
        assert_same_rows(
            joined_df, [(3, 1, 6), (3, 2, 6), (-1, 3, None), (None, 4, None)]
        )


@pytest.mark.parametrize("distinct_rows", [8000, 1])
def test_salting_distributes_hot_key_across_tasks(
    spark, no_broadcast, setting, distinct_rows
):
    fact_df = spark.range(0, 8000, numPartitions=64)
    fact_df = fact_df.selectExpr("int(id < 0) AS key", f"id % {distinct_rows} AS id")
    dim_df = create_local_df(spark, [(0, "hot"), (1, "cold")], "key int, v string")
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(fact_df, dim_df, ["key"], spread_by=["id"], salts=64)
        per_task = Counter(
            task for (task,) in joined_df.select(spark_partition_id()).collect()
        )
    assert per_task.total() == 8000
    assert max(per_task.values()) < 8000 / 3


def test_aqe_can_split_skewed_partition_after_salting(
    spark, no_broadcast, setting, capsys
):
    fact_df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "int(id < 0) AS key", "id"
    )
    dim_df = create_local_df(spark, [(0, "hot"), (1, "cold")], "key int, v string")
    with (
        setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"),
        setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"),
    ):
        joined_df = salted_join(fact_df, dim_df, ["key"], spread_by=["id"], salts=2)
        aggregated_df = joined_df.groupBy("key").agg(count("v"), F.max("id"))
        assert aggregated_df.collect() == [(0, 200_000, 199_999)]
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(("listed", "kept"), [([], [1, 2, 2, None]), ([1, 1], [2, 2])])
def test_filter_not_in_keeps_nulls_only_for_empty_exclusion_list(spark, listed, kept):
    def make_df(values):
        return create_local_df(spark, [(value,) for value in values], "x int")

    result_df = filter_not_in(
        make_df([1, 2, 2, None]), make_df(listed), spread_by=["x"]
    )
    assert_same_rows(result_df, make_df(kept))


def test_lower_median_is_exact(spark, rng):
    groups = {
        1: [
            Decimal(rng.randrange(10**6, 10**6 + 9000)).scaleb(-4) for _ in range(1000)
        ],
        2: [Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-4) for _ in range(301)],
        3: [Decimal(value) for value in (5, 5, 9, 9)],
        4: [Decimal(0)],
        5: [Decimal("99999999999999.9999"), Decimal("99999999999999.9998")],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = lower_median(
        create_local_df(spark, rows, "key int, x decimal(18,4)"), ["key"], "x"
    )
    expected = [
        (key, median_low(v), min(v), max(v), len(v)) for key, v in groups.items()
    ]
    assert_same_rows(medians_df, expected)


def test_asof_join_forward_fills_across_empty_blocks(spark, rng):
    quotes = {(rng.choice([1, 1, 2]), rng.randrange(-50, 200)): n for n in range(25)}
    probes = [
        (rng.choice([1, 1, 2, 3]), rng.randrange(-60, 300)) for _ in range(200)
    ] + [*quotes]

    def get_previous_quote(key, time):
        earlier = [
            (t, value) for (k, t), value in quotes.items() if k == key and t < time
        ]
        return max(earlier)[1] if earlier else None

    result_df = asof_join(
        create_local_df(spark, probes, "key int, t bigint"),
        create_local_df(
            spark, [(*k, v) for k, v in quotes.items()], "key int, t bigint, v int"
        ),
        ["key"],
        "t",
        "v",
        block=10,
    )
    assert_same_rows(
        result_df, [(*probe, get_previous_quote(*probe)) for probe in probes]
    )


def test_running_total_continues_across_partitions(spark, setting, rng):
    rows = [(n, rng.choice([5, 5, rng.randrange(100)])) for n in range(500)]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        df = create_local_df(spark, rows, "n int, x bigint")
        result = running_total(df, [desc("x"), asc("n")], "x").collect()
    rows.sort(key=lambda row: (-row[1], row[0]))
    sums = list(accumulate(x for _, x in rows))
    assert_same_rows(
        result, [(*row, i + 1, sums[i], sums[-1]) for i, row in enumerate(rows)]
    )


def test_merges_nested_and_adjacent_intervals(spark):
    rows = [(1, 1, 10), (1, 2, 3), (1, 2, 3), (1, 11, 12), (1, 14, 14), (2, 12, 13)]
    intervals_df = create_local_df(spark, rows, "key int, a int, b int")
    merged_df = merge_intervals(intervals_df, ["key"], "a", "b", 1, [count("*")])
    assert_same_rows(merged_df, [(1, 1, 12, 4), (1, 14, 14, 1), (2, 12, 13, 1)])


def test_range_join_matches_each_day_to_covering_ranges(spark, rng):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(300)]
    ranges = [
        (rng.choice([1, 1, 2]), *sorted(rng.choices(days[5:-5], k=2)), 1)
        for _ in range(12)
    ]
    ranges += [ranges[0], (3, days[9], days[9], 1), (3, days[200], date.max, 1)]
    df = create_local_df(spark, ranges, "key int, first_day date, last_day date, n int")
    probes = [(key, day) for key in range(1, 5) for day in days]

    days_df = create_local_df(spark, probes, "key int, day date")
    joined_df = join_ranges_to_days(
        split_overlapping_ranges(df, ["key"], ["n"]), days_df, "key", "day", how="inner"
    )

    ends = {}
    for key, day in probes:
        ends[key, day] = [
            last for k, first, last, _ in ranges if k == key and first <= day <= last
        ]
    expected = [
        (*probe, len(dates), max(dates)) for probe, dates in ends.items() if dates
    ]
    assert_same_rows(joined_df.select("key", "day", "n", "covered_until"), expected)


def test_state_transitions_capture_inserts_gaps_and_deletes(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("a", 9, 30), ("b", 2, 40)]
    df = create_local_df(spark, rows, "key string, at int, x int")
    transitions_df = get_state_transitions(df, ["key"], "at", [1, 2, 5, 9], ["x"])
    assert sorted(transitions_df.collect()) == [
        ("a", 1, None, (10,), True),
        ("a", 2, (10,), (None,), False),
        ("a", 5, (None,), None, False),
        ("a", 9, None, (30,), False),
        ("b", 2, None, (40,), False),
        ("b", 5, (40,), None, False),
    ]


@pytest.mark.parametrize(("listed", "kept"), [([1], [0, 0, 2]), ([0, 1], [2])])
def test_filter_not_in_handles_hot_key_outside_the_join(
    spark, no_broadcast, listed, kept
):
    def make_df(values):
        return create_local_df(spark, [(value,) for value in values], "x int")

    result_df = filter_not_in(
        make_df([0, 0, 1, 2, None]), make_df(listed), spread_by=["x"], usual=0
    )
    assert_same_rows(result_df, make_df(kept))
