"""Tests that operators match naive implementations and distribute hot keys evenly across partitions."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from daytally.operators import keyed, sequence
from daytally.operators.components import connected_components
from daytally.operators.near_match import one_edit_join
from daytally.operators.reshape import repeat_rows
from daytally.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    find_hot_keys_per_key_set,
    skew_join,
)
from tests.support import (
    collect_multiset,
    edit_distance,
    make_df,
    get_physical_plan,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame in which half the rows have key 0 and the rest have unique keys."""
    return spark.range(num_rows).select(
        F.col("id").alias("row_id"), (F.col("id") * (F.col("id") % 2)).alias("key")
    )


@pytest.mark.parametrize(
    ("how", "right_id", "conditional"),
    [
        ("inner", None, False),
        ("inner", "other_id", True),
        ("left", None, True),
        ("left", "other_id", False),
        ("left", "other_id", True),
        ("full", None, False),
        ("left_semi", None, False),
        ("left_anti", None, False),
    ],
)
def test_skew_join_matches_unsalted_join(spark, how, right_id, conditional):
    left_keys = (
        ["both"] * 30
        + ["left"] * 30
        + ["alone"] * 20
        + ["right", "right", "cold", "none", None]
    )
    right_keys = ["both"] * 6 + ["right"] * 12 + ["left", "cold", "unused", None]
    left = make_df(spark, "row_id bigint, key string", enumerate(left_keys))
    right = make_df(spark, "other_id bigint, key string", enumerate(right_keys))
    condition = F.col("row_id") % 80 * 7 == F.col("other_id") if conditional else None

    salted_df = skew_join(
        left, right, ["key"], how, right_id=right_id, condition=condition
    )

    assert "_left_slice" in get_physical_plan(salted_df)
    join_key = F.coalesce(left.key, right.key) if how == "full" else left.key
    expected_df = left.join(
        right,
        [left.key == right.key, F.lit(True) if condition is None else condition],
        how,
    )
    assert collect_multiset(salted_df) == collect_multiset(
        expected_df.select("row_id", join_key, *expected_df.columns[2:3])
    )


def test_skew_join_distributes_hot_key_when_joining_aggregate(spark):
    df = make_skewed_df(spark, 20_000)
    counts_df = keyed.count_per_key(df, ["key"], "rows").filter("rows > 0")
    assert max_partition_share(df.join(counts_df, "key")) > 0.5
    assert max_partition_share(skew_join(df, counts_df, ["key"])) < 0.25


def test_only_keys_exceeding_half_a_partition_are_hot(spark):
    assert collect_multiset(
        find_hot_keys(make_skewed_df(spark, 1_000), ["key"]).table
    ) == {((0,), 32): 1}
    assert not find_hot_keys(spark.range(1_000), ["id"])
    assert not find_hot_keys(spark.range(0), ["id"])


def test_finds_hot_keys_for_multiple_key_sets_in_one_pass(spark):
    df = make_skewed_df(spark, 1_000).withColumns(
        {"day": F.lit("monday"), "blank": F.lit(None).cast("string")}
    )
    results = find_hot_keys_per_key_set(
        df, ["key", "day"], ["row_id", "day"], ["blank"]
    )
    assert [
        set(collect_multiset(hot_keys.table, "_key.*")) if hot_keys else set()
        for hot_keys in results
    ] == [{(0, "monday")}, set(), {(None,)}]


def test_skew_join_skips_sampling_and_salting_for_broadcast_join(spark):
    df = make_skewed_df(spark, 10**15)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = get_physical_plan(skew_join(df, spark.range(10).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "slice" not in plan


@pytest.mark.parametrize(("wanted", "kept"), [(10, 10), (50_000, 100_000)])
def test_large_table_is_prefiltered_only_for_small_key_sets(spark, wanted, kept):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = keyed.prefilter_by_keys(
            spark.range(100_000), spark.range(wanted), ["id"], max_keys=1_000
        )
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert filtered_df.count() == kept


@pytest.mark.parametrize(
    ("how", "right_id"), [("right", None), ("full", "id"), ("left_anti", "id")]
)
def test_skew_join_rejects_joins_incompatible_with_salting(spark, how, right_id):
    with pytest.raises(ValueError, match="Cannot spread"):
        skew_join(spark.range(1), spark.range(1), ["id"], how, right_id=right_id)


@pytest.mark.parametrize(
    ("limits", "small"),
    [({"max_rows": 10}, True), ({"max_rows": 9}, False), ({"max_bytes": 8}, False)],
)
def test_broadcasts_only_within_size_limits(spark, limits, small):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), **limits), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == small
    assert joined_df.count() == 10


def test_neither_side_is_broadcast_when_limits_are_exceeded(spark):
    underestimated_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(99_999))).alias("id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = underestimated_df.join(
            broadcast_if_small(spark.range(1_000), max_rows=10), "id"
        )
        assert "Broadcast" not in get_physical_plan(joined_df)


def test_first_and_last_per_key_return_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, row_id bigint, a string, b string",
        [("k", 2, None, "y"), ("k", 1, "x", None)],
    )
    assert collect_multiset(keyed.first_per_key(df, ["key"])) == {
        ("k", 1, "x", None): 1
    }
    assert collect_multiset(keyed.last_per_key(df, ["key"])) == {("k", 2, None, "y"): 1}


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = make_df(
        spark,
        "key string, copies bigint",
        [("many", 10_001), ("one", 1), ("chunk", 100), ("none", 0)],
    )
    repeated_df = repeat_rows(df, "copies", chunk_size=100)
    assert collect_multiset(repeated_df) == {
        ("many",): 10_001,
        ("one",): 1,
        ("chunk",): 100,
    }
    assert max_partition_share(repeated_df) < 0.25


@pytest.fixture
def grouped_values() -> list[tuple[str, int]]:
    rng = Random(1)
    groups = ["hot"] * 700 + [f"g{rng.randrange(60)}" for _ in range(300)]
    return list(
        zip(groups, rng.sample(range(-(10**14), 10**14), len(groups)), strict=True)
    )


def sorted_groups(rows):
    return [
        (group, [value for _, value in members])
        for group, members in groupby(sorted(rows), lambda row: row[0])
    ]


@pytest.mark.parametrize("number", [sequence.number_rows, sequence.number_large_groups])
def test_row_numbers_are_contiguous_across_range_partitions(
    spark, grouped_values, number
):
    numbered_df = number(
        make_df(spark, "g string, value bigint", grouped_values), ["g"], ["value"], "n"
    )
    expected = [
        (g, value, n)
        for g, values in sorted_groups(grouped_values)
        for n, value in enumerate(values, start=1)
    ]
    assert collect_multiset(numbered_df) == Counter(expected)
    assert max_partition_share(numbered_df.filter("n > 0")) < 0.25


def test_running_total_accumulates_across_range_partitions(spark, grouped_values):
    df = make_df(spark, "g string, value bigint", grouped_values)
    expected = [
        (group, value, running_total, sum(values))
        for group, values in sorted_groups(grouped_values)
        for value, running_total in zip(values, accumulate(values), strict=True)
    ]
    assert collect_multiset(
        sequence.running_total(df, ["g"], ["value"], "value", "so_far", "overall")
    ) == Counter(expected)


def test_pages_are_full_and_in_order(spark, grouped_values):
    df = make_df(spark, "g string, value bigint", grouped_values)
    pages_df = sequence.collect_pages(df, ["g"], ["value"], F.col("value"), 7)
    expected = {
        (group, start // 7 + 1): values[start : start + 7]
        for group, values in sorted_groups(grouped_values)
        for start in range(0, len(values), 7)
    }
    assert {
        (group, page_no): page for group, page_no, page in pages_df.collect()
    } == expected


def test_one_edit_join_returns_exactly_the_pairs_within_edit_distance_one(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab😀", repeat=length)
    ] + ["a" * 3_000]
    query_words = words[::3] + ["a" * 2_999 + "b"]
    left = make_df(
        spark, "g int, typed string", [(1, word) for word in query_words] + [(2, "ab")]
    )
    right = make_df(spark, "g int, meant string", [(1, word) for word in words])
    distances = {(a, b): edit_distance(a, b) for a, b in product(query_words, words)}
    expected = Counter(
        (1, a, b, distance) for (a, b), distance in distances.items() if distance <= 1
    )
    assert (
        collect_multiset(
            one_edit_join(left, right, ["g"], "typed", "meant"),
            "g",
            "typed",
            "meant",
            "distance",
        )
        == expected
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(1_000, 1_200), 200)
    edges = [
        *pairwise(chain),
        *((500, node) for node in range(400, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    expected = {
        **dict.fromkeys(chain, 1_000),
        **dict.fromkeys(range(400, 600), 400),
        1: 1,
        2: 1,
        3: 1,
    }
    assert collect_multiset(
        connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    ) == Counter(expected.items())
