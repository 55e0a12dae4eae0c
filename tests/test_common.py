"""Tests for the common relational operators, using skewed data where one hot key holds a third of the rows."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from ranksmith.errors import SizeLimitExceededError
from ranksmith.operators.common.changes import split_by_arrival
from ranksmith.operators.common.joins import HotKeys, join_group_aggregates, lookup_join
from ranksmith.operators.common.ordering import (
    order_by_score_desc,
    concat_in_order,
    top_k,
    with_exclusive_running_total,
)
from ranksmith.operators.common.sampling import sample_n, train_test_split
from ranksmith.operators.common.small import collect_at_most
from ranksmith.runtime.scratch import measure
from ranksmith.runtime.session import session_settings
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
)

SKEWED_ROWS = [("hot" if n % 3 == 0 else f"k{n % 200}", n) for n in range(900)]
LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.ranksmith.broadcastBytes": 1000,
    "spark.sql.autoBroadcastJoinThreshold": 1,
}


@pytest.fixture
def skewed(spark):
    return frame(spark, "key string, n bigint", SKEWED_ROWS).repartition(4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, any_plans, how):
    df = skewed.union(
        frame(spark, "key string, n bigint", [(None, n) for n in range(50)])
    )
    lookup_df = frame(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark, skewed):
    def get_join_plan(value):
        return get_physical_plan(
            lookup_join(
                skewed,
                frame(spark, "key string, value string", [("hot", value)]),
                "key",
            )
        )

    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert "BroadcastHashJoin" in get_join_plan("short")
        assert "Broadcast" not in get_join_plan("long" * 300)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_join_plan("short")


def test_broadcasts_only_hot_keys_of_large_aggregate(spark, skewed):
    aggregates = measure(skewed.groupBy("key").count())
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined = join_group_aggregates(skewed, aggregates, "key", "count")
        assert "BroadcastHashJoin" in get_physical_plan(
            joined
        ) and "SortMergeJoin" in get_physical_plan(joined)
        assert_same_rows(joined, skewed.join(aggregates.frame, "key"))


def test_salts_only_hot_keys(spark, skewed):
    with session_settings(spark, {"spark.ranksmith.hotKeyRows": 50}):
        hot_keys = HotKeys.find(skewed, ["key"])
    salted_counts = collect_rows(
        hot_keys.scatter(skewed).groupBy(*hot_keys.join_keys).count()
    )
    assert max(count for _, _, count in salted_counts) <= 50
    assert {salt for key, salt, _ in salted_counts if key != "hot"} == {0}


def test_top_k_limits_groups_before_shuffle_and_ignores_floating_point_error(spark):
    scores = frame(
        spark,
        "g int, name string, score double",
        [(1, "b", 0.1 + 0.2), (1, "a", 0.3), (1, "c", 0.2)],
    )
    top_df = top_k(
        scores.repartition(2), ["g"], order_by_score_desc("score", "name"), 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert collect_as_dict(top_df.select("place", "name")) == {1: "a", 2: "b"}


def test_running_totals_carry_across_partitions(spark, skewed):
    expected = [
        (key, n, sum(value for row_key, value in SKEWED_ROWS[:n] if row_key == key))
        for key, n in SKEWED_ROWS
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_same_rows(
            with_exclusive_running_total(skewed, "before", col("n"), ["key"], ["n"]),
            expected,
        )


def test_concatenates_all_group_values_in_order(spark, skewed, any_plans):
    expected = [
        (key, size, "+".join(str(n) for row_key, n in SKEWED_ROWS if row_key == key))
        for key, size in Counter(key for key, _ in SKEWED_ROWS).items()
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_same_rows(
            concat_in_order(
                skewed, "key", ["n"], col("n").cast("string"), lit(1), "+"
            ).rows(),
            expected,
        )


def test_train_test_split_depends_only_on_key(spark):
    split_by_id = collect_as_dict(train_test_split(spark.range(-2000, 2000), "id"))
    assert Counter(split_by_id.values())["train"] == pytest.approx(2800, abs=100)
    assert (
        collect_as_dict(
            train_test_split(spark.range(0, 100).repartition(3), "id")
        ).items()
        <= split_by_id.items()
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(-10_000, 10_000).withColumn(
        "note", when(col("id") % 2 == 0, "even")
    )
    sample = collect_as_dict(sample_n(df, "id", 2000))
    assert len(sample) == 2000
    assert sample.items() <= collect_as_dict(df).items()
    decile_counts = Counter(key // 2000 for key in sample)
    assert len(decile_counts) == 10 and all(
        abs(count - 200) <= 4 * math.sqrt(200) for count in decile_counts.values()
    )
    assert collect_as_dict(sample_n(df.repartition(7), "id", 2000)) == sample
    assert collect_as_dict(sample_n(df, "id", 2000, seed="other")) != sample


@pytest.mark.parametrize(
    ("n", "expected"), [(0, 0), (1, 1), (29, 29), (30, 30), (31, 30)]
)
def test_sample_size_is_capped_at_row_count(spark, n, expected):
    assert sample_n(spark.range(30), "id", n).distinct().count() == expected


@pytest.mark.parametrize("batches", [1, 4])
def test_batches_cover_all_rows_in_arrival_order(spark, batches):
    timestamps = [
        (datetime(2025, 1, 1) + timedelta(seconds=n**2 / 3),) for n in range(100)
    ] * 2
    rows_by_batch = [
        sorted(collect_rows(batch))
        for batch in split_by_arrival(
            frame(spark, "received_at timestamp_ntz", timestamps), batches
        )
    ]
    assert sum(rows_by_batch, []) == sorted(timestamps)
    assert [len(batch) for batch in rows_by_batch] == pytest.approx(
        [200 / batches] * batches, abs=10
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "classes")) == 5
    with pytest.raises(SizeLimitExceededError, match="more than 4 classes"):
        collect_at_most(spark.range(5), 4, "classes")
