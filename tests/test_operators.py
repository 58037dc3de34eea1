"""Tests that skew-safe operators match naive versions and spread hot keys across partitions."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from shoptrail.operators import joins, skew
from shoptrail.operators.asof import aggregate_before, counts_before
from shoptrail.operators.joins import (
    lookup,
    salted_lookup,
    lookup_small_table,
    semi_join,
    anti_join,
)
from shoptrail.operators.ranking import number_rows, rank_top_n
from shoptrail.operators.running import BUCKET_BITS, running_aggregate
from shoptrail.operators.skew import find_hot_keys
from shoptrail.operators.sorting import sort_and_rank
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

ROWS = 400_000


@pytest.fixture
def shuffles_only(set_conf):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large data."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    key = when(col("id") % 2 == 1, col("id") % 1000)
    return spark.range(ROWS, numPartitions=32).withColumn("key", key)


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_joins_are_null_safe_and_distinguish_null_from_empty_string(spark):
    df = make_df(spark, "key string", [(None,), ("",), ("a",), ("a",), ("A",)])
    lookup_df = make_df(
        spark, "key string, value int", [(None, 1), ("a", 2), ("unused", 3)]
    )
    expected = [(None, 1), ("", None), ("a", 2), ("a", 2), ("A", None)]
    assert_same_rows(lookup(df, lookup_df, ["key"]), expected)
    assert_same_rows(semi_join(df, lookup_df, ["key"]), [(None,), ("a",), ("a",)])
    assert_same_rows(anti_join(df, lookup_df, ["key"]), [("",), ("A",)])


def test_salted_lookup_reduces_skew_and_matches_unsalted_lookup(
    lopsided, shuffles_only
):
    lookup_df = lopsided.where("key is null or key < 500").groupBy("key").min("id")
    unsalted = lookup(lopsided, lookup_df, ["key"])
    salted = salted_lookup(lopsided, lookup_df, ["key"])
    assert largest_partition_share(unsalted) > 0.5
    assert largest_partition_share(salted) < 0.3
    assert salted.count() == ROWS
    assert salted.exceptAll(unsalted).isEmpty()


def test_aqe_skew_join_applies_to_lookup_against_aggregate(
    lopsided, shuffles_only, set_conf
):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    joined = lookup(lopsided, lopsided.groupBy("key").count(), ["key"])
    total = joined.agg(F.sum("count"), F.sum("id"))
    total.collect()
    assert "skew=true" in get_physical_plan(total)


def test_lookup_table_is_broadcast_only_within_size_limit(
    lopsided, shuffles_only, monkeypatch
):
    lookup_df = lopsided.groupBy("key").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_small_table(lopsided, lookup_df, ["key"])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    joined = lookup_small_table(lopsided, lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert largest_partition_share(joined) < 0.3


def test_salt_count_scales_with_hot_key_frequency(lopsided, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "20"})
    df = lopsided.withColumn("tenth", when(col("id") % 10 > 0, col("id")))
    high_skew, low_skew, no_skew = find_hot_keys(df, ["key"], ["tenth"], ["id"])
    assert (list(high_skew.hashes_by_salts), bool(no_skew)) == ([64], False)
    assert list(low_skew.hashes_by_salts) in ([8], [16])
    assert df.where(high_skew.holds()).count() == ROWS / 2
    assert high_skew.copy(df.select("key").distinct()).count() == 500 + 64


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregate_matches_single_window_across_buckets(spark, aggregate):
    rng, max_step = Random(3), 5 << BUCKET_BITS
    rows = [
        (key, step, rng.choice([None, rng.randint(-9, 9)]))
        for key in ("a", "", None)
        for step in rng.sample(range(-max_step, max_step), 40)
    ]
    df = make_df(spark, "key string, step bigint, value int", rows)
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("value", aggregate("value").over(window))
    assert_same_rows(
        running_aggregate(df, ["key"], "step", "value", aggregate), expected
    )


def test_running_sum_avoids_partition_skew(lopsided, shuffles_only):
    counts = running_aggregate(
        lopsided.withColumn("before", lit(1)), ["key"], "id", "before", F.sum
    )
    assert largest_partition_share(counts.where("before >= 0")) < 0.3
    assert (
        counts.where("key is null and coalesce(before, 0) = id / 2").count() == ROWS / 2
    )


@pytest.mark.parametrize("aggregate, by_hand", [(F.sum, sum), (F.min, min)])
@pytest.mark.parametrize(
    "hot_load", [100, 1, 0.2], ids=["no hot key", "hot", "crowded"]
)
def test_point_in_time_aggregates_match_brute_force(
    spark, monkeypatch, aggregate, by_hand, hot_load
):
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_LOAD", hot_load)
    rng, bucket_size = Random(5), 1 << BUCKET_BITS
    keys = [None] * 10 + [""] * 8 + list("abcdefghijklmnopqrstuvwxyzABCD")
    steps = [
        None,
        *(
            bucket_size * bucket + offset
            for bucket in (-1, 0, 1, 7)
            for offset in (-1, 0, 1)
        ),
    ]
    events = [
        tuple(map(rng.choice, (keys, steps, [None, -2, 1, 5]))) for _ in range(400)
    ]
    rows = [(key, step) for key, step, _ in events[::3]]

    def compute_expected(key, step):
        matching = [
            event
            for event in events
            if event[0] == key and None not in (step, *event[1:])
        ]
        values = [value for _, event_step, value in matching if event_step < step]
        return by_hand(values) if values else None

    result = aggregate_before(
        make_df(spark, "key string, step bigint", rows).repartition(5),
        make_df(spark, "key string, step bigint, value int", events),
        ["key"],
        "step",
        "value",
        aggregate,
    )
    assert_same_rows(result, [(*row, compute_expected(*row)) for row in rows])


@pytest.mark.parametrize(
    "step", ["id", "bigint(if(key is null, 7, id))"], ids=["robot", "copies"]
)
def test_point_in_time_aggregates_avoid_partition_skew(lopsided, shuffles_only, step):
    df = lopsided.withColumn("step", expr(step))
    events = df.withColumn("before", lit(1))
    counts = aggregate_before(df, events, ["key"], "step", "before", F.sum).fillna(
        0, "before"
    )
    assert largest_partition_share(counts.where("before >= 0")) < 0.3
    assert (
        counts.where("key is null and before = if(step = id, id / 2, 0)").count()
        == ROWS / 2
    )


@pytest.mark.parametrize(
    "hot_load", [100, 1, 0.2], ids=["no hot key", "hot", "crowded"]
)
def test_point_in_time_counts_match_brute_force(spark, monkeypatch, hot_load):
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_LOAD", hot_load)
    rng, bucket_size = Random(6), 1 << BUCKET_BITS
    keys = [None] * 10 + [""] * 8 + list("abcdefghijklmnopqrstuvwxyzABCD")
    steps = [
        None,
        *(
            bucket_size * bucket + offset
            for bucket in (-1, 0, 7)
            for offset in (-1, 0, 1)
        ),
    ]
    rows = [
        (i, *map(rng.choice, (keys, keys, steps, [1] + [0] * 25))) for i in range(400)
    ]

    def count_preceding(row, key_index):
        non_null = [
            other for other in rows if None not in (row[key_index], row[3], other[3])
        ]
        return sum(
            other[key_index] == row[key_index] and other[3] < row[3]
            for other in non_null
        )

    df = make_df(
        spark, "no int, a string, b string, step bigint, flag int", rows
    ).repartition(5)
    key_sets = {"by_a": ["a"], "by_b": ["b"]}
    counts = counts_before(df, col("no") % 3 == 0, ["no"], "step", key_sets, ["flag"])
    flags = {key: max(row[4] for row in rows if row[1] == key) for key in keys}
    expected = [
        (row[0], flags[row[1]], count_preceding(row, 1), count_preceding(row, 2))
        for row in rows[::3]
    ]
    assert_same_rows(counts, expected)


@pytest.mark.parametrize(
    "step", ["id", "bigint(if(key is null, 7, id))"], ids=["robot", "copies"]
)
def test_point_in_time_counts_avoid_partition_skew(lopsided, shuffles_only, step):
    df = lopsided.withColumn("step", expr(step)).fillna(-1, "key")
    counts = counts_before(df, lit(True), df.columns, "step", {"before": ["key"]})
    assert largest_partition_share(counts.where("before >= 0")) < 0.3
    assert (
        counts.where("key = -1 and before = if(step = id, id / 2, 0)").count()
        == ROWS / 2
    )


def test_row_numbering_is_gapless_and_splits_duplicates_across_partitions(
    lopsided, shuffles_only
):
    numbered = number_rows(lopsided.select("key"), [asc_nulls_last("key")], "no")
    assert largest_partition_share(numbered) < 0.3
    assert numbered.agg(F.min("no"), F.max("no"), count_distinct("no")).first() == (
        1,
        ROWS,
        ROWS,
    )
    stats = (
        numbered.groupBy("key")
        .agg(count("*"), F.max("no"))
        .orderBy(asc_nulls_last("key"))
    )
    _, counts, max_row_numbers = zip(*stats.collect())
    assert list(accumulate(counts)) == list(max_row_numbers)


def test_sort_and_rank_orders_rows_and_gives_ties_equal_rank(spark, shuffles_only):
    df = make_df(
        spark, "a string, b int", [(None, 1), ("x", None), ("x", 2), ("", 5), ("x", 2)]
    )
    assert collect_rows(sort_and_rank(df, ["a", "b"], "rank")) == [
        ("", 5, 1),
        ("x", 2, 2),
        ("x", 2, 2),
        ("x", None, 4),
        (None, 1, 5),
    ]


def test_rank_is_consistent_when_hot_key_spans_range_partitions(
    lopsided, shuffles_only
):
    df = lopsided.selectExpr("coalesce(key, 500) AS key")
    ranked = sort_and_rank(df, ["key"], "rank")
    assert largest_partition_share(ranked) < 0.3
    _, ranks, counts = zip(
        *ranked.groupBy("key", "rank").count().orderBy("key").collect()
    )
    assert len(ranks) == 501 and list(ranks) == list(accumulate(counts[:-1], initial=1))


def test_rank_top_n_returns_at_most_n_ranked_rows(spark):
    order_by = [desc("id")]
    assert_same_rows(
        rank_top_n(spark.range(100), order_by, 2, "rank"), [(99, 1), (98, 2)]
    )
    assert_same_rows(rank_top_n(spark.range(1), order_by, 2, "rank"), [(0, 1)])
