"""Skew-resistant joins, running aggregates and graph traversals match brute force and spread hot keys across tasks."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import EPOCH, to_multiset, make_df, get_query_plan, records
from tidewire.plans.graphs import connected_components, find_roots
from tidewire.plans.joins import interval_join, lookup_join
from tidewire.plans.ordered import OrderedGroups, after, agg_preceding, agg_overall
from tidewire.plans.sizing import MAX_BROADCAST_BYTES, find_hot_keys, fits_broadcast
from tidewire.session import get_shared_dir

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + list("abcdefghi")


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uncoalesced(strained):
    """Return a session with many shuffle partitions and AQE coalescing disabled, so partition sizes reveal skew."""
    session = strained.newSession()
    for name in ("spark.tidewire.minHotRows", "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(name, strained.conf.get(name))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


def make_skewed_df(session):
    return session.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )


def test_finds_only_hot_keys_above_threshold(spark, strained):
    assert find_hot_keys(make_skewed_df(spark), ["key"]) is None
    df = make_skewed_df(strained)
    hot_keys = find_hot_keys(df, ["key"])
    assert (
        to_multiset(df.where(hot_keys.matches).select("key").distinct()),
        hot_keys.pieces,
    ) == (to_multiset([(-1,)]), 3)


def test_broadcast_limit_applies_to_exploded_rows(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, 10 * 1024)
    array_df = session.range(1).select(
        F.array_repeat(F.lit("x" * 100), 50).alias("names")
    )
    assert fits_broadcast(array_df.select(F.explode("names")))
    assert not fits_broadcast(array_df.select(F.explode(F.concat("names", "names"))))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_session, how):
    rng = Random(1)
    df = make_df(
        any_session,
        "key string, n int",
        [(rng.choice(SKEWED_KEYS), n % 50) for n in range(200)],
    )
    lookup_df = make_df(
        any_session,
        "key string, m int",
        [(rng.choice(SKEWED_KEYS[:12]), m % 9) for m in range(30)],
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_on_either_side(uncoalesced):
    skewed_df = make_skewed_df(uncoalesced)
    keys_df = uncoalesced.range(-1, 1000).toDF("key")
    assert (
        largest_task_share(skewed_df.join(keys_df, "key").where(F.rand() > -1)) > 0.33
    )
    for joined_df in (
        lookup_join(skewed_df, keys_df, ["key"]),
        lookup_join(keys_df, skewed_df, ["key"]),
    ):
        assert largest_task_share(joined_df) < 0.15


def test_lookup_join_distributes_duplicate_rows(uncoalesced):
    df = make_skewed_df(uncoalesced).select("key")
    assert (
        largest_task_share(
            lookup_join(df, uncoalesced.range(-1, 1000).toDF("key"), ["key"])
        )
        < 0.15
    )


def test_interval_join_matches_brute_force(any_session):
    rng = Random(2)
    lengths = [0, 1, 2, 63, 64, 65, 4096, 4097, 10**6]
    intervals = [
        (rng.choice(SKEWED_KEYS), start, start + rng.choice(lengths))
        for start in rng.sample(range(-9000, 9000), 400)
    ]
    intervals += [("hot", None, 0), ("hot", 5, None), ("a", None, None)]
    boundary_times = [
        bound + offset
        for _, *bounds in intervals[::3]
        for bound in bounds
        if bound is not None
        for offset in (-1, 0)
    ]
    points = [(rng.choice(SKEWED_KEYS), micros) for micros in boundary_times]

    def to_timestamp(micros):
        return None if micros is None else EPOCH + timedelta(microseconds=micros)

    interval_rows = [
        (key, n, to_timestamp(start), to_timestamp(end))
        for n, (key, start, end) in enumerate(intervals)
    ]
    joined_df = interval_join(
        make_df(any_session, "key string, at bigint", points),
        make_df(
            any_session,
            "key string, n int, valid_from timestamp, valid_to timestamp",
            interval_rows,
        ),
        ["key"],
        F.col("at"),
    )
    assert "_cell" in get_query_plan(joined_df)
    assert to_multiset(joined_df.select("key", "at", "n")) == to_multiset(
        (key, micros, n)
        for key, micros in points
        for n, (interval_key, start, end) in enumerate(intervals)
        if key is not None
        and key == interval_key
        and (start is None or start <= micros)
        and (end is None or micros < end)
    )


def test_running_aggregates_match_brute_force(any_session):
    rng = Random(3)
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, None, rng.randrange(100)]))
        for n in range(300)
    ]
    value_col = F.col("value")
    groups = OrderedGroups.of(
        make_df(any_session, "key string, n int, value int", rows), ["key"], ["n"]
    )
    groups = groups.add(
        total=agg_preceding(F.sum, value_col),
        next=after(F.min, value_col),
        top=agg_overall(F.max, value_col),
    )
    result_df = (
        groups.where(F.col("n") % 2 == 0)
        .add(peak=agg_preceding(F.max, F.col("total")))
        .rows
    )

    def agg_non_null(agg_func, values):
        values = [value for value in values if value is not None]
        return agg_func(values) if values else None

    def sum_preceding(key, n):
        return agg_non_null(sum, (v for k, m, v in rows if k == key and m < n))

    assert to_multiset(result_df) == to_multiset(
        (
            *(key, n, row_value, sum_preceding(key, n)),
            agg_non_null(min, (v for k, m, v in rows if k == key and m > n)),
            agg_non_null(max, (v for k, _, v in rows if k == key)),
            agg_non_null(
                max,
                (
                    sum_preceding(k, m)
                    for k, m, _ in rows
                    if k == key and m < n and m % 2 == 0
                ),
            ),
        )
        for key, n, row_value in rows[::2]
    )


def test_running_aggregate_distributes_hot_key(uncoalesced):
    ranked_df = (
        OrderedGroups.of(make_skewed_df(uncoalesced), ["key"], ["id"])
        .add(rank=agg_preceding(F.sum, F.lit(1)))
        .rows
    )
    assert largest_task_share(ranked_df.where(F.col("rank") >= 0)) < 0.1


def test_connected_components_of_long_chains_and_large_stars(any_session):
    rng = Random(4)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(400, 499)),
        (7, 7),
        (-1, 3),
        (3, -1),
    ]
    components_df = connected_components(
        make_df(any_session, "a bigint, b bigint", edges)
    )
    expected = (
        {n: 1000 for n in range(1001, 1100)}
        | {n: 400 for n in [*range(401, 499), 500]}
        | {3: -1}
    )
    assert to_multiset(components_df) == to_multiset(expected.items())


def test_finds_roots_of_deep_and_wide_trees(any_session):
    edges = (
        [("deep", n + 1, n) for n in range(70)]
        + [("wide", n, 0) for n in range(1, 50)]
        + [("wide", 99, 7)]
    )
    result_rows = records(
        find_roots(
            make_df(any_session, "scope string, node bigint, parent bigint", edges),
            ["scope"],
        )
    )
    assert {row["root"] for row in result_rows} == {0}
    assert to_multiset(
        (row["scope"], row["node"], row["depth"]) for row in result_rows
    ) == to_multiset(
        (scope, node, node if scope == "deep" else 1 + (node == 99))
        for scope, node, _ in edges
    )


def test_shared_dir_must_be_configured_on_cluster(spark, monkeypatch):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
