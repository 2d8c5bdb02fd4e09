"""Tests for the generic operators: equivalence to naive implementations and behaviour on skewed keys."""

import random
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftdesk.operators.components import find_component_roots
from shiftdesk.operators.fragments import SHARD_CHARACTERS, with_first_fragment
from shiftdesk.operators.joins import MAX_DIRECT_FAN_OUT, join_lookup, sum_over_links
from shiftdesk.operators.ordered import (
    build_range_ordering,
    build_time_ordering,
    with_running_aggregates,
    with_previous_row,
)
from shiftdesk.operators.ranges import block_levels, point_blocks, range_blocks
from shiftdesk.operators.relational import latest_per_key, replace_where, upsert_by_key
from tests.support.frames import at, frame, lookup, collect_sorted_rows
from tests.support.work import recorded_work

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def events():
    rng = random.Random(1)
    timestamps = [
        at("2025-01-01") + timedelta(minutes=minute)
        for minute in rng.sample(range(900), 300)
    ]
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            timestamp,
            rng.choice([None, -2, 1, 5]),
        )
        for timestamp in timestamps
    ]
    return frame("key string, time timestamp_ntz, value bigint", rows)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_running_aggregates_match_native_window(events, inclusive, backwards):
    ordering = build_time_ordering(["key"], "time")
    window = Window.partitionBy("key").orderBy(F.desc("time") if backwards else "time")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    aggregates = {"sum": (F.sum, F.col("value")), "least": (F.min, F.col("value"))}
    result_df = with_running_aggregates(
        events,
        ordering.reversed() if backwards else ordering,
        inclusive=inclusive,
        **aggregates,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        events, "*", F.sum("value").over(window), F.min("value").over(window)
    )


def test_previous_row_matches_lag_across_range_partitions_of_hot_key(events, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partitioned_df, ordering = build_range_ordering(events, ["key"], ["time"])
    assert (
        partitioned_df.where("key = 'hot'").select(ordering.block).distinct().count()
        > 2
    )
    result_df = with_previous_row(partitioned_df, ordering, "previous", ["value"])
    lag = F.lag(F.struct("time", "value")).over(
        Window.partitionBy("key").orderBy("time")
    )
    assert collect_sorted_rows(result_df, "time", "previous") == collect_sorted_rows(
        events, "time", lag
    )


def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(SMALL_PARTITION_SETTINGS)
    skewed_df = spark.range(60_000, numPartitions=12).withColumn(
        "key", F.expr("if(id % 3 > 0, 0, id)")
    )
    counts_df = skewed_df.groupBy("key").count()

    def count_hot_rows_per_task(joined_df):
        pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
        return pdf[pdf.key == 0].groupby("task").size()

    assert count_hot_rows_per_task(
        skewed_df.join(counts_df, "key", "left")
    ).tolist() == [40_001]
    rows_per_task = count_hot_rows_per_task(
        join_lookup(skewed_df, counts_df, "key", "left")
    )
    assert rows_per_task.sum() == 40_001 and rows_per_task.max() < 10_000


def test_hot_key_is_split_before_group_by_on_join_key_with_default_spark_config(
    spark, configure
):
    configure(
        SMALL_PARTITION_SETTINGS
        | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    spark.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    skewed_df = spark.range(60_000, numPartitions=12).withColumn(
        "key", F.expr("if(id % 3 > 0, 0, id)")
    )
    totals_df = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum(F.expr("id * count")))
    )
    totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_range_shares_exactly_one_block_with_each_contained_point():
    rng = random.Random(3)
    ranges = [
        (first, first + rng.choice([0, 6, 7, 8, 63, 64, 599]))
        for first in range(-70, 70)
    ]
    blocks = range_blocks(F.col("first"), F.col("last"), block_levels(600))
    points_df = frame("point int", [(point,) for point in range(-80, 700)])
    joined_df = frame("first int, last int", ranges).withColumn(
        "block", F.explode(blocks)
    )
    joined_df = joined_df.join(
        points_df.withColumn(
            "block", F.explode(point_blocks(F.col("point"), block_levels(600)))
        ),
        "block",
    )
    assert collect_sorted_rows(joined_df, "first", "point") == [
        (first, point) for first, last in ranges for point in range(first, last + 1)
    ]


@pytest.mark.parametrize("fan_out", [2, MAX_DIRECT_FAN_OUT + 5])
def test_sum_over_links_matches_naive_join(events, fan_out):
    links_df = frame(
        "key string, label int",
        [("hot", label // 2) for label in range(fan_out)] + [("cold", 0), (None, 0)],
    )
    facts_df = events.withColumn("hour", F.hour("time"))
    result_df = sum_over_links(
        facts_df, links_df, "key", ["hour"], {"value": F.col("value")}
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        facts_df.join(links_df, "key").groupBy("hour", "label").sum("value")
    )


@pytest.mark.parametrize("inline_limit", [0, 100])
@settings(max_examples=8, deadline=None, database=None)
@given(
    texts=st.sets(st.none() | st.text("aя.%", max_size=6), min_size=10),
    entries=st.lists(st.none() | st.text("aя.%", max_size=3), max_size=6),
)
def test_inline_and_automaton_matching_return_same_first_fragment(
    inline_limit, texts, entries
):
    texts_df = frame("text string", [(text,) for text in texts])
    fragments_df = frame("seq bigint, entry string", enumerate(entries))
    result_df = with_first_fragment(
        texts_df, F.col("text"), fragments_df, "found", inline_limit
    )
    matches_by_text = {
        text: [
            entry for entry in entries if None not in (entry, text) and entry in text
        ]
        for text in texts
    }
    assert lookup(result_df, "text", "found") == {
        text: next(iter(matches), None) for text, matches in matches_by_text.items()
    }


@pytest.mark.parametrize(
    "shard_characters, last", [(SHARD_CHARACTERS, None), (70_000, None), (70_000, "")]
)
def test_matches_many_variable_length_fragments_in_one_pass_per_text_and_shard(
    monkeypatch, shard_characters, last
):
    def make_random_text(min_length, max_length):
        return "".join(rng.choices("abcAя😀\0.", k=rng.randint(min_length, max_length)))

    monkeypatch.setattr("shiftdesk.operators.fragments.BLOCK_BYTES", 30_000)
    rng = random.Random(1)
    entries = [*(make_random_text(5, 40) for _ in range(10_000)), last]
    texts = [
        None,
        "",
        *(
            make_random_text(0, 50) + "".join(rng.sample(entries[:-1], i % 3))
            for i in range(400)
        ),
    ]
    texts_df = frame("text string", zip(texts * 3))
    fragments_df = frame("seq bigint, entry string", enumerate(entries))
    result_df = with_first_fragment(
        texts_df,
        F.col("text"),
        fragments_df,
        "found",
        shard_characters=shard_characters,
    )
    with recorded_work() as metrics:
        matched_rows = collect_sorted_rows(
            result_df.dropna(subset="found"), "text", "found"
        )
    first_matches = {
        text: next(
            (entry for entry in entries if entry is not None and entry in text), None
        )
        for text in texts[1:]
    }
    assert matched_rows == sorted(
        [
            (text, first_matches[text])
            for text in texts[1:]
            if first_matches[text] is not None
        ]
        * 3
    )
    if shard_characters == SHARD_CHARACTERS:
        assert (
            metrics.shuffled_rows == 0
            and sum(plan.count("first_fragment(") for plan in metrics.plans) == 1
        )
    else:
        assert metrics.shuffled_rows < 2 * len(entries) + 12 * len(texts)


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_handle_long_chains_hubs_and_cycles(
    configure, in_one_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, spoke) for spoke in range(10, 90)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    expected = (
        dict.fromkeys(range(101, 400), 100)
        | dict.fromkeys(range(11, 90), 10)
        | {2: 1, 3: 1}
    )
    assert (
        lookup(
            find_component_roots(frame("a int, b int", edges), "a", "b"), "node", "root"
        )
        == expected
    )


def test_latest_per_key_returns_entire_row_including_nulls():
    df = frame(
        "key int, seq int, value string",
        [(1, 1, "old"), (1, 2, None), (None, 1, "alone")],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["seq"])) == [
        (None, 1, "alone"),
        (1, 2, None),
    ]


def test_upsert_and_replace_where_preserve_unmatched_duplicates_and_null_keys():
    target_df = frame(
        "key int, value string", [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
    )
    batch_df = frame("value string, key int", [("new", 1)])
    expected = [(None, "d"), (1, "new"), (2, "c"), (2, "c")]
    assert collect_sorted_rows(upsert_by_key(target_df, batch_df, ["key"])) == expected
    assert (
        collect_sorted_rows(replace_where(target_df, batch_df, F.col("key") == 1))
        == expected
    )
