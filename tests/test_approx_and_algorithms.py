"""Approximate reports stay within their stated error; distributed algorithms equal brute force."""

from __future__ import annotations

import math
import random

import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tagstream.functions.intervals import gaps_between_positions, positions_outside_ranges
from tagstream.functions.quantiles import nearest_rank_percentiles
from tagstream.operators import feed as feed_ops
from tagstream.operators.tag_graph import approx_top_topics, connected_components
from tagstream.plans import batch
from tagstream.sources.tables import read_table


def test_approx_distinct_users_within_three_percent(spark, sf_medium):
    feed = read_table(spark, sf_medium, "feed")
    exact = {r.d: r.n for r in feed_ops.statuses(feed).where(F.col("user.id").isNotNull())
             .groupBy(F.to_date("received_at").alias("d")).agg(F.count_distinct("user.id").alias("n")).collect()}
    for r in batch.approx_distinct_users(spark, sf_medium).collect():
        assert abs(r.est_users - exact[r.received_date]) <= 0.03 * exact[r.received_date]


def test_approx_latency_quantiles_rank_error(spark, sf_medium):
    delays = sorted(r.delay_s for r in feed_ops.delays(read_table(spark, sf_medium, "feed")).collect()
                    if r.delay_s is not None)
    n = len(delays)
    for r in batch.approx_latency_quantiles(spark, sf_medium).collect():
        below = sum(1 for d in delays if d <= r.delay_s)
        above = sum(1 for d in delays if d >= r.delay_s)
        assert below >= math.ceil((r.q - 0.01) * n) and above >= math.ceil((1 - r.q - 0.01) * n)


def test_heavy_hitters_bounds(spark):
    # Made-up tag stream: one dominant tag, a Zipf-like middle and a long tail, over 16 partitions.
    rng = random.Random(7)
    tags = ["hot"] * 3000 + [f"mid{i}" for i in range(40) for _ in range(400 // (i + 1))] + \
        [f"tail{rng.randrange(20000)}" for _ in range(6000)]
    rng.shuffle(tags)
    df = spark.createDataFrame(pd.DataFrame({"hashtag": tags})).repartition(16)
    n = len(tags)
    exact = pd.Series(tags).value_counts()
    got = {r.hashtag: r.est_n for r in approx_top_topics(df, counters=200).collect()}
    assert len(got) <= 50
    for tag, count in exact.items():
        if count >= 0.01 * n:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= 0.005 * n and abs(est - exact[tag]) <= 0.001 * n + n / 201


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_connected_components_equal_union_find(spark, pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {x: min(y for y in parent if find(y) == find(x)) for x in parent if any(
        x in (a, b) and a != b for a, b in pairs)}
    edges = spark.createDataFrame(pairs or [(0, 0)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.floats(-50, 50, allow_nan=False)), min_size=1, max_size=60))
def test_nearest_rank_percentiles_equal_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.q): r.value for r in nearest_rank_percentiles(df, ["g"], "v", [0.5, 0.9, 0.99], 3.0).collect()}
    for g in {g for g, _ in rows}:
        values = sorted(v for k, v in rows if k == g)
        for q in (0.5, 0.9, 0.99):
            assert got[(g, q)] == values[math.ceil(round(q * len(values), 9)) - 1]


@settings(max_examples=10, deadline=None)
@given(points=st.sets(st.integers(0, 200), max_size=60),
       ranges=st.lists(st.tuples(st.integers(0, 200), st.integers(0, 60)), max_size=8))
def test_range_sweep_and_gaps_equal_brute_force(spark, points, ranges):
    pts = spark.createDataFrame([("t", 0, p) for p in sorted(points)] or [("t", 0, 0)],
                                "topic string, partition int, offset long")
    if not points:
        pts = pts.limit(0)
    rng = spark.createDataFrame([("t", 0, s, s + w) for s, w in ranges] or [("t", 0, 0, 0)],
                                "topic string, partition int, start_offset long, end_offset long")
    outside = {r.offset for r in positions_outside_ranges(pts, rng, ["topic", "partition"], block=16).collect()}
    assert outside == {p for p in points if not any(s <= p < s + w for s, w in ranges)}
    gaps = {(r.gap_start, r.gap_end) for r in gaps_between_positions(pts, ["topic", "partition"], block=16).collect()}
    ordered = sorted(points)
    assert gaps == {(a + 1, b) for a, b in zip(ordered, ordered[1:]) if b - a > 1}


def test_approx_top_topics_report_meets_its_bounds(spark, sf_medium):
    tags = batch.current_tags(spark, sf_medium)
    exact = {r.hashtag: r.n for r in tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.hashtag: r.est_n for r in batch.approx_top_topics(spark, sf_medium).collect()}
    assert len(got) <= 50
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    for tag, est in got.items():
        assert exact[tag] >= 0.005 * n and abs(est - exact[tag]) <= 0.001 * n
