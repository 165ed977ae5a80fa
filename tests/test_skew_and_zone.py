"""Hot keys, odd rows and a non-UTC caller session give the same, whole answers."""

from __future__ import annotations

import collections
import datetime as dt
import random

from tagstream.operators import charts
from tagstream.plans import batch

from compare import normalise


def _skewed_tags(spark, n=30_000):
    # Made-up tag rows: one tag and one author hold a third of all rows each.
    rng = random.Random(3)
    rows = []
    for i in range(n):
        tag = "hot" if i % 3 == 0 else f"t{rng.randrange(400)}"
        if i % 97 == 0:
            tag = tag.upper()
        rows.append((f"k{i // 2}", i % 2, tag, None, dt.datetime(2026, 11, 2) + dt.timedelta(minutes=i)))
    return rows, spark.createDataFrame(
        rows, "tweet_key string, pos int, hashtag string, user_created_at timestamp, received_at timestamp")


def test_top_topics_with_a_hot_tag_equal_brute_force(spark):
    rows, tags = _skewed_tags(spark)
    counts = collections.Counter(r[2] for r in rows)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.hashtag, r.n) for r in charts.top_topics(tags.repartition(16)).collect()]
    assert got == expected


def test_top_topics_per_day_with_a_hot_tag_equal_brute_force(spark):
    rows, tags = _skewed_tags(spark)
    per_day = collections.defaultdict(collections.Counter)
    for r in rows:
        per_day[r[4].date()][r[2]] += 1
    expected = [(d, i + 1, t, c) for d, cnt in per_day.items()
                for i, (t, c) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:5])]
    got = charts.top_topics_per_day(tags.repartition(16)).collect()
    assert normalise(got) == normalise(expected)


def test_reports_do_not_depend_on_the_callers_time_zone(spark, odd):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = batch.tweets_by_received_date(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert normalise(got) == normalise(batch.tweets_by_received_date(spark, odd).collect())


def test_counts_aggregate_before_the_shuffle(spark, sf_small):
    for name in ("top_topics", "top_words_in_posts", "namesake_names", "repeated_texts"):
        plan = getattr(batch, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "partial_count" in plan or "partial_" in plan, name
