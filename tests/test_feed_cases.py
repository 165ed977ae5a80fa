"""Small built feeds: keyword matching, notice routing, repeatable sampling, missing entities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagstream.operators import feed as feed_ops
from tagstream.operators.produce import encode_statuses, produce_topic_records
from tagstream.schemas import FEED_SCHEMA, TRACK_PHRASE_SCHEMA
from tagstream.sources.tables import read_table

T = dt.datetime(2026, 11, 2, 10, 0, 0)


def _status(i, text, lang="en", tags=None):
    entities = None if tags is None else {"hashtags": [{"text": t} for t in tags]}
    return {"id": i, "created_at": T, "received_at": T, "lang": lang, "text": text, "entities": entities,
            "geo": None, "user": {"id": 7, "name": "Ann", "screen_name": "ann", "created_at": T},
            "delete_notice": None, "limit_notice": None, "scrub_geo": None, "stall_warning": None}


def _notice(column, value):
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update({"received_at": T, column: value})
    return row


def test_keyword_phrases(spark):
    feed = spark.createDataFrame([_status(1, "Learning is deep"), _status(2, "#ai wins"),
                                  _status(3, "deep rain"), _status(3, "deep rain")], FEED_SCHEMA)
    phrases = spark.createDataFrame([(1, "deep learning", T, True), (2, "AI", T, True), (3, "rain", T, False)],
                                    TRACK_PHRASE_SCHEMA)
    got = sorted(tuple(r) for r in feed_ops.filter_keywords(feed, phrases).collect())
    assert got == [(1, 1), (2, 2)]


def test_a_word_shared_by_many_phrases_pairs_no_status_with_all_of_them(spark):
    feed = spark.createDataFrame([_status(i, f"news about topic{i}") for i in range(200)], FEED_SCHEMA)
    phrases = spark.createDataFrame([(i, f"news topic{i}", T, True) for i in range(100)] + [(100, "news never", T, True)],
                                    TRACK_PHRASE_SCHEMA)
    assert feed_ops.keyword_candidates(feed, phrases).count() == 100
    assert sorted(tuple(r) for r in feed_ops.filter_keywords(feed, phrases).collect()) == [(i, i) for i in range(100)]


def test_notices_are_routed_not_applied(spark):
    rows = [_status(1, "one"), _status(2, "two"),
            _notice("delete_notice", {"status_id": 1, "user_id": 7}),
            _notice("limit_notice", {"track": 5}),
            _notice("scrub_geo", {"user_id": 7, "up_to_status_id": 2}),
            _notice("stall_warning", {"code": "FALLING_BEHIND", "message": "made-up warning", "percent_full": 60})]
    statuses, notices = feed_ops.route_notices(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(r.id for r in statuses.collect()) == [1, 2]
    assert sorted(r.kind for r in notices.collect()) == ["delete", "limit", "scrub_geo", "warning"]
    records, _ = produce_topic_records(spark.createDataFrame(rows, FEED_SCHEMA))
    assert records.count() == 2


def test_sample_does_not_depend_on_partitioning(spark, sf_medium):
    feed = read_table(spark, sf_medium, "feed")
    one = {tuple(r) for r in feed_ops.sample_statuses(feed.coalesce(1)).collect()}
    many = {tuple(r) for r in feed_ops.sample_statuses(feed.repartition(13, "received_at")).collect()}
    assert one == many and 0 < len(one) < feed.count()


def test_missing_entities_give_an_empty_tag_field(spark):
    feed = spark.createDataFrame([_status(1, "no tags"), _status(2, "tagged", tags=["a", "b"])], FEED_SCHEMA)
    values = {r.value.split("º¿")[1]: r.value.split("º¿")[0]
              for r in encode_statuses(feed).select("value").collect()}
    assert values == {"no tags": "", "tagged": "a b"}
    assert all(len(r.value.split("º¿")) == 7 for r in encode_statuses(feed).select(F.col("value")).collect())
