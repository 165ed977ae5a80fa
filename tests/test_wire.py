"""The wire record: edge cases of decoding and checking, and encode/decode round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tagstream.functions.wire import DELIMITER, encode_value
from tagstream.operators.ingest import ingest_hashtags, ingest_posts, quarantine_records

C = "2010-01-01 00:00:00"
R = "2024-01-01 12:00:00"
TOPIC = "social.posts"

# Made-up records covering each case of the record layout, with the expected outcome
# (None = stored) and the number of tag rows the stored post yields.
CASES = [
    ("complete", "spark data~hi~41.5~-91.75~{C}~Ann~{R}", None, 2),
    ("no_tags_or_geo", "~hi~~~{C}~Ann~{R}", None, 0),
    ("null_like_tags", "null NULL~hi~~~{C}~Ann~{R}", None, 1),
    ("repeats_and_case", "a a A~hi~~~{C}~Ann~{R}", None, 3),
    ("double_space", "a  b~hi~~~{C}~Ann~{R}", None, 2),
    ("half_delimiters", "año~¿qué? 1º~~~{C}~José~{R}", None, 1),
    ("exponent", "a~hi~1.0E-4~0.0~{C}~Ann~{R}", None, 1),
    ("no_user_nine_fields", "a~hi~~~~~~~{R}", None, 1),
    ("no_user_seven_fields", "a~hi~~~~~{R}", None, 1),
    ("newline_and_emoji", "a~line one\nline two 🚀~~~{C}~Ann~{R}", None, 1),
    ("delimiter_in_text", "a~x~y~~~{C}~Ann~{R}", "field_count", 0),
    ("too_short", "a~hi", "field_count", 0),
    ("empty_receive_time", "a~hi~~~{C}~Ann~", "bad_timestamp", 0),
    ("bad_time", "a~hi~~~{C}~Ann~soon", "bad_timestamp", 0),
    ("impossible_time", "a~hi~~~{C}~Ann~2026-11-31 25:00:00", "bad_timestamp", 0),
    ("iso_time", "a~hi~~~{C}~Ann~2026-11-05T10:00:00Z", "bad_timestamp", 0),
    ("other_created_layout", "a~hi~~~Tue Mar 14 09:26:53 +0000 2017~Ann~{R}", "bad_timestamp", 0),
    ("bad_coordinate", "a~hi~north~1.0~{C}~Ann~{R}", "bad_coordinate", 0),
    ("decimal_comma", "a~hi~41,5~1.0~{C}~Ann~{R}", "bad_coordinate", 0),
]


def _messages(spark, extra=()):
    rows = [(name, v.format(C=C, R=R).replace("~", DELIMITER), TOPIC, 0, i, dt.datetime(2024, 1, 2))
            for i, (name, v, _, _) in enumerate(CASES)]
    rows += list(extra)
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, "
                                       "timestamp timestamp")


def test_reasons_and_tag_rows(spark):
    extra = [(None, "a~hi~~~~~" + R, TOPIC, 1, 0, dt.datetime(2024, 1, 2)),
             ("null_value", None, TOPIC, 1, 1, dt.datetime(2024, 1, 2))]
    msgs = _messages(spark, extra)
    reasons = {r.key: r.reason for r in quarantine_records(msgs).collect()}
    expected = {name: reason for name, _, reason, _ in CASES if reason}
    expected.update({None: "null_key", "null_value": "null_value"})
    assert reasons == expected
    tag_rows = {}
    for r in ingest_hashtags(msgs).collect():
        tag_rows[r.tweet_key] = tag_rows.get(r.tweet_key, 0) + 1
    for name, _, reason, n_tags in CASES:
        if reason is None:
            assert tag_rows.get(name, 0) == n_tags, name


def test_decoded_values(spark):
    posts = {r.tweet_key: r for r in ingest_posts(_messages(spark)).collect()}
    assert posts["complete"].hashtags == ["spark", "data"]
    assert posts["complete"].latitude == 41.5 and posts["complete"].longitude == -91.75
    assert posts["null_like_tags"].hashtags == ["null", "NULL"]
    assert posts["double_space"].hashtags == ["a", "b"]
    assert posts["exponent"].latitude == 0.0001
    assert posts["no_user_nine_fields"].received_at == dt.datetime(2024, 1, 1, 12)
    assert posts["no_user_nine_fields"].user_name is None
    assert posts["no_user_nine_fields"].user_created_at is None
    assert posts["newline_and_emoji"].text == "line one\nline two 🚀"
    assert posts["half_delimiters"].text == "¿qué? 1º" and posts["half_delimiters"].user_name == "José"
    assert posts["no_tags_or_geo"].hashtags == [] and posts["no_tags_or_geo"].latitude is None


def test_later_version_wins(spark):
    rows = [("k", "a b~old~~~~~" + R, TOPIC, 0, 5, dt.datetime(2024, 1, 2, 0, 0, 1)),
            ("k", "c~new~~~~~" + R, "social.posts.retry", 0, 1, dt.datetime(2024, 1, 2, 0, 0, 2)),
            ("k", "a b~old~~~~~" + R, TOPIC, 0, 5, dt.datetime(2024, 1, 2, 0, 0, 1))]
    msgs = spark.createDataFrame([(k, v.replace("~", DELIMITER), t, p, o, ts) for k, v, t, p, o, ts in rows],
                                 _messages(spark).schema)
    assert [r.text for r in ingest_posts(msgs).collect()] == ["new"]
    assert [r.hashtag for r in ingest_hashtags(msgs).collect()] == ["c"]


field = st.text(alphabet=st.characters(blacklist_characters="º¿\x00", blacklist_categories=("Cs",)), min_size=1,
                max_size=12)
tag = st.text(alphabet=st.characters(blacklist_characters="º¿ \x00", blacklist_categories=("Cs",)), min_size=1,
              max_size=8).filter(lambda t: t != "null")


@settings(max_examples=15, deadline=None)
@given(tags=st.lists(tag, max_size=4), text=field, name=field,
       lat=st.floats(min_value=-90, max_value=90, allow_nan=False),
       lon=st.floats(min_value=-180, max_value=180, allow_nan=False))
def test_decode_undoes_encode(spark, tags, text, name, lat, lon):
    created, received = dt.datetime(2011, 5, 6, 7, 8, 9), dt.datetime(2024, 3, 4, 5, 6, 7)
    row = spark.createDataFrame([(tags, text, lat, lon, created, name, received)],
                                "tags array<string>, text string, lat double, lon double, c timestamp, "
                                "name string, r timestamp")
    value = row.select(encode_value(F.col("tags"), F.col("text"), F.col("lat"), F.col("lon"), F.col("c"),
                                    F.col("name"), F.col("r")).alias("value"))
    msgs = value.select(F.lit("k").alias("key"), "value", F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"),
                        F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"))
    (post,) = ingest_posts(msgs).collect()
    assert post.hashtags == tags and post.text == text and post.user_name == name
    assert post.latitude == lat and post.longitude == lon
    assert post.user_created_at == created and post.received_at == received
