"""Batch jobs over a folder of landed tables, one function per report.

Each function reads what it needs from ``<folder>/<table>.parquet`` and returns
a lazy DataFrame; only a few of them run a small scalar job while planning
(a first day, a total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import audit, charts, feed as feed_ops, forecast, geo, influence, ingest as ingest_ops, tag_graph, topic_ops
from tagstream.sources import store
from tagstream.sources.tables import read_table

SHOWN = ["tweet_key", "text", "user_name", "received_at"]


def _feed(spark, folder):
    return read_table(spark, folder, "feed")


def _messages(spark, folder):
    return read_table(spark, folder, "messages")


def current_posts(spark: SparkSession, folder: str, view: str = "current_posts") -> DataFrame:
    """The current version of every stored post, registered as a view for SQL."""
    df = store.current_posts(read_table(spark, folder, "stored_posts"))
    df.createOrReplaceTempView(view)
    return df


def current_tags(spark: SparkSession, folder: str, view: str = "current_tags") -> DataFrame:
    """Tag rows of current post versions, without repeated writes, registered as a view."""
    df = store.current_tags(read_table(spark, folder, "stored_tags"), read_table(spark, folder, "stored_posts"))
    df.createOrReplaceTempView(view)
    return df


def _posts(spark, folder, *columns):
    """Current posts with only the columns a report needs."""
    return store.current_posts(read_table(spark, folder, "stored_posts"), columns=list(columns) or None)


def _tags(spark, folder):
    return store.current_tags(read_table(spark, folder, "stored_tags"), read_table(spark, folder, "stored_posts"))


# Charts over the store

def top_topics(spark, folder):
    """The ten most used hashtags of the current store, compared exactly."""
    return charts.top_topics(_tags(spark, folder))


def most_active_users(spark, folder):
    """The ten display names with the most current posts."""
    return charts.most_active_users(_posts(spark, folder, "user_name"))


def latest_tweets(spark, folder):
    """The ten most recently received current posts."""
    newest = charts.latest_tweets(_posts(spark, folder, "received_at"))
    stored = read_table(spark, folder, "stored_posts")
    return charts.latest_tweets(store.with_payload(newest, stored, ["text", "user_name"])).select(*SHOWN)


def count_tweets_users(spark, folder):
    """Number of current posts and of distinct display names."""
    return charts.count_tweets_users(_posts(spark, folder, "user_name"))


def tweets_by_received_date(spark, folder):
    """Current posts per UTC day of reception."""
    return charts.tweets_by_received_date(_posts(spark, folder, "received_at"))


def top_topics_case_folded(spark, folder):
    """The ten most used hashtags when case does not matter."""
    return charts.top_topics_case_folded(_tags(spark, folder))


def top_topics_per_day(spark, folder):
    """The five most used hashtags of each UTC day of reception."""
    return charts.top_topics_per_day(_tags(spark, folder))


def trending_hashtags_sliding(spark, folder):
    """Top three hashtags per six-hour window, sliding every hour."""
    return charts.trending_hashtags_sliding(_tags(spark, folder))


def emerging_hashtags(spark, folder):
    """Per day, the five hashtags that grew fastest since the day before."""
    return charts.emerging_hashtags(_tags(spark, folder))


def hashtag_first_seen(spark, folder):
    """When and in which post each hashtag first appeared, and how often it is used."""
    return charts.hashtag_first_seen(_tags(spark, folder))


def top_tags_per_user(spark, folder):
    """Each display name's three most used hashtags."""
    posts = _posts(spark, folder)
    tags = store.current_tags(read_table(spark, folder, "stored_tags"), versions=posts)
    return charts.top_tags_per_user(posts, tags)


def user_activity_histogram(spark, folder):
    """How many display names have exactly k current posts, for each k."""
    return charts.user_activity_histogram(_posts(spark, folder, "user_name"))


def table_counts(spark, folder):
    """Rows of the current post and hashtag tables."""
    posts = _posts(spark, folder, "received_at")
    return store.table_counts(posts, store.current_tags(read_table(spark, folder, "stored_tags"), versions=posts))


def preview_rows(spark, folder):
    """The first ten current posts in row-key order."""
    first = store.preview_rows(_posts(spark, folder, "received_at"))
    stored = read_table(spark, folder, "stored_posts")
    return store.preview_rows(store.with_payload(first, stored, ["text", "user_name"])).select(*SHOWN)


def export_column_families(spark, folder):
    """Current posts as text cells by family and qualifier, for a wide-column store."""
    return store.export_column_families(_posts(spark, folder))


# Tag relations

def hashtag_cooccurrence(spark, folder):
    """Pairs of hashtags used in the same post, with the number of such posts."""
    return tag_graph.hashtag_cooccurrence(_tags(spark, folder))


def tag_association_rules(spark, folder):
    """Rules 'posts with tag A also carry tag B' with enough support and confidence."""
    return tag_graph.tag_association_rules(_tags(spark, folder))


def hashtag_clusters(spark, folder):
    """Hashtags grouped into connected components of strong co-occurrence."""
    return tag_graph.hashtag_clusters(_tags(spark, folder))


def approx_top_topics(spark, folder):
    """Heavy-hitter hashtags with estimated counts, in bounded memory."""
    return tag_graph.approx_top_topics(_tags(spark, folder))


# The status feed

def sample_statuses(spark, folder):
    """A repeatable 10% sample of the statuses, decided by the status id alone."""
    return feed_ops.sample_statuses(_feed(spark, folder))


def filter_keywords(spark, folder):
    """Statuses matching the active tracking phrases."""
    return feed_ops.filter_keywords(_feed(spark, folder), read_table(spark, folder, "track_phrases"))


def dedupe_feed_statuses(spark, folder):
    """One row per status id: first receive time, deliveries, posting facts."""
    return feed_ops.dedupe_feed_statuses(_feed(spark, folder))


def apply_delete_notices(spark, folder):
    """Statuses left once every delete notice is honoured."""
    return feed_ops.apply_delete_notices(_feed(spark, folder))


def apply_scrub_geo(spark, folder):
    """Geotagged statuses with coordinates removed where a scrub-geo notice covers them."""
    return feed_ops.apply_scrub_geo(_feed(spark, folder))


def delivery_latency(spark, folder):
    """Posting-to-landing delay per UTC day of posting: count and exact percentiles."""
    return feed_ops.delivery_latency(_feed(spark, folder))


def approx_latency_quantiles(spark, folder):
    """Approximate delay percentiles over the whole feed."""
    return feed_ops.approx_latency_quantiles(_feed(spark, folder))


def notice_counts_daily(spark, folder):
    """Notices of each kind per UTC day of landing."""
    return feed_ops.notice_counts_daily(_feed(spark, folder))


def language_mix_daily(spark, folder):
    """Statuses per language and UTC day of posting."""
    return feed_ops.language_mix_daily(_feed(spark, folder))


def account_age_profile(spark, folder):
    """Statuses and distinct authors by the year their account was created."""
    return feed_ops.account_age_profile(_feed(spark, folder))


def geotagged_by_cell(spark, folder):
    """Geotagged statuses on a one-degree grid."""
    return feed_ops.geotagged_by_cell(_feed(spark, folder))


def namesake_names(spark, folder):
    """Display names shared by more than one account."""
    return feed_ops.namesake_names(_feed(spark, folder))


def repeated_texts(spark, folder):
    """Texts posted under at least five status ids."""
    return feed_ops.repeated_texts(_feed(spark, folder))


def top_mentions(spark, folder):
    """The ten most mentioned handles."""
    return feed_ops.top_mentions(_feed(spark, folder))


def top_words_in_posts(spark, folder):
    """The twenty most frequent plain words in English statuses."""
    return feed_ops.top_words_in_posts(_feed(spark, folder))


def per_language_top_topics(spark, folder):
    """The three most used hashtags of each language."""
    return feed_ops.per_language_top_topics(_feed(spark, folder))


def approx_distinct_users(spark, folder):
    """Rows and estimated distinct authors per UTC day of landing."""
    return feed_ops.approx_distinct_users(_feed(spark, folder))


# The topics

def ingest_posts(spark, folder):
    """Batch form of the ingest job's post table (the streaming job converges to it)."""
    return ingest_ops.ingest_posts(_messages(spark, folder))


def ingest_hashtags(spark, folder):
    """Batch form of the ingest job's hashtag table."""
    return ingest_ops.ingest_hashtags(_messages(spark, folder))


def quarantine_records(spark, folder):
    """Post-topic records that cannot be stored, with the first failing check."""
    return ingest_ops.quarantine_records(_messages(spark, folder))


def late_arrivals(spark, folder):
    """Valid records received more than an hour before their broker time."""
    return ingest_ops.late_arrivals(_messages(spark, folder))


def replay_topic(spark, folder, topic: str = "social.posts"):
    """One topic's records from the beginning, each (partition, offset) once."""
    return topic_ops.replay_topic(_messages(spark, folder), topic)


def console_tap(spark, folder):
    """The producer's console echo of the post topic."""
    return topic_ops.console_tap(_messages(spark, folder))


def resume_pending_records(spark, folder):
    """Records of the consumed topics outside every committed offset range."""
    return topic_ops.pending_records(_messages(spark, folder), read_table(spark, folder, "batch_commits"))


def consumer_lag(spark, folder):
    """Per topic partition: newest offset, committed end and pending records."""
    return topic_ops.consumer_lag(_messages(spark, folder), read_table(spark, folder, "batch_commits"))


def offset_gaps(spark, folder):
    """Missing offset ranges in each topic partition."""
    return topic_ops.offset_gaps(_messages(spark, folder))


def duplicate_deliveries(spark, folder):
    """Message keys delivered more than once, and whether their values differ."""
    return topic_ops.duplicate_deliveries(_messages(spark, folder))


def busiest_minutes(spark, folder):
    """The ten busiest broker-time minutes of the post topics."""
    return topic_ops.busiest_minutes(_messages(spark, folder))


# Open-ended reports

def geo_hotspots(spark, folder):
    """Hotspots of geotagged statuses: touching dense grid cells, with centre and size."""
    return geo.geo_hotspots(_feed(spark, folder))


def tag_volume_forecast(spark, folder):
    """Next-hour volume forecasts of the leading hashtags."""
    return forecast.tag_volume_forecast(_tags(spark, folder))


def hashtag_bursts(spark, folder):
    """Bursts of each hashtag: runs of active hours split by quiet gaps."""
    return charts.hashtag_bursts(_tags(spark, folder))


def author_activity_rhythm(spark, folder):
    """How each busy account's statuses spread over the hours of the day."""
    return feed_ops.author_activity_rhythm(_feed(spark, folder))


def author_retention(spark, folder):
    """Weekly cohorts of authors and how many of each post again in later weeks."""
    return feed_ops.author_retention(_feed(spark, folder))


def hashtag_keywords(spark, folder):
    """The words that tell what each hashtag is about."""
    return charts.hashtag_keywords(_posts(spark, folder, "text"), _tags(spark, folder))


def audit_tag_store(spark, folder):
    """Where the hashtag table disagrees with the post table, as after an interrupted batch."""
    return audit.audit_tag_store(read_table(spark, folder, "stored_posts"), read_table(spark, folder, "stored_tags"))


def mention_influence(spark, folder):
    """How influential each account is among those who mention each other."""
    return influence.mention_influence(_feed(spark, folder))
