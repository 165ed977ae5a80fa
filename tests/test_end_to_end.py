"""Round trips without reference SQL: producer -> topic -> ingest, cell export, clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagstream.operators.feed import filter_language, statuses
from tagstream.operators.produce import statuses_to_posts
from tagstream.plans import batch, jobs
from tagstream.sources.tables import read_table

from compare import duckdb_rows, normalise


def test_feed_through_topic_into_post_table(spark, sf_small):
    posts = jobs.feed_to_post_table(spark, sf_small).drop("tweet_key")
    feed = filter_language(statuses(read_table(spark, sf_small, "feed")))
    direct = statuses_to_posts(feed.where(~F.coalesce(F.col("text"), F.lit("")).contains("º¿"))).drop("tweet_key")
    assert normalise(posts.collect()) == normalise(direct.collect())
    keys = jobs.produce_topic_records(spark, sf_small).select("key")
    assert keys.count() == keys.distinct().count() == feed.count()


def test_exported_cells_read_back(spark, odd):
    cells = batch.export_column_families(spark, odd)
    posts = {r.tweet_key: r for r in batch.current_posts(spark, odd).collect()}
    seen = {}
    for c in cells.collect():
        seen[(c.tweet_key, c.family, c.qualifier)] = c.cell_value
    assert len(seen) == 7 * len(posts)
    for key, p in posts.items():
        lat = seen[(key, "Geo", "Latitude")]
        assert (float(lat) if lat else None) == p.latitude
        assert seen[(key, "Tweet", "Hastags")] == " ".join(p.hashtags or [])
        assert seen[(key, "Tweet", "User")] == (p.user_name or "")
        received = p.received_at.strftime("%Y-%m-%d %H:%M:%S") if p.received_at else ""
        assert seen[(key, "Tweet", "ReceivedAt")] == received


def test_clusters_equal_union_find(spark, sf_medium):
    _, pairs = duckdb_rows(sf_medium, """
        WITH cp AS (SELECT * FROM stored_posts
                    QUALIFY row_number() OVER (PARTITION BY tweet_key ORDER BY batch_id DESC) = 1),
        ct AS (SELECT DISTINCT t.tweet_key, t.hashtag FROM stored_tags t
               JOIN cp ON t.tweet_key = cp.tweet_key AND t.batch_id = cp.batch_id)
        SELECT a.hashtag, b.hashtag FROM ct a JOIN ct b ON a.tweet_key = b.tweet_key AND a.hashtag < b.hashtag
        GROUP BY 1, 2 HAVING count(*) >= 3""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(group), len(group)) for group in members.values() for x in group}
    got = {r.hashtag: (r.cluster, r.cluster_size) for r in batch.hashtag_clusters(spark, sf_medium).collect()}
    assert got == expected


def test_statuses_read_from_json_lines(spark, sf_small, tmp_path):
    from tagstream.sources.tables import read_statuses
    feed = read_table(spark, sf_small, "feed")
    feed.write.json(str(tmp_path / "landed"))
    again = read_statuses(spark, str(tmp_path / "landed"), fmt="json")
    assert normalise(again.collect()) == normalise(feed.collect())
