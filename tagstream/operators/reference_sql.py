"""Reference SQL of the reports, for checking the Spark jobs against an independent engine.

Each ``sql/<report>.sql`` states what one report returns, in DuckDB's dialect, over
the landed tables registered as views under their own names. Shared steps
(current store versions, decoded topic records) live in ``sql/_*.sql`` and are
prefixed here. Times are returned as UTC wall-clock timestamps.
"""

from __future__ import annotations

from importlib import resources

CURRENT = ("_current",)
DECODED = ("_decoded",)
EARLIEST = ("_decoded", "_earliest")

PREFIXES = {
    **{name: CURRENT for name in (
        "top_topics", "top_topics_case_folded", "most_active_users", "latest_tweets", "count_tweets_users",
        "tweets_by_received_date", "user_activity_histogram", "top_topics_per_day", "trending_hashtags_sliding",
        "emerging_hashtags", "hashtag_first_seen", "top_tags_per_user", "table_counts", "preview_rows",
        "current_posts", "current_tags", "hashtag_cooccurrence", "tag_association_rules", "hashtag_bursts",
        "hashtag_keywords")},
    **{name: DECODED for name in (
        "ingest_posts", "ingest_hashtags", "quarantine_records", "late_arrivals", "live_latest_tweets",
        "live_top_topics_windowed")},
    **{name: EARLIEST for name in (
        "running_tag_counts", "live_top_topics", "live_hourly_tag_counts", "live_tweets_by_date",
        "live_tweets_users")},
    "merge_posts_into_store": CURRENT + DECODED,
    "merge_tags_into_store": CURRENT + DECODED,
}

SAME_AS = {"rate_limited_ingest": "ingest_posts"}


def _text(name: str) -> str:
    return resources.files("tagstream.operators").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files("tagstream.operators").joinpath("sql").iterdir()
             if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(names + list(SAME_AS))


def reference_sql(name: str) -> str:
    """Complete SQL text of one report."""
    name = SAME_AS.get(name, name)
    parts = []
    for i, prefix in enumerate(PREFIXES.get(name, ())):
        body = _body(_text(prefix))
        if i > 0 and body.upper().startswith("WITH"):
            body = "," + body[4:]
        parts.append(body)
    main = _body(_text(name))
    if parts and not main.startswith(","):
        main = "\n" + main
    return "\n".join(parts) + main if parts else main
