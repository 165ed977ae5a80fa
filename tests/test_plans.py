"""Plan shape: top-k without a global sort, no row-at-a-time Python, filters and columns pushed down."""

from __future__ import annotations

from tagstream.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_partial_top_k_without_python(spark, sf_small):
    for name in ("top_topics", "most_active_users", "latest_tweets", "top_mentions", "busiest_minutes"):
        plan = _plan(getattr(batch, name)(spark, sf_small))
        assert "TakeOrderedAndProject" in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_feed_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(batch.language_mix_daily(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "text" not in scan.split("ReadSchema:")[1]
    assert "PushedFilters: [IsNotNull(id)]" in scan


def test_topic_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(batch.ingest_posts(spark, sf_small))
    assert "In(topic, [social.posts,social.posts.retry])" in plan


def test_record_decoding_stays_in_generated_code(spark, sf_small):
    df = batch.ingest_posts(spark, sf_small)
    df.collect()  # adaptive execution shows code generation stages in the final plan only
    plan = _plan(df).split("== Initial Plan ==")[0]
    split_lines = [line for line in plan.splitlines() if "split(value" in line]
    assert split_lines and all("*(" in line for line in split_lines)
    assert not any(line.strip().startswith("Filter") or "+- Filter" in line for line in split_lines)


def test_rankings_fetch_texts_after_choosing(spark, sf_small):
    for name in ("latest_tweets", "preview_rows"):
        versions = [line for line in _plan(getattr(batch, name)(spark, sf_small)).splitlines() if "max_by" in line]
        assert versions and not any("text#" in line for line in versions), name
