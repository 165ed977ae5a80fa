"""Store maintenance: create keeps rows, truncate keeps the schema, merges are idempotent."""

from __future__ import annotations

from tagstream.operators.ingest import latest_versions, post_records, valid_posts
from tagstream.schemas import STORED_POST_SCHEMA, STORED_TAG_SCHEMA
from tagstream.session import run_dir
from tagstream.sources.store import PostStore
from tagstream.sources.tables import read_table

from compare import normalise


def _adopted(spark, folder, name):
    store = PostStore(spark, f"{run_dir(spark, name)}/store")
    store.adopt(read_table(spark, folder, "stored_posts"), read_table(spark, folder, "stored_tags"))
    return store


def test_create_on_absent_location_gives_empty_tables(spark):
    store = PostStore(spark, f"{run_dir(spark, 'fresh')}/store")
    assert not store.exists()
    store.create_if_absent()
    assert store.exists()
    assert store.posts().count() == 0 and store.tags().count() == 0
    assert [f.name for f in store.tags().schema.fields] == STORED_TAG_SCHEMA.fieldNames()


def test_create_again_keeps_every_row(spark, odd):
    store = _adopted(spark, odd, "create-again")
    store.create_if_absent()
    store.create_if_absent()
    got = store.posts().select(*STORED_POST_SCHEMA.fieldNames())
    assert normalise(got.collect()) == normalise(read_table(spark, odd, "stored_posts").collect())


def test_truncate_keeps_schema_and_posts(spark, sf_small):
    store = _adopted(spark, sf_small, "truncate")
    before = store.posts().count()
    store.truncate_tags()
    tags = store.tags()
    assert tags.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in tags.schema.fields] == \
        [(f.name, f.dataType.simpleString()) for f in STORED_TAG_SCHEMA.fields]
    assert store.posts().count() == before


def test_compaction_keeps_the_current_contents(spark, sf_small):
    store = _adopted(spark, sf_small, "compact")
    compacted = store.compact_into(f"{run_dir(spark, 'compacted')}/store")
    assert normalise(compacted.current_posts().drop("batch_id").collect()) == \
        normalise(store.current_posts().drop("batch_id").collect())
    assert normalise(compacted.current_tags().collect()) == normalise(store.current_tags().collect())
    assert compacted.posts().select("batch_id").distinct().count() == 1
