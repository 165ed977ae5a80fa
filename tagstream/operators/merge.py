"""Upsert decoded topic posts into an existing post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagstream.operators.ingest import post_hashtags
from tagstream.schemas import POST_COLUMNS, SOURCE_COLUMNS
from tagstream.session import shared_dir
from tagstream.sources.store import PostStore


def merge_posts(store: PostStore, incoming: DataFrame) -> int | None:
    """Write the incoming versions (one per key, with source columns) that differ from the
    store's current rows, as one new batch with their tag rows. Returns the batch id, or
    None when nothing differs, so running the merge again with the same input is a no-op.
    """
    columns = POST_COLUMNS + SOURCE_COLUMNS
    current = store.current_posts_with_source().select(*columns)
    same = [incoming[c].eqNullSafe(current[c]) for c in columns]
    # A reliable checkpoint, not a cache: writing the store invalidates cached plans
    # that read it, and a recomputed anti-join would no longer see these rows as new.
    shared_dir(store.spark)
    changed = incoming.select(*columns).join(current, same, "left_anti").checkpoint()
    if changed.isEmpty():
        return None
    last = store.max_batch_id()
    batch_id = 0 if last is None else last + 1
    posts = changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
    store.write_batch(posts, post_hashtags(posts).withColumn("batch_id", F.lit(batch_id).cast("long")))
    return batch_id
