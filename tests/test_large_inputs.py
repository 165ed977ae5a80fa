"""Results do not depend on how a table is stored, on how much is replaced, or on the shape of a graph."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagstream.operators.components import connected_components
from tagstream.plans import batch
from tagstream.session import run_dir
from tagstream.sources.store import PostStore
from tagstream.sources.tables import read_table

CAUGHT_UP = {"availableNow": True}


def test_components_of_a_long_chain_and_of_a_hub(spark):
    names = list(range(3000))
    random.Random(1).shuffle(names)
    chain = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    hub = spark.range(10_000, 60_000).select(F.lit(70_000).cast("long").alias("src"), F.col("id").alias("dst"))
    found = connected_components(chain.unionByName(hub)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 3000), (10_000, 50_001)}


@pytest.mark.parametrize("report", [batch.count_tweets_users, batch.tweets_by_received_date, batch.most_active_users])
def test_post_charts_do_not_read_texts(spark, sf_small, report):
    plan = report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "text:string" not in plan


def test_created_and_emptied_tables_show_their_schema_to_any_reader(spark, sf_small):
    store = PostStore(spark, run_dir(spark, "schema-test"))
    store.create_if_absent()
    stored = {"posts": read_table(spark, sf_small, "stored_posts"), "tags": read_table(spark, sf_small, "stored_tags")}
    for name, table in stored.items():
        created = spark.read.parquet(f"{store.root}/{name}")
        assert created.columns == table.columns and created.count() == 0
    store.adopt(stored["posts"], stored["tags"])
    assert store.posts().count() == stored["posts"].count() and not store.is_empty()
    assert spark.read.parquet(store.tags_path).count() == stored["tags"].count()
    store.truncate_tags()
    emptied = spark.read.parquet(store.tags_path)
    assert emptied.columns == stored["tags"].columns and emptied.count() == 0
