"""Running totals add up after any number of batches, and a batch writes little."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagstream.session import run_dir
from tagstream.streaming.live import estimated_names, register
from tagstream.streaming.totals import FAN_IN, SCHEMA, Totals, last_true, runs_after


def test_runs_cover_all_batches_and_exist_when_needed():
    written = set()
    for n in range(1, 700):
        runs = runs_after(n)
        assert [r[0] for r in runs] == [0, *[r[1] for r in runs[:-1]]] and runs[-1][1] == n
        assert set(runs[:-1]) <= written and len(runs) <= 4 * (FAN_IN - 1)
        written.add(runs[-1])


def test_last_true_finds_the_end():
    for end in (-1, 0, 1, 6, 7, 100):
        for known in (-1, min(end, 3)):
            assert last_true(lambda i: i <= end, known) == end


def test_totals_equal_the_sum_of_all_changes(spark):
    """18 made-up batches with gains and losses; a replayed batch changes nothing."""
    totals, draw, expected = Totals(run_dir(spark, "totals-test")), random.Random(3), {}
    for batch in range(18):
        changes = {draw.choice("abcdef"): draw.choice([-1, 1, 2]) for _ in range(3)}
        for name, n in changes.items():
            expected[name] = expected.get(name, 0) + n
        rows = spark.createDataFrame([("tag", None, name, n) for name, n in changes.items()] + [("other", None, "a", 1)], SCHEMA)
        for _ in range(2 if batch in (7, 12) else 1):
            totals.add(rows, batch)
    assert totals.n_batches(spark) == 18
    assert {r.name: r.n for r in totals.after(spark, 18, "tag").collect()} == {k: v for k, v in expected.items() if v}
    assert totals.after(spark, 9, "other").first().n == 9


def test_estimated_names_stay_within_five_per_cent_at_any_size(spark):
    """Made-up names for days of 1 to 300,000 authors."""
    sizes = [1, 10, 500, 5_000, 40_000, 80_000, 300_000]
    days = spark.createDataFrame(list(enumerate(sizes)), "day int, size int")
    names = days.select(F.timestamp_seconds(F.col("day") * 86400).alias("at"), F.explode(F.sequence(F.lit(1), "size")).alias("i"), "size")
    found = estimated_names(names.select("at", register(F.concat(F.lit("author "), "i")).alias("name"))).collect()
    assert len(found) == len(sizes)
    for estimate, size in zip((r.n_users for r in sorted(found)), sizes):
        assert abs(estimate - size) <= 0.05 * size
