"""Near duplicates in large groups of copies around the threshold, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tagstream.llm import near_duplicates
from tagstream.llm.near_duplicates import joining_links, near_duplicate_groups, shingles


def _components(sets, groups, percent):
    group = list(groups)
    for b in range(len(sets)):
        for a in range(b):
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if group[a] != group[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                group = [group[a] if g == group[b] else g for g in group]
    return group


def _same_partition(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def _copies(n, changes, seed):
    """Made-up copies of one text, each with some words of its own."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    for i in range(n):
        own = list(words)
        for at in draw.sample(range(400), draw.choice(changes)):
            own[at] = f"own{i}x{at}"
        yield " ".join(own)


@pytest.mark.parametrize("cells", [8_000_000, 2_000])
def test_joining_links_connect_what_all_pairs_connect(monkeypatch, cells):
    monkeypatch.setattr(near_duplicates, "CELLS", cells)
    sets = [shingles(t, 5) for t in [*_copies(60, [2, 6, 9, 12], 1), *_copies(20, [3, 11], 2), "short text", ""] if t]
    groups = [i - i % 3 for i in range(len(sets))]
    links, joined = list(joining_links(sets, groups, 80)), list(groups)
    for a, b in links:
        joined = [joined[a] if g == joined[b] else g for g in joined]
    assert len(links) < len(set(groups)) and _same_partition(joined, _components(sets, groups, 80))


def test_very_large_nodes_branch_on(spark, monkeypatch):
    """With a low limit, 300 made-up copies of which all are linked still come out as one group."""
    monkeypatch.setattr(near_duplicates, "LARGE_NODE", 20)
    texts = list(_copies(300, [1, 2], 5))
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_a_large_group_of_copies_just_below_the_threshold(spark):
    """400 made-up copies, most pairs of which share a little less than 80 % of their shingles."""
    texts = list(_copies(400, [5, 6, 6, 6, 7, 7], 3))
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = _components([shingles(t, 5) for t in texts], range(400), 80)
    assert 10 < len(set(expected)) < 390
    assert _same_partition([r.component_id for r in sorted(found)], expected)
