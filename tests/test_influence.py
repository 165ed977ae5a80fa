"""Influence in the mention network equals the solution of its linear equations."""

from __future__ import annotations

import numpy as np
import pytest

from tagstream.operators.influence import mention_influence, mention_links
from tagstream.plans import batch
from tagstream.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_influence_solves_the_equations(spark, request, which):
    folder = request.getfixturevalue(which)
    links = mention_links(read_table(spark, folder, "feed")).collect()
    handles = sorted({h for r in links for h in (r.author, r.handle)})
    at, n = {h: i for i, h in enumerate(handles)}, len(handles)
    move = np.full((n, n), 0.0)
    for r in links:
        move[at[r.handle], at[r.author]] = r.share
    move[:, move.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    found = {r.handle: r for r in batch.mention_influence(spark, folder).collect()}
    assert sorted(found) == handles
    np.testing.assert_allclose([found[h].influence for h in handles], exact, rtol=1e-3)
    assert sum(r.n_mentioned_by for r in found.values()) == len(links)


def test_feed_without_mentions(spark, sf_small):
    assert mention_influence(read_table(spark, sf_small, "feed").where("false")).count() == 0
