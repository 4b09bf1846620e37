"""Test that PageRank shuffles values in batches, using a synthetic graph."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedtally.graph.pagerank import pagerank
from tests.support import make_df, rows, traffic


def test_iteration_does_not_shuffle_one_row_per_account(spark):
    rng, size = random.Random(5), 1000
    edges = {
        (node, (node + rng.randrange(1, size)) % size) for node in [*range(size)] * 4
    }
    edge_rows = [(str(follower), str(followed)) for follower, followed in edges]
    with traffic(spark) as metrics:
        scores = dict(
            rows(
                pagerank(make_df(spark, "follower STRING, followed STRING", edge_rows))
            )
        )

    adjacency = np.zeros((size, size))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    transition = adjacency.T / adjacency.sum(axis=1)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition, np.full(size, 0.15 / size)
    )
    assert [scores[str(node)] for node in range(size)] == pytest.approx(
        expected, rel=1e-8
    )
    assert 0 < metrics["shuffled"] < 40 * size
