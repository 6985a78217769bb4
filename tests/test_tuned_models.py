"""Tree and kernel models on made-up rows with a known answer, and the study that compares them."""

from __future__ import annotations

import numpy as np
import pytest

from riskline.operators import trees


def area(y: np.ndarray, score: np.ndarray) -> float:
    order = np.argsort(np.argsort(score, kind="stable"))
    p = y.sum()
    return float((order[y > 0].sum() + p - p * (p + 1) / 2) / (p * (len(y) - p)))


def made(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose label depends on a product, which no linear model finds."""
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 5))
    return x, (x[:, 0] * x[:, 1] + 0.3 * draw.normal(size=n) > 0).astype(float)


def test_one_tree_takes_the_best_cut():
    x = np.array([[1.0, 7], [2, 7], [3, 7], [10, 7], [11, 7], [np.nan, 7]])
    y = np.array([0.0, 0, 0, 1, 1, 0])
    cuts = trees.cuts_of(x)
    tree = trees.grow(trees.binned(x, cuts), y, np.ones(6), np.ones(6), np.zeros(6, int), np.array([1]), 1, 0.0)
    assert cuts[0][int(tree[0, 1])] == 6.5 and tree[:, 0].tolist() == [0, -1, -1] and tree[1:, 3].tolist() == [0, 1]


def test_each_row_is_placed_in_its_leaf():
    x, y = made(500, 3)
    bins, root = trees.binned(x, trees.cuts_of(x)), np.arange(500) % 2
    tree, leaves = trees.grow_and_place(bins, y, np.ones(500), None, root, np.array([2, 30]), 5, 0.0)
    assert (tree[leaves, 0] == -1).all() and np.bincount(leaves)[np.unique(leaves)].min() >= 5
    np.testing.assert_array_equal(tree[leaves, 3], trees.values_of(tree, bins, root))
