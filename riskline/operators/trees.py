"""Boosted trees and random forests on binned features, for training rows that fit in one task.

Both grow trees level by level: the gradients of all nodes of a level are summed in one histogram over
(node, feature, bin), and each node takes the cut with the largest gain. A forest is the same with
bootstrap weights, a few random features for each node, and the share of positives as a leaf's value.
"""

from __future__ import annotations

import numpy as np

#: Cuts of a feature at most.
CUTS = 31
#: Levels of a tree without a limit of its own, and rows in a leaf of a boosted tree.
DEEPEST, BOOSTED_LEAF = 30, 20
#: Rows, each counted once for each tree, that a forest's trees are grown from together.
TOGETHER = 20_000


def cuts_of(x: np.ndarray, most: int = CUTS) -> list[np.ndarray]:
    """Values between which a feature may be cut: all middles of its distinct values, or quantiles of them."""
    found = []
    for column in x.T:
        values = np.unique(column[np.isfinite(column)])
        if len(values) > most + 1:
            values = np.unique(np.quantile(column[np.isfinite(column)], np.linspace(0, 1, most + 2)))
        found.append((values[1:] + values[:-1]) / 2)
    return found


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """How many cuts each value is above; a missing value is above none."""
    return np.stack([np.searchsorted(c, np.nan_to_num(v, nan=-np.inf), side="left") for v, c in zip(x.T, cuts)], axis=1)


def grow_and_place(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray | None, root: np.ndarray,
                   depths: np.ndarray, leaf: float, shrink: float, tried: int | None = None,
                   draw: np.random.Generator | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(trees, the leaf of each row). Trees are (feature, cut, left child, value) for each node; the right child stands after the left one, and a leaf has
    feature -1. Tree k has its root at place k, learns from the rows with ``root`` k and has ``depths[k]`` levels at most.
    ``rows`` are the counts that ``leaf`` limits, 1 each if None; ``shrink`` is added to each leaf's weight. Without
    it, gradients are the weights of the positive rows."""
    d, width = bins.shape[1], int(bins.max(initial=0)) + 1
    size = len(depths)
    first = np.full((size, 4), -1.0)
    first[:, 3] = np.bincount(root, gradient, size) / np.maximum(np.bincount(root, weight, size) + shrink, 1e-12)
    nodes, alive, local, open_nodes, owner = [first], np.arange(len(bins)), root, np.arange(size), np.arange(size)
    columns, leaves = np.ascontiguousarray(bins.T), root.copy()
    for level in range(depths.max(initial=0)):
        # Only nodes that can still be cut are counted: not too deep, not too small, and not of one class.
        m = len(open_nodes)
        size_of = np.bincount(local, None if rows is None else rows[alive], m)
        able = (depths[owner] > level) & (size_of >= 2 * leaf)
        if shrink == 0.0:
            positive = np.bincount(local, gradient[alive], m)
            able &= (positive > 0) & (positive < np.bincount(local, weight[alive], m))
        order = draw.random((m, d)) if tried is not None and tried < d else None
        kept = np.flatnonzero(able)
        if not len(kept) or width == 1:
            break
        going = able[local]
        alive, local = alive[going], (np.cumsum(able) - 1)[local[going]]
        m = len(kept)
        picked = None if order is None else np.sort(np.argpartition(order[kept], tried - 1, axis=1)[:, :tried], axis=1)
        sums = [np.empty((m, d if picked is None else tried, width)) for _ in range(2 if rows is weight else 3)]
        own = [gradient[alive], weight[alive], None if rows is None else rows[alive]]
        for j in range(sums[0].shape[1]):
            at = local * width + (columns[j][alive] if picked is None else bins[alive, picked[local, j]])
            for found, v in zip(sums, own):
                found[:, j] = np.bincount(at, v, m * width).reshape(m, width)
        left = [np.cumsum(s, axis=2) for s in sums]
        if rows is weight:
            left.append(left[1])
        total = [s[:, :1, -1:] for s in left]
        left = [s[:, :, :-1] for s in left]
        right = [t - a for t, a in zip(total, left)]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[0] ** 2 / (left[1] + shrink) + right[0] ** 2 / (right[1] + shrink) - total[0] ** 2 / (total[1] + shrink)
        gain[~((left[2] >= leaf) & (right[2] >= leaf) & np.isfinite(gain))] = 0.0
        flat = gain.reshape(m, -1)
        best = flat.argmax(axis=1)
        split = np.flatnonzero(flat[np.arange(m), best] > 1e-9)
        if not len(split):
            break
        feature, cut = np.divmod(best[split], width - 1)
        children = np.full((2 * len(split), 4), -1.0)
        for side, part in enumerate((left, right)):
            g, w = (part[k][split, feature, cut] for k in (0, 1))
            children[side::2, 3] = g / (w + shrink)
        if picked is not None:
            feature = picked[split, feature]
        nodes[-1][kept[split], :3] = np.stack([feature, cut, size + 2 * np.arange(len(split))], axis=1)  # all open nodes stand last
        nodes.append(children)
        place = np.full(m, -1)
        place[split] = np.arange(len(split))
        going = place[local] >= 0
        alive, part = alive[going], place[local[going]]
        local = 2 * part + (bins[alive, feature[part]] > cut[part])
        leaves[alive] = size + local
        open_nodes, owner = size + np.arange(2 * len(split)), np.repeat(owner[kept[split]], 2)
        size += 2 * len(split)
    return np.concatenate(nodes), leaves


def grow(*args) -> np.ndarray:
    """The trees of ``grow_and_place`` alone."""
    return grow_and_place(*args)[0]


def values_of(trees: np.ndarray, bins: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row falls into, from the root given for it."""
    at = root.copy()
    feature, cut, left = trees[:, 0].astype(int), trees[:, 1], trees[:, 2].astype(int)
    inner = np.flatnonzero(feature[at] >= 0)
    while len(inner):
        node = at[inner]
        at[inner] = left[node] + (bins[inner, feature[node]] > cut[node])
        inner = inner[feature[at[inner]] >= 0]
    return trees[at, 3]


def boost(x: np.ndarray, y: np.ndarray, settings: list[tuple[float, int | None]], rounds: int) -> dict:
    """Gradient boosting of the log loss, for several (rate, depth) at once: each round grows one tree for each."""
    cuts, many = cuts_of(x), len(settings)
    bins, target = np.tile(binned(x, cuts), (many, 1)), np.tile(y, many)
    root = np.repeat(np.arange(many), len(y))
    rate, depths = np.array([r for r, _ in settings]), np.array([DEEPEST if d is None else d for _, d in settings])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    margin, trees = np.full(len(target), start), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        tree, leaves = grow_and_place(bins, target - p, p * (1 - p), None, root, depths, BOOSTED_LEAF, 1.0)
        margin += rate[root] * tree[leaves, 3]
        trees.append(tree)
    return {"kind": "boosting", "cuts": cuts, "start": start, "rates": rate, "trees": trees}


def plant(x: np.ndarray, y: np.ndarray, depth: int | None, leaf: int, trees: int, seed: int) -> dict:
    """A random forest: each tree sees a bootstrap sample, and each node the square root of all features."""
    cuts = cuts_of(x)
    bins, draw, grown, roots = binned(x, cuts), np.random.default_rng(seed), [], []
    together = max(1, TOGETHER // len(y))
    for low in range(0, trees, together):
        many = min(together, trees - low)
        times = np.stack([np.bincount(draw.integers(0, len(y), len(y)), minlength=len(y)) for _ in range(many)]).astype(float)
        root, seen = np.nonzero(times)
        w = times[root, seen]
        grown.append(grow(bins[seen], w * y[seen], w, w, root, np.full(many, DEEPEST if depth is None else depth), leaf, 0.0,
                          max(1, round(x.shape[1] ** 0.5)), draw))
        roots.append(many)
    return {"kind": "forest", "cuts": cuts, "trees": grown, "roots": np.array(roots)}


def tree_probability(model: dict, x: np.ndarray, setting: int = 0, rounds: int | None = None) -> np.ndarray:
    """Probability of the positive class; of boosted trees, by the first ``rounds`` trees of one setting."""
    bins = binned(x, model["cuts"])
    if model["kind"] == "boosting":
        root = np.full(len(x), setting)
        total = sum((values_of(t, bins, root) for t in model["trees"][:rounds]), np.zeros(len(x)))
        return 1 / (1 + np.exp(-(model["start"] + model["rates"][setting] * total)))
    total = np.zeros(len(x))
    for trees, roots in zip(model["trees"], model["roots"].tolist()):
        for low in range(0, len(x), max(1, TOGETHER // roots)):
            part = bins[low : low + max(1, TOGETHER // roots)]
            found = values_of(trees, np.repeat(part, roots, axis=0), np.tile(np.arange(roots), len(part)))
            total[low : low + len(part)] += found.reshape(len(part), roots).sum(axis=1)
    return total / model["roots"].sum()
