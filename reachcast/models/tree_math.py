"""The NumPy steps that run on batches of rows inside tasks: tree walks and Shapley values.

This module and ``tree_tops`` are pickled by value and import nothing else from the package, so that
executors need only NumPy and Arrow.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from reachcast.models.tree_tops import (
    LEVELS_ABOVE_MASKS,
    TOP_LEVELS,
    TreeTops,
    deduplicate_splits,
    find_exit_indices,
    joint_values,
    build_exit_masks,
    should_use_masks,
    compute_paths,
    pick,
    build_tree_tops,
)

# Rows are walked so many at a time, and each has a bit for at most so many different tests.
WALKED_ROWS = 32_768
MAX_SHARED_TESTS = 512
# Fewer rows than this do not repay building a tree's masks.
MIN_MASKED_ROWS = 16_384

# Leaves are handled in chunks, so that temporary arrays hold about this many numbers.
_CHUNK_CELLS = 800_000

# Neighbouring leaves are explained together while their bounds cut the inputs into this many cells.
GRID_CELLS = 8_192
_LOOKUP_ROWS = 4_096

# A leaf's low bound, high bound and share for each feature that its path tests, and its value.
_Leaf = tuple[dict[int, tuple[float, float, float]], float]


class TreeArrays(NamedTuple):
    """Binary trees with all their nodes numbered through. A leaf is its own two children.

    ``value`` is what a node predicts. ``n_rows`` training rows with a total ``weight`` reached it.
    The output of the trees is the mean value of the leaves that a row reaches.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    n_rows: np.ndarray


class LeafBoxes(NamedTuple):
    """Leaves whose paths test the same ``features``; the matrices have one row per leaf.

    A row reaches a leaf if ``low < x <= high`` for each feature. ``share`` is the part of the
    training weight that passed the path's tests on that feature.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def expand_indicators(inputs: np.ndarray, n_indicators: list[int]) -> np.ndarray:
    """The inputs with indicators in place of each column that tells which one is set, from 1."""
    lines = [
        column == np.arange(1, count + 1)[:, None] if count else column
        for column, count in zip(
            np.ascontiguousarray(inputs.T), n_indicators, strict=True
        )
    ]
    return np.vstack(lines, dtype=float).T


def iter_leaf_indices(trees: TreeArrays, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """For one tree after another, the leaf that each row reaches."""
    return _traverse_trees(trees, *_build_routing(trees), inputs)


def tree_output(trees: TreeArrays, inputs: np.ndarray) -> np.ndarray:
    """The mean leaf value for each row."""
    parts = [
        slice(start, start + WALKED_ROWS)
        for start in range(0, len(inputs), WALKED_ROWS)
    ]
    if len(inputs) >= MIN_MASKED_ROWS and (binned := _bin_inputs(trees, inputs)):
        reached = _lookup_leaves(trees, *binned, inputs, parts)
    else:
        route = _build_routing(trees)
        reached = (
            (rows, leaf)
            for rows in parts
            for leaf in _traverse_trees(trees, *route, inputs[rows])
        )
    sums = np.zeros(len(inputs))
    for rows, leaf in reached:
        sums[rows] += pick(trees.value, leaf)
    return sums / len(trees.roots)


def _bin_inputs(
    trees: TreeArrays, inputs: np.ndarray
) -> tuple[list[int], np.ndarray, np.ndarray] | None:
    """Each feature's number of bins, each node's last bin and the rows' bins, if masks pay."""
    splits = np.flatnonzero(_is_split(trees))
    features, thresholds, tests = deduplicate_splits(
        trees.feature[splits], trees.threshold[splits]
    )
    widths = (np.bincount(features, minlength=inputs.shape[1]) + 1).tolist()
    if len(features) > MAX_SHARED_TESTS or not should_use_masks(widths):
        return None
    last_bin = np.zeros(len(trees.feature), np.uint16)
    last_bin[splits] = tests - features.searchsorted(features)[tests]
    columns = np.ascontiguousarray(inputs.T)
    bins = np.zeros(inputs.shape[::-1], np.uint16)
    for feature, threshold in zip(features, thresholds, strict=True):
        bins[feature] += columns[feature] > threshold
    return widths, last_bin, bins


def _lookup_leaves(
    trees: TreeArrays,
    widths: list[int],
    last_bin: np.ndarray,
    bins: np.ndarray,
    inputs: np.ndarray,
    parts: list[slice],
) -> Iterator[tuple[slice, np.ndarray]]:
    """Parts of the rows with their leaves. Trees take turns, so their masks stay in the cache."""
    nodes = (trees.children, trees.feature, last_bin)
    is_split = _is_split(trees)
    tops = build_tree_tops([(root, *nodes) for root in trees.roots], LEVELS_ABOVE_MASKS)
    values = joint_values(widths, bins)
    cells = cache(inputs.ravel)
    row_starts = np.arange(len(inputs)) * inputs.shape[1]
    for ends, path in zip(tops.ends, compute_paths(tops, bins), strict=True):
        masks = build_exit_masks(ends, *nodes, widths)
        goes_on = is_split[masks.ends].any()
        for rows in parts:
            node = pick(
                masks.ends, find_exit_indices(masks, values[:, rows], path[rows])
            )
            if goes_on:
                node = _to_leaves(trees, is_split, cells(), row_starts[rows], node)
            yield rows, node


def _is_split(trees: TreeArrays) -> np.ndarray:
    return trees.children[:, 0] != np.arange(len(trees.children))


def _build_routing(trees: TreeArrays) -> tuple[TreeTops, np.ndarray]:
    """As many upper levels as have few different tests, and which nodes are splits."""
    listed = [
        (root, trees.children, trees.feature, trees.threshold) for root in trees.roots
    ]
    options = (
        build_tree_tops(listed, levels) for levels in (TOP_LEVELS, TOP_LEVELS // 2, 0)
    )
    tops = next(own for own in options if len(own.features) <= MAX_SHARED_TESTS)
    return tops, _is_split(trees)


def _traverse_trees(
    trees: TreeArrays, tops: TreeTops, is_split: np.ndarray, inputs: np.ndarray
) -> Iterator[np.ndarray]:
    cells = inputs.ravel()
    row_starts = np.arange(len(inputs)) * inputs.shape[1]
    for ends, path in zip(
        tops.ends, compute_paths(tops, np.ascontiguousarray(inputs.T)), strict=True
    ):
        yield _to_leaves(trees, is_split, cells, row_starts, pick(ends, path))


def _to_leaves(
    trees: TreeArrays,
    is_split: np.ndarray,
    cells: np.ndarray,
    starts: np.ndarray,
    node: np.ndarray,
) -> np.ndarray:
    """Go on from each row's node. Once half of the rows are in leaves, the others go on alone."""
    while n_going := np.count_nonzero(is_going := is_split.take(node)):
        if 2 * n_going <= len(node):
            rows = np.flatnonzero(is_going)
            node[rows] = _to_leaves(
                trees, is_split, cells, pick(starts, rows), pick(node, rows)
            )
            break
        tested = cells.take(pick(trees.feature, node) + starts)
        node = pick(
            trees.children.ravel(), 2 * node + (tested > pick(trees.threshold, node))
        )
    return node


def compute_pruned_values(
    trees: TreeArrays, max_depth: int, min_split: int
) -> np.ndarray:
    """For each node, what rows that reach it would get had the trees stopped growing earlier."""
    values = trees.value.copy()
    level = trees.roots
    is_cut = np.zeros(len(trees.roots), bool)
    depth = 0
    while len(level):
        is_cut = is_cut | (depth >= max_depth) | (trees.n_rows[level] < min_split)
        splits = trees.children[level, 0] != level
        parents = np.repeat(level[splits], 2)
        is_cut = np.repeat(is_cut[splits], 2)
        level = trees.children[level[splits]].ravel()
        depth = depth + 1
        values[level[is_cut]] = values[parents[is_cut]]
    return values


def build_leaf_boxes(trees: TreeArrays) -> list[LeafBoxes]:
    """Describe every leaf by the box of inputs that leads to it."""
    return _leaves_to_boxes(_iter_leaves(trees))


def _iter_leaves(trees: TreeArrays) -> Iterator[_Leaf]:
    """All leaves, depth first, so that neighbours share most of their bounds."""
    _, children, feature, threshold, value, weight, _ = (
        array.tolist() for array in trees
    )
    pending = [(root, {}) for root in trees.roots.tolist()]
    while pending:
        node, box = pending.pop()
        left, right = children[node]
        if left == node:
            yield box, value[node] / len(trees.roots)
            continue
        low, high, share = box.get(feature[node], (-np.inf, np.inf, 1.0))
        halves = {
            left: (low, min(high, threshold[node])),
            right: (max(low, threshold[node]), high),
        }
        for child, bounds in halves.items():
            side = (*bounds, share * weight[child] / weight[node])
            pending.append((child, box | {feature[node]: side}))


def _leaves_to_boxes(listed: Iterable[_Leaf]) -> list[LeafBoxes]:
    grouped = defaultdict(list)
    for box, value in listed:
        tested = tuple(sorted(box))
        grouped[tested].append(([box[f] for f in tested], value))
    boxes = []
    for tested, leaves in grouped.items():
        sides, values = zip(*leaves, strict=True)
        low, high, share = np.reshape(sides, (len(leaves), len(tested), 3)).transpose(
            2, 0, 1
        )
        boxes.append(
            LeafBoxes(np.array(tested, int), low, high, share, np.array(values))
        )
    return boxes


def base_value(boxes: list[LeafBoxes]) -> float:
    """The output when no feature is known."""
    return float(sum(group.value @ group.share.prod(axis=1) for group in boxes))


def compute_shapley_values(boxes: list[LeafBoxes], inputs: np.ndarray) -> np.ndarray:
    """Each feature's exact contribution for each row, an unknown feature following both branches.

    What a leaf contributes depends only on which of its d bounds a row meets. With more rows than
    the 2^d patterns, each pattern is worked out once and looked up (Yang, 2021, "Fast TreeSHAP").
    """
    columns = np.ascontiguousarray(inputs.T)
    totals = np.zeros(inputs.shape[::-1])
    for group in boxes:
        d = len(group.features)
        if d == 0:
            continue
        tested, step = columns[group.features], max(
            1, _CHUNK_CELLS // (d * len(inputs))
        )
        for start in range(0, len(group.value), step):
            low, high, share, value = (part[start : start + step] for part in group[1:])
            meets = (tested > low[:, :, None]) & (tested <= high[:, :, None])
            if 2**d < len(inputs):
                parts = _lookup_contributions(meets, share, value)
            else:
                parts = _leaf_contributions(meets.transpose(0, 2, 1), share, value)
            totals[group.features] += parts.sum(axis=0).T
    return totals.T


def batch_shapley_values(
    trees: TreeArrays, boxes: list[LeafBoxes], inputs: np.ndarray
) -> np.ndarray:
    """The same as :func:`shapley_values`, with less work for each row of a large batch.

    The bounds of neighbouring leaves form a grid, within whose cells these leaves explain all rows
    alike. One point of each cell is explained, and a row then takes one lookup for all the leaves.
    """
    if len(inputs) <= 3 * GRID_CELLS:
        return compute_shapley_values(boxes, inputs)
    is_split = trees.children[:, 0] != np.arange(len(trees.children))
    edges = {}
    bins = {}
    totals = np.zeros(inputs.shape)
    for f in np.unique(trees.feature[is_split]).tolist():
        edges[f] = np.unique(trees.threshold[is_split & (trees.feature == f)])
        bins[f] = (
            edges[f]
            .searchsorted(inputs[:, f])
            .astype(np.min_scalar_type(len(edges[f])))
        )
    for features, grids in _build_grids(trees).items():
        sums = np.zeros((len(inputs), len(features)))
        for cuts, leaves in grids if features else ():
            if math.prod(len(own) + 1 for own in cuts) > GRID_CELLS:
                totals += compute_shapley_values(_leaves_to_boxes(leaves), inputs)
                continue
            table = _build_grid_table(features, cuts, leaves)
            cells = np.zeros(len(inputs), np.min_scalar_type(len(table)))
            for f, own in zip(features, cuts, strict=True):
                cells *= len(own) + 1
                for last_bin in edges[f].searchsorted(own).tolist():
                    cells += (bins[f] > last_bin).view(np.uint8)
            for start in range(0, len(inputs), _LOOKUP_ROWS):
                rows = slice(start, start + _LOOKUP_ROWS)
                sums[rows] += table.take(cells[rows], axis=0)
        totals[:, list(features)] += sums
    if (in_no_cell := ~(inputs > -np.inf).all(axis=1)).any():
        totals[in_no_cell] = compute_shapley_values(boxes, inputs[in_no_cell])
    return totals


def _build_grids(
    trees: TreeArrays,
) -> dict[tuple[int, ...], list[tuple[list[list[float]], list[_Leaf]]]]:
    """Runs of neighbouring leaves with their sorted finite bounds, by the features they test."""
    runs = []
    for box, value in _iter_leaves(trees):
        own = {f: {low, high} - {-np.inf, np.inf} for f, (low, high, _) in box.items()}
        cuts, leaves = runs[-1] if runs else ({}, [])
        joint = cuts | {f: bounds | cuts.get(f, bounds) for f, bounds in own.items()}
        if (
            runs
            and math.prod(len(bounds) + 1 for bounds in joint.values()) <= GRID_CELLS
        ):
            cuts.update(joint)
            leaves.append((box, value))
        else:
            runs.append((own, [(box, value)]))
    grouped = defaultdict(list)
    for cuts, leaves in runs:
        grouped[tuple(sorted(cuts))].append(
            ([sorted(cuts[f]) for f in sorted(cuts)], leaves)
        )
    return grouped


def _build_grid_table(
    features: tuple[int, ...], cuts: list[list[float]], leaves: list[_Leaf]
) -> np.ndarray:
    """What the leaves contribute in each cell of a grid, taken at the cell's upper corner."""
    corners = np.meshgrid(*([*own, np.inf] for own in cuts), indexing="ij", copy=False)
    renumbered = (
        ({features.index(f): box[f] for f in box}, value) for box, value in leaves
    )
    points = np.reshape(corners, (len(features), -1)).T
    return np.ascontiguousarray(
        compute_shapley_values(_leaves_to_boxes(renumbered), points)
    )


def _lookup_contributions(
    meets: np.ndarray, share: np.ndarray, value: np.ndarray
) -> np.ndarray:
    n_leaves, d, _ = meets.shape
    bits = (1 << np.arange(d)).astype(np.min_scalar_type(2**d - 1))
    every_pattern = (np.arange(2**d)[None, :, None] & bits) > 0
    table = _leaf_contributions(every_pattern, share, value).reshape(-1, d)
    patterns = (meets.view(np.uint8) * bits[:, None]).sum(axis=1, dtype=bits.dtype)
    return table.take(patterns + (np.arange(n_leaves) << d)[:, None], axis=0)


def _leaf_contributions(
    meets: np.ndarray, share: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Shapley values by leaf, pattern and feature.

    If each feature is known with probability t, the leaf is reached with a weight that is the
    product of ``t * meets + (1 - t) * share`` over its features. A Shapley value is the integral
    over t of one partial derivative of that product (Owen, 1972). The integrand is a polynomial
    of degree below d, so Gauss-Legendre quadrature with half as many points is exact.
    """
    points, weights = _QUADRATURE[(share.shape[1] + 1) // 2]
    unmet = share[:, :, None] * (1 - points)
    met = unmet + points
    log_reach = meets @ np.log(met / unmet) + np.log(unmet).sum(axis=1, keepdims=True)
    reach = np.exp(log_reach) * (value[:, None, None] * weights)
    if_met = reach @ ((1 - share[:, :, None]) / met).transpose(0, 2, 1)
    if_unmet = reach @ (1 / (points - 1))[:, None]
    return np.where(meets, if_met, if_unmet)


def _gauss_legendre(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2


# Points and weights on 0..1, for paths that test up to 64 different features.
_QUADRATURE = {n_points: _gauss_legendre(n_points) for n_points in range(1, 33)}
