"""NumPy routines for training trees on large datasets: histogram building and split selection.

A block is ``(key, bins, labels)``, where ``bins`` holds one array of bin indices per feature.
A tree is an array of ``NODE_DTYPE``; its open nodes are those still eligible for splitting.
Like ``tree_math``, this module is pickled by value.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reachcast.models.tree_tops import (
    TOP_LEVELS,
    TreeTops,
    joint_groups,
    joint_values,
    compute_paths,
    pick,
    build_tree_tops,
)

BLOCK_ROWS = 65_536
NODES_PER_PASS = 4_096
# Approximate limit on the total number of histogram cells in a batch of trees.
CELLS_PER_PASS = 8_000_000
# Maximum number of histogram cells, across all features, that a tree caches for the next level.
MAX_KEPT_CELLS = 600_000
# Maximum number of open nodes for which a tree's joint feature histograms fit in the CPU cache.
MAX_JOINT_NODES = 32
# Up to this many thresholds, direct comparison is cheaper than binary search.
MAX_COMPARED_THRESHOLDS = 63
# A GC-tracked object count above this indicates that the worker has imported large libraries.
GC_FREEZE_THRESHOLD = 20_000

# Rows with a bin above ``last_bin`` go to the right child, ``left + 1``. Leaves point to themselves.
# ``sums`` holds the row count, total weight and weighted target sum.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("last_bin", "i4"),
        ("left", "i4"),
        ("depth", "i2"),
        ("is_open", "?"),
        ("gain", "f8"),
        ("sums", "f8", 3),
    ],
    align=True,
)

# Fixed-point scale for per-block residual sums, which makes their aggregation order-independent.
RESIDUAL_UNIT = 2.0**-28

# Lookup table for sampling from Poisson(1), indexed by 16 random bits.
_POISSON_CDF = np.cumsum(
    [2**16 / math.e / math.factorial(count) for count in range(12)]
)
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(2**16) + 0.5).astype(np.uint8)
_IN_BAG_THRESHOLD = np.uint16(_POISSON_LOOKUP.searchsorted(1))

# ``_HAS_BIT[bit, byte, value]`` is 1 if that bit of the byte equals the value.
_HAS_BIT = np.eye(2, dtype=np.int8)[np.arange(256) >> np.arange(8)[:, None] & 1]

Block = tuple[int, np.ndarray, np.ndarray]


class Growth(NamedTuple):
    """Per-feature bin counts and tree-growing hyperparameters."""

    widths: tuple[int, ...]
    max_depth: int
    min_leaf: float
    seed: int
    class_weights: tuple[float, float] = (1.0, 1.0)

    @property
    def n_features(self) -> int:
        return len(self.widths)

    @property
    def n_candidates(self) -> int:
        return math.ceil(math.sqrt(self.n_features))

    @property
    def n_bins(self) -> int:
        return max(2, *self.widths)


def compute_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that divide the sampled values into bins of roughly equal weight.

    As in MLlib, the weight of zero is ``expected_weight`` minus the weight of all nonzero values.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 1e-13 * expected_weight:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    stride = expected_weight / max_bins
    target, selected = stride, []
    for i in range(len(midpoints)):
        if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
            selected.append(i)
            target += stride
    return midpoints[selected]


def encode_features(
    inputs: dict[str, int], rows: pa.Table | pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield each encoded feature. ``inputs`` maps columns to their one-hot width (0 if numeric)."""
    for name, n_indicators in inputs.items():
        values = rows[name].to_numpy()
        if n_indicators:
            yield from (
                values == category_idx for category_idx in range(1, n_indicators + 1)
            )
        else:
            yield values


def pack(
    inputs: dict[str, int],
    thresholds: Sequence[np.ndarray],
    n_parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's ``(part, *inputs, label)`` rows and yield one serialized row per block."""
    _freeze_gc()
    binned, dtype = [], _bin_dtype(thresholds)
    for batch in batches:
        (partition_ids, *_, labels), columns = batch.columns, encode_features(
            inputs, batch
        )
        bins = map(_assign_bins, thresholds, columns)
        binned.append(np.array([*bins, labels.to_numpy()], dtype))
    if binned:
        cells = np.hstack(binned)
        for block_idx, block in enumerate(
            np.array_split(cells, -(-cells.shape[1] // BLOCK_ROWS), 1)
        ):
            key = block_idx * n_parts + partition_ids[0].as_py()
            yield pa.record_batch({"key": [key], "cells": [block.tobytes()]})


def unpack(thresholds: Sequence[np.ndarray], packed: tuple[int, bytes]) -> Block:
    """Deserialize a block from a row produced by :func:`pack`."""
    cells = np.frombuffer(packed[1], _bin_dtype(thresholds)).reshape(
        len(thresholds) + 1, -1
    )
    return packed[0], cells[:-1], cells[-1]


def init_tree() -> np.ndarray:
    """Create a tree with a single open root node."""
    return _create_leaves(0, 1)


def node_values(tree: np.ndarray) -> np.ndarray:
    """Return each node's weighted mean target, or 0 if it has no sampled rows."""
    _, weight, target = tree["sums"].T
    return np.divide(target, weight, out=np.zeros(len(tree)), where=weight > 0)


def split(
    growth: Growth,
    tree: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Split each node to maximize variance reduction, or close it if no split has positive gain.

    ``sums`` holds the row count, weight and weighted target, each indexed by node, candidate in
    ``features`` and bin.
    """
    cum_sums = sums.cumsum(axis=-1)
    node_sums = cum_sums[:, :, 0, -1]
    left, right = (
        side.reshape(3, len(nodes), -1)
        for side in (cum_sums, cum_sums[..., -1:] - cum_sums)
    )
    split_idx, best, gains = _select_best_splits(_compute_gains(growth, left, right))
    child_sums = left[:, split_idx, best], right[:, split_idx, best]
    return _apply_splits(
        growth,
        tree,
        nodes,
        features,
        node_sums,
        _Splits(split_idx, best, gains, *child_sums),
    )


def _split_sparse(
    growth: Growth,
    tree: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Split nodes like :func:`split`, skipping empty bins, which dominate in deep nodes.

    ``counts`` is the unweighted output of :func:`compute_class_histograms`. An empty bin gives the
    same split as the previous bin and ties go to the first, so skipping it is safe.
    """
    negatives, positives = (
        counts[..., label].swapaxes(0, 1).ravel() for label in (0, 1)
    )
    nonempty_bins = np.flatnonzero((negatives | positives) > 0)
    cum_sums = np.zeros((3, len(nonempty_bins) + 1))
    cum_sums[2, 1:] = pick(positives, nonempty_bins).cumsum(dtype=np.int64)
    cum_sums[:2, 1:] = (
        pick(negatives, nonempty_bins).cumsum(dtype=np.int64) + cum_sums[2, 1:]
    )
    hist_idx = nonempty_bins // growth.n_bins
    boundary_sums = cum_sums[
        :, np.bincount(hist_idx + 1, minlength=features.size + 1).cumsum()
    ]
    left = cum_sums[:, 1:] - boundary_sums.take(hist_idx, axis=1)
    right = boundary_sums.take(hist_idx + 1, axis=1) - cum_sums[:, 1:]

    gains = np.zeros(len(positives))
    gains[nonempty_bins] = _compute_gains(growth, left, right)
    split_idx, best, gains = _select_best_splits(gains.reshape(len(nodes), -1))
    selected = nonempty_bins.searchsorted(
        split_idx * features.shape[1] * growth.n_bins + best
    )
    splits = _Splits(split_idx, best, gains, left[:, selected], right[:, selected])
    node_sums = np.diff(boundary_sums)[:, :: features.shape[1]]
    return _apply_splits(growth, tree, nodes, features, node_sums, splits)


class _Splits(NamedTuple):
    """Positive-gain splits: node positions, flat (candidate, bin) indices, gains and child sums."""

    gaining: np.ndarray
    best: np.ndarray
    falls: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _compute_gains(growth: Growth, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    weights = left[1] * right[1]
    is_valid = (np.minimum(left[0], right[0]) >= growth.min_leaf) & (weights > 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(
            is_valid, weights * (left[2] / left[1] - right[2] / right[1]) ** 2, 0
        )


def _select_best_splits(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    best = gains.argmax(axis=1)
    best_gains = gains[np.arange(len(gains)), best]
    split_idx = np.flatnonzero(best_gains > 0)
    return split_idx, best[split_idx], best_gains[split_idx]


def _apply_splits(
    growth: Growth,
    tree: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
    node_sums: np.ndarray,
    splits: _Splits,
) -> np.ndarray:
    parents = nodes[splits.gaining]
    children = _create_leaves(len(tree), 2 * len(parents))
    children["sums"][::2], children["sums"][1::2] = splits.left.T, splits.right.T
    children["depth"] = np.repeat(tree["depth"][parents] + 1, 2)
    has_enough_rows = children["sums"][:, 0] >= 2 * growth.min_leaf
    children["is_open"] = has_enough_rows & (children["depth"] < growth.max_depth)

    # Concatenate as bytes because NumPy copies structured arrays field by field.
    new_tree = np.concatenate([tree.view(np.uint8), children.view(np.uint8)]).view(
        NODE_DTYPE
    )
    new_tree["is_open"][nodes], new_tree["sums"][nodes] = False, node_sums.T
    new_tree["feature"][parents] = features[
        splits.gaining, splits.best // growth.n_bins
    ]
    new_tree["last_bin"][parents] = splits.best % growth.n_bins
    new_tree["left"][parents] = children["left"][::2]
    new_tree["gain"][parents] = splits.falls / node_sums[1, splits.gaining] ** 2
    return new_tree


def prune_tree(tree: np.ndarray, min_split: int) -> np.ndarray:
    """Return a copy of the tree in which nodes with fewer than ``min_split`` rows become leaves."""
    split_nodes = np.flatnonzero((tree["gain"] > 0) & (tree["sums"][:, 0] >= min_split))
    left = tree["left"][split_nodes]
    retained_nodes = np.sort(np.concatenate([[0], left, left + 1]))
    pruned = _create_leaves(0, len(retained_nodes))
    new_ids = retained_nodes.searchsorted(split_nodes)
    pruned[new_ids] = tree[split_nodes]
    pruned["left"][new_ids], pruned["is_open"] = (
        retained_nodes.searchsorted(left),
        False,
    )
    pruned["depth"], pruned["sums"] = (
        tree["depth"][retained_nodes],
        tree["sums"][retained_nodes],
    )
    return pruned


def compute_class_histograms(
    growth: Growth, trees: dict[int, np.ndarray], blocks: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's ID and the class histograms of its bootstrap sample of ``blocks``."""
    if not (blocks := list(blocks)):
        return
    max_nodes = min(
        NODES_PER_PASS, max(tree["is_open"].sum() for tree in trees.values())
    )
    for tree_ids in _batch_trees(trees, math.prod(_histogram_shape(growth, max_nodes))):
        histograms = {i: _Histograms(growth, i, trees[i]) for i in tree_ids}
        tops = _build_tops(
            [trees[tree_id] for tree_id in histograms], blocks[0][1].dtype
        )
        for block in blocks:
            cells = _cell_indices(growth, block)
            paths = compute_paths(tops, block[1])
            for tree_id, end_nodes, path in zip(
                histograms, tops.ends, paths, strict=True
            ):
                tree, (rows, sample_counts) = trees[tree_id], _bootstrap_sample(
                    growth, tree_id, block
                )
                node_ids = pick(end_nodes, pick(path, rows))
                node_ids = _descend(
                    tree, block[1], rows, node_ids, tree["depth"].max() - TOP_LEVELS
                )
                histograms[tree_id].add(cells, rows, sample_counts, node_ids)
        for tree_id, hist in histograms.items():
            yield tree_id, _downcast_counts(hist.counts)


def should_use_subtraction(growth: Growth, trees: dict[int, np.ndarray]) -> bool:
    """Return whether histogram subtraction is cheaper than direct counting and fits in memory."""
    max_nodes = max(tree["is_open"].sum() for tree in trees.values())
    return (
        len(_packed_offsets(growth)) <= 3 * growth.n_candidates
        and max_nodes <= NODES_PER_PASS
        and max_nodes * growth.n_features * growth.n_bins * 2 <= MAX_KEPT_CELLS
    )


def compute_smaller_child_histograms(
    growth: Growth, trees: dict[int, np.ndarray], blocks: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's ID and the bootstrap histograms needed for histogram subtraction.

    Only the open root, or the smaller node of each sibling pair with an open node, is counted.
    Histograms cover every column from :func:`pack_binary_features`, by value and class. When few
    nodes are open, adjacent columns share a joint histogram that is marginalized at the end.
    """
    if not (blocks := list(blocks)):
        return
    widths = _packed_widths(growth)
    max_nodes = max(tree["is_open"].sum() for tree in trees.values())
    is_joint = max_nodes <= MAX_JOINT_NODES
    column_groups = (
        joint_groups(widths)
        if is_joint
        else [[col_idx] for col_idx in range(len(widths))]
    )
    shapes = [[widths[col_idx] for col_idx in group] for group in column_groups]
    offsets = _downcast_counts(2 * np.cumsum([0, *map(math.prod, shapes)]))
    for tree_ids in _batch_trees(trees, max_nodes * int(offsets[-1]) // 2):
        tops = _build_tops([trees[tree_id] for tree_id in tree_ids], blocks[0][1].dtype)
        histograms = {
            i: _SmallerChildHistograms(trees[i], int(offsets[-1])) for i in tree_ids
        }
        for block in blocks:
            _, columns, labels = pack_binary_features(growth, block)
            columns = joint_values(widths, columns) if is_joint else columns
            cells = 2 * columns.astype(offsets.dtype) + labels + offsets[:-1, None]
            for tree_id, end_nodes, path in zip(
                histograms, tops.ends, compute_paths(tops, block[1]), strict=True
            ):
                histograms[tree_id].add(
                    block[1], cells, _draw_bits(growth, tree_id, block), end_nodes, path
                )
        for tree_id, hist in histograms.items():
            yield tree_id, _downcast_counts(
                _marginalize_histograms(hist.counts, shapes)
                if is_joint
                else hist.counts
            )


def extend_by_subtraction(
    growth: Growth,
    number: int,
    tree: np.ndarray,
    counts: np.ndarray,
    kept: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree like :func:`extend_tree`, using histogram subtraction for the larger children.

    ``counts`` comes from :func:`compute_smaller_child_histograms`, and ``kept`` holds the cached
    parent histograms (``None`` for the root). Returns the tree and the histograms to pass as
    ``kept`` at the next level.
    """
    nodes, features = _candidates(growth, number, tree)
    counts = counts.astype(np.int64)
    if kept is not None:
        _, smaller, larger = _get_sibling_pairs(tree)
        hist_idx = np.zeros(len(tree), np.intp)
        hist_idx[np.append(smaller, larger)] = np.arange(2 * len(smaller))
        counts = np.concatenate([counts, kept - counts])[hist_idx[nodes]]
    tree = extend_tree(
        growth,
        number,
        tree,
        _unpack_histograms(growth, counts)[features.T, range(len(nodes))],
    )
    return tree, _downcast_counts(
        counts[nodes.searchsorted(_get_sibling_pairs(tree)[0])]
    )


def extend_tree(
    growth: Growth, number: int, tree: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Grow a forest tree one step, using :func:`compute_class_histograms` summed over all blocks."""
    candidates = _candidates(growth, number, tree)
    if growth.class_weights == (1, 1):
        tree = _split_sparse(growth, tree, *candidates, counts)
    else:
        negatives, positives = np.ascontiguousarray(counts.transpose(3, 1, 0, 2), float)
        pos_weight = positives * growth.class_weights[1]
        sums = np.stack(
            [
                negatives + positives,
                negatives * growth.class_weights[0] + pos_weight,
                pos_weight,
            ]
        )
        tree = split(growth, tree, *candidates, sums)
    _, weight, target = tree["sums"].T
    tree["is_open"] &= (0 < target) & (target < weight)
    return tree


def grow_on_block(growth: Growth, block: Block, number: int) -> np.ndarray:
    """Train a complete forest tree on a single block that contains all training rows."""
    rows, sample_counts = _bootstrap_sample(growth, number, block)
    tree = init_tree()
    node_ids = np.zeros_like(rows)
    cells = _cell_indices(growth, block)
    while tree["is_open"].any():
        hist = _Histograms(growth, number, tree)
        hist.add(cells, rows, sample_counts, node_ids)
        tree = extend_tree(growth, number, tree, hist.counts)
        node_ids = _descend(tree, block[1], rows, node_ids, 1)
        is_open = tree["is_open"][node_ids]
        rows = rows[is_open]
        sample_counts = sample_counts[is_open]
        node_ids = node_ids[is_open]
    return tree


def pack_binary_features(growth: Growth, block: Block) -> Block:
    """Bit-pack a block's binary features into byte columns placed after the other features.

    Boosting scans each block hundreds of times, and packing lets it count eight features at once.
    """
    (key, bins, labels), (nonbinary, bit_groups) = block, _packing_layout(growth)
    packed = [
        sum(bins[f] * np.uint8(2**bit) for bit, f in enumerate(group))
        for group in bit_groups
    ]
    return key, np.array([*bins[nonbinary], *packed]), labels.copy()


def residual_sums(
    growth: Growth,
    tree: np.ndarray,
    nodes: Sequence[int],
    scored: Iterable[tuple[Block, np.ndarray | None]],
) -> Iterator[np.ndarray]:
    """Yield row counts and residual sums (in ``RESIDUAL_UNIT``) by node, feature and bin.

    ``scored`` pairs each block from :func:`pack_binary_features` with its margins (half the
    log-odds). If the margins are ``None``, the target is the label encoded as -1 or +1.
    """
    _freeze_gc()
    nonbinary, bit_groups = _packing_layout(growth)
    width = max(growth.n_bins, 256)
    histograms = np.zeros(
        (len(nodes), 2, len(nonbinary) + len(bit_groups), width), np.int64
    )
    for (_, columns, labels), margins in scored:
        masks = _get_leaf_membership(nonbinary, bit_groups, tree, columns)
        for node, hist in zip(nodes, histograms, strict=True):
            select_rows = (
                partial(pick, places=np.flatnonzero(masks[node]))
                if node
                else np.asarray
            )
            signs = (2 * select_rows(labels).astype(np.int8) - 1).astype(float)
            residuals = (
                signs
                if margins is None
                else _compute_residuals(signs, select_rows(margins))
            )
            hist += _build_residual_histograms(
                map(select_rows, columns), residuals, width
            )
    sums = np.zeros((len(nodes), 2, growth.n_features, growth.n_bins), np.int64)
    sums[:, :, nonbinary] = histograms[:, :, : len(nonbinary), : growth.n_bins]
    for col_idx, group in enumerate(bit_groups, len(nonbinary)):
        sums[:, :, group, :2] = np.tensordot(
            histograms[:, :, col_idx, :256], _HAS_BIT[: len(group)], (2, 1)
        )
    yield sums


def add_tree(
    growth: Growth,
    tree: np.ndarray,
    rate: float,
    scored: tuple[Block, np.ndarray | None],
) -> tuple[Block, np.ndarray]:
    """Add a boosted tree's predictions, scaled by ``rate``, to a bit-packed block's margins."""
    block, margins = scored
    leaf_ids = np.zeros(len(block[2]), np.min_scalar_type(len(tree)))
    for leaf, mask in _get_leaf_membership(
        *_packing_layout(growth), tree, block[1]
    ).items():
        leaf_ids += mask.view(np.uint8) * leaf_ids.dtype.type(leaf)
    updates = pick(rate * node_values(tree), leaf_ids)
    return block, updates if margins is None else margins + updates


def _freeze_gc() -> None:
    """Exclude this worker's existing objects, mostly imports, from garbage collection scans.

    Workers run a full collection after every task. With pandas and Arrow loaded, this takes longer
    than most of the short tasks in a large training job. Frozen objects are still freed by
    reference counting, and objects created later are collected as usual.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.freeze()


def _packing_layout(growth: Growth) -> tuple[list[int], list[list[int]]]:
    """Return the non-binary feature indices and the groups of binary features that share a byte."""
    nonbinary = [feature for feature, width in enumerate(growth.widths) if width > 2]
    binary = [feature for feature, width in enumerate(growth.widths) if width <= 2]
    return nonbinary, [binary[start : start + 8] for start in range(0, len(binary), 8)]


def _packed_widths(growth: Growth) -> list[int]:
    nonbinary, bit_groups = _packing_layout(growth)
    return [
        *(growth.widths[feature] for feature in nonbinary),
        *(2 ** len(group) for group in bit_groups),
    ]


def _packed_offsets(growth: Growth) -> np.ndarray:
    """Return each packed column's offset in a node's histogram, followed by the total cell count."""
    return _downcast_counts(2 * np.cumsum([0, *_packed_widths(growth)]))


def _marginalize_histograms(counts: np.ndarray, shapes: list[list[int]]) -> np.ndarray:
    """Reduce joint histograms to per-column histograms. ``shapes`` lists each group's widths."""
    offsets = 2 * np.cumsum([math.prod(shape) for shape in shapes])
    marginals = []
    for joint, shape in zip(
        np.split(counts, offsets[:-1], axis=1), shapes, strict=True
    ):
        for width in shape:
            joint = joint.reshape(len(counts), width, -1, 2)
            marginals.append(np.einsum("nvrc->nvc", joint).reshape(len(counts), -1))
            joint = joint.sum(axis=1, dtype=joint.dtype)
    return np.hstack(marginals)


def _unpack_histograms(growth: Growth, counts: np.ndarray) -> np.ndarray:
    """Convert packed-column histograms to counts indexed by feature, node, bin and class."""
    nonbinary, bit_groups = _packing_layout(growth)
    histograms = np.split(
        counts.reshape(len(counts), -1, 2), _packed_offsets(growth)[1:-1] // 2, axis=1
    )
    result = np.zeros((growth.n_features, len(counts), growth.n_bins, 2), np.int64)
    for feature, hist in zip(nonbinary, histograms[: len(nonbinary)], strict=True):
        result[feature, :, : hist.shape[1]] = hist
    for group, hist in zip(bit_groups, histograms[len(nonbinary) :], strict=True):
        for feature in reversed(group):
            halves = hist.reshape(len(counts), 2, -1, 2)
            result[feature, :, :2], hist = (
                halves.sum(axis=2),
                halves[:, 0] + halves[:, 1],
            )
    return result


def _get_sibling_pairs(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parents of open nodes, and each one's smaller and larger child by row count."""
    parents = np.flatnonzero(tree["left"] != np.arange(len(tree)))
    left = tree["left"][parents]
    has_open_child = tree["is_open"][left] | tree["is_open"][left + 1]
    parents = parents[has_open_child]
    left = left[has_open_child]
    is_left_larger = tree["sums"][left, 0] > tree["sums"][left + 1, 0]
    return parents, left + is_left_larger, left + ~is_left_larger


def _batch_trees(
    trees: dict[int, np.ndarray], cells_per_tree: int
) -> Iterator[list[int]]:
    tree_ids = list(trees)
    batch_size = max(1, CELLS_PER_PASS // cells_per_tree)
    return (
        tree_ids[start : start + batch_size]
        for start in range(0, len(tree_ids), batch_size)
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _get_leaf_membership(
    nonbinary: list[int],
    bit_groups: list[list[int]],
    tree: np.ndarray,
    columns: np.ndarray,
) -> dict[int, np.ndarray]:
    """Map each leaf to a boolean mask of the rows in a bit-packed block that reach it."""
    masks = {0: np.ones(columns.shape[1], bool)}
    binary = list(chain(*bit_groups))
    split_nodes = np.flatnonzero(tree["gain"])
    split_fields = (
        tree[name][split_nodes].tolist() for name in ("feature", "last_bin", "left")
    )
    for parent, feature, last_bin, left in zip(
        split_nodes.tolist(), *split_fields, strict=True
    ):
        if feature in nonbinary:
            goes_left = columns[nonbinary.index(feature)] <= last_bin
        else:
            byte_idx, bit = divmod(binary.index(feature), 8)
            goes_left = (columns[len(nonbinary) + byte_idx] & 2**bit) == 0
        masks[left] = masks[parent] & goes_left
        masks[left + 1] = masks.pop(parent) ^ masks[left]
    return masks


def _compute_residuals(signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Compute ``4 * sign / (1 + exp(2 * sign * margin))`` with a single array allocation."""
    values = signs * margins
    values *= 2
    np.exp(values, out=values)
    values += 1
    values *= 0.25
    return np.divide(signs, values, out=values)


def _build_residual_histograms(
    columns: Iterable[np.ndarray], residuals: np.ndarray, n_cells: int
) -> np.ndarray:
    """Sum counts and residuals per bin, paired as complex numbers so each column takes one pass."""
    pairs = np.ones(len(residuals), complex)
    histograms = []
    pairs.imag = residuals
    for column in columns:
        histograms.append(np.zeros(n_cells, complex))
        np.add.at(histograms[-1], column.astype(np.intp), pairs)
    return np.array(
        [np.real(histograms), np.rint(np.imag(histograms) / RESIDUAL_UNIT)], np.int64
    )


def _assign_bins(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of sorted thresholds below it. NaN sorts last."""
    if len(thresholds) > MAX_COMPARED_THRESHOLDS:
        return np.searchsorted(thresholds, values)
    bin_edges = thresholds[~np.isnan(thresholds)]
    return len(bin_edges) - (values <= bin_edges[:, None]).view(np.uint8).sum(
        axis=0, dtype=np.uint8
    )


def _bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _create_leaves(first: int, count: int) -> np.ndarray:
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["left"] = first + np.arange(count)
    leaves["last_bin"], leaves["is_open"] = np.iinfo(np.int32).max, True
    return leaves


def _create_rng(growth: Growth, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([*stream_key, growth.seed % 2**64])


def _bootstrap_sample(
    growth: Growth, number: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's in-bag row indices and sample counts. Recomputing is cheaper than caching."""
    bits = _draw_bits(growth, number, block)
    rows = np.flatnonzero(bits >= _IN_BAG_THRESHOLD)
    return rows, _bootstrap_counts(bits, rows)


def _draw_bits(growth: Growth, number: int, block: Block) -> np.ndarray:
    key, _, labels = block
    bits = _create_rng(growth, 0, number, key).bit_generator.random_raw(
        len(labels) // 4 + 1
    )
    return bits.view(np.uint16)[: len(labels)]


def _bootstrap_counts(bits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return pick(_POISSON_LOOKUP, pick(bits, rows)).astype(np.uint32)


def _candidates(
    growth: Growth, number: int, tree: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next batch of open nodes and sqrt(n_features) random candidate features for each."""
    nodes = np.flatnonzero(tree["is_open"])[:NODES_PER_PASS]
    order = (
        _create_rng(growth, 1, number, nodes[0])
        .random((len(nodes), growth.n_features))
        .argsort()
    )
    return nodes, order[:, : growth.n_candidates]


def _last_bins(tree: np.ndarray, kind: np.dtype) -> np.ndarray:
    return np.minimum(tree["last_bin"], np.int64(np.iinfo(kind).max)).astype(kind)


def _build_tops(trees: Sequence[np.ndarray], kind: np.dtype) -> TreeTops:
    def get_children(left: np.ndarray) -> np.ndarray:
        return np.column_stack([left, left + (left != np.arange(len(left)))])

    return build_tree_tops(
        (0, get_children(t["left"]), t["feature"], _last_bins(t, kind)) for t in trees
    )


def _descend(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray, steps: int
) -> np.ndarray:
    if steps <= 0:
        return nodes
    flat_bins = bins.ravel()
    offsets = tree["feature"].astype(np.intp) * bins.shape[1]
    last_bin = _last_bins(tree, bins.dtype)
    left = tree["left"].astype(np.intp)
    for _ in range(steps):
        goes_right = pick(flat_bins, pick(offsets, nodes) + rows) > pick(
            last_bin, nodes
        )
        nodes = pick(left, nodes)
        nodes += goes_right
    return nodes


def _cell_indices(growth: Growth, block: Block) -> np.ndarray:
    """Return the histogram cell index, ``2 * bin + label``, for each feature and row."""
    _, bins, labels = block
    return (
        2 * bins.astype(np.min_scalar_type(2 * growth.n_bins - 1), copy=False) + labels
    )


def _histogram_shape(growth: Growth, n_nodes: int) -> tuple[int, ...]:
    return growth.n_candidates, n_nodes + 1, growth.n_bins, 2


class _Histograms:
    """Accumulates a tree's bootstrap ``counts`` by candidate feature, open node, bin and class.

    Rows outside the current batch of open nodes go to a dummy slot that ``counts`` excludes.
    """

    def __init__(self, growth: Growth, number: int, tree: np.ndarray) -> None:
        nodes, features = _candidates(growth, number, tree)
        self._slot_of = np.full(len(tree), len(nodes))
        self._slot_of[nodes] = np.arange(len(nodes))
        self._features = np.vstack([features, features[:1]]).T
        self._slots = np.zeros(_histogram_shape(growth, len(nodes)), np.uint32)
        self.counts = self._slots[:, :-1]

    def add(
        self,
        cells: np.ndarray,
        rows: np.ndarray,
        sample_counts: np.ndarray,
        node_ids: np.ndarray,
    ) -> None:
        """Add sampled ``rows`` to their nodes' histograms, given a block's :func:`_cell_indices`."""
        slots = pick(self._slot_of, node_ids)
        offsets = slots * self._slots[0, 0].size
        indices = np.empty_like(slots)
        for hist, features in zip(self._slots, self._features, strict=True):
            (features * cells.shape[1]).take(slots, out=indices, mode="wrap")
            indices += rows
            indices[:] = pick(cells.ravel(), indices)
            indices += offsets
            np.add.at(hist.ravel(), indices, sample_counts)


class _SmallerChildHistograms:
    """A tree's bootstrap ``counts`` by node and cell, for :func:`compute_smaller_child_histograms`."""

    def __init__(self, tree: np.ndarray, n_cells: int) -> None:
        nodes = _get_sibling_pairs(tree)[1] if len(tree) > 1 else [0]
        self._first_cell = np.full(len(tree), -1)
        self._first_cell[nodes] = np.arange(len(nodes)) * n_cells
        self._may_count = (self._first_cell >= 0) | (
            tree["left"] != np.arange(len(tree))
        )
        self._tree = tree
        self._steps = tree["depth"].max() - TOP_LEVELS
        self.counts = np.zeros((len(nodes), n_cells), np.uint32)

    def add(
        self,
        bins: np.ndarray,
        cells: np.ndarray,
        bits: np.ndarray,
        end_nodes: np.ndarray,
        path: np.ndarray,
    ) -> None:
        """Add a block's in-bag rows. Each row's ``path`` through the top levels indexes ``end_nodes``."""
        rows = np.flatnonzero(
            pick(self._may_count[end_nodes], path) & (bits >= _IN_BAG_THRESHOLD)
        )
        if self._steps > 0:
            node_ids = _descend(
                self._tree, bins, rows, pick(end_nodes, pick(path, rows)), self._steps
            )
            offsets = pick(self._first_cell, node_ids)
            selected = np.flatnonzero(offsets >= 0)
            rows = pick(rows, selected)
            offsets = pick(offsets, selected)
        else:
            offsets = pick(self._first_cell[end_nodes], pick(path, rows))
        sample_counts = _bootstrap_counts(bits, rows)
        for column in cells:
            np.add.at(self.counts.ravel(), offsets + pick(column, rows), sample_counts)
