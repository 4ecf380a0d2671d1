"""Bit-parallel traversal of the upper levels of a tree ensemble, 64 rows per machine word.

Trees fitted on binned features share a few hundred distinct splits. Each is evaluated once per
batch and stored as one bit per row, so a level costs a few bitwise operations per node instead of
several lookups per row. Large batches traverse the wider levels below with one lookup per feature
group (QuickScorer, Lucchese et al. 2015). Like ``tree_math``, this module is pickled by value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Deeper levels have so many nodes that per-row lookups are cheaper. A path also fits in one byte.
TOP_LEVELS = 8

# Depth at which bitmasks take over, and the levels they cover (64 exits, one machine word).
LEVELS_ABOVE_MASKS = 4
MASKED_LEVELS = 6
# Adjacent features are combined into one lookup key, up to this cardinality.
MAX_JOINT_VALUES = 1_024
# With more lookup keys per row than this, node-by-node traversal is cheaper.
MAX_LOOKUPS = 12

# Root index, then per-node children, feature and threshold. A leaf's children point to itself.
Tree = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class TreeTops(NamedTuple):
    """The distinct splits in the upper levels of a set of trees.

    For each tree, ``tests`` holds the split ids of a perfect binary tree in level order, and ``ends``
    holds the node that each path leads to. A path has one bit per level, set for a right branch.
    """

    features: np.ndarray
    thresholds: np.ndarray
    tests: list[np.ndarray]
    ends: list[np.ndarray]


class ExitMasks(NamedTuple):
    """Bitmask lookup tables for the levels below a tree's top.

    ``ends`` holds the exit nodes, ``n_exits`` per path. For each of the :func:`joint_groups`, a
    table maps (path, lookup key) to a bitmask of reachable exits. A row takes the leftmost exit
    that none of its features rules out.
    """

    tables: list[np.ndarray]
    ends: np.ndarray
    n_exits: int


def build_tree_tops(trees: Iterable[Tree], levels: int = TOP_LEVELS) -> TreeTops:
    """Extract the first ``levels`` levels of one or more trees, or all levels of a shallower tree."""
    features, thresholds, end_nodes = [], [], []
    for root, children, feature, threshold in trees:
        upper_nodes = np.empty(0, np.intp)
        level = np.array([root])
        while len(level) < 2 ** levels and (children[level, 0] != level).any():
            upper_nodes = np.append(upper_nodes, level)
            level = children[level].T.ravel()
        features.append(feature[upper_nodes])
        thresholds.append(threshold[upper_nodes])
        end_nodes.append(level.astype(np.intp))
    offsets = np.cumsum([len(tree_features) for tree_features in features])[:-1]
    *distinct_splits, split_ids = deduplicate_splits(
        np.concatenate(features), np.concatenate(thresholds)
    )
    return TreeTops(*distinct_splits, np.split(split_ids, offsets), end_nodes)


def deduplicate_splits(
    features: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the features and thresholds of the sorted distinct splits, and the inverse indices."""
    keys = (
        features.astype(np.int64) * len(features)
        + np.unique(thresholds, return_inverse=True)[1]
    )
    _, first_indices, split_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    return features[first_indices], thresholds[first_indices], split_ids


def compute_paths(tops: TreeTops, columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row's path, one array per tree. ``columns`` has shape (n_features, n_rows)."""
    n_rows = columns.shape[1]
    split_bitsets = np.zeros((len(tops.features), -(-n_rows // 64)), np.uint64)
    for bitset, feature, threshold in zip(
        split_bitsets, tops.features, tops.thresholds, strict=True
    ):
        bitset.view(np.uint8)[: -(-n_rows // 8)] = np.packbits(
            columns[feature] > threshold
        )
    node_bitsets = np.empty(
        (max(map(len, tops.ends)), split_bitsets.shape[1]), np.uint64
    )
    for split_ids in tops.tests:
        node_bitsets[0], path = ~np.uint64(0), np.zeros(n_rows, np.uint8)
        for width in (2**level for level in range(len(split_ids).bit_length())):
            left = node_bitsets[:width]
            right = node_bitsets[width : 2 * width]
            split_bitsets.take(
                split_ids[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap"
            )
            right &= left
            if 2 * width < len(split_ids):
                left ^= right
            branch_bits = np.bitwise_or.reduce(right).view(np.uint8)
            path += np.unpackbits(branch_bits, count=n_rows) * np.uint8(width)
        yield path


def joint_groups(bin_counts: Sequence[int]) -> list[list[int]]:
    """Group adjacent features that can share a lookup key, given each feature's number of bins."""
    groups, cardinality = [], 1
    for feature, n_bins in enumerate(bin_counts):
        if not groups or cardinality * n_bins > MAX_JOINT_VALUES:
            groups, cardinality = [*groups, []], 1
        groups[-1].append(feature)
        cardinality *= n_bins
    return groups


def joint_values(bin_counts: Sequence[int], bins: np.ndarray) -> np.ndarray:
    """Encode each row's bins as one mixed-radix lookup key for each of the :func:`joint_groups`."""
    groups = joint_groups(bin_counts)
    lookup_keys = np.zeros(
        (len(groups), bins.shape[1]), np.promote_types(bins.dtype, np.uint16)
    )
    for group_keys, group in zip(lookup_keys, groups, strict=True):
        group_keys += bins[group[0]]
        for feature in group[1:]:
            group_keys *= bin_counts[feature]
            group_keys += bins[feature]
    return lookup_keys


def should_use_masks(bin_counts: Sequence[int]) -> bool:
    """Return whether features with these bin counts need only a few small lookup tables."""
    return (
        0 < len(joint_groups(bin_counts)) <= MAX_LOOKUPS
        and max(bin_counts) <= MAX_JOINT_VALUES
    )


def build_exit_masks(
    end_nodes: np.ndarray,
    children: np.ndarray,
    feature: np.ndarray,
    last_bin: np.ndarray,
    bin_counts: Sequence[int],
) -> ExitMasks:
    """Build the bitmask tables for the levels below a tree top's ``end_nodes``.

    Bins above a node's ``last_bin`` rule out the exits in its left subtree.
    """
    levels = [end_nodes[:, None]]
    while (
        len(levels) <= MASKED_LEVELS and (children[levels[-1], 0] != levels[-1]).any()
    ):
        levels.append(children[levels[-1]].reshape(len(end_nodes), -1))
    n_exits = levels[-1].shape[1]
    mask_type = np.min_scalar_type(2**n_exits - 1).type
    reachable = np.full(
        (len(bin_counts), len(end_nodes), max(bin_counts)), ~mask_type(0)
    )
    for level in levels[:-1]:
        path, position = np.nonzero(children[level, 0] != level)
        nodes = level[path, position]
        exits_per_node = n_exits // level.shape[1]
        left_exits = mask_type(2 ** (exits_per_node // 2) - 1) << (
            position * exits_per_node
        ).astype(mask_type)
        np.bitwise_and.at(
            reachable, (feature[nodes], path, last_bin[nodes] + 1), ~left_exits
        )
    reachable = np.bitwise_and.accumulate(reachable, axis=2)
    tables = []
    for group in joint_groups(bin_counts):
        table = np.full((len(end_nodes), 1), ~mask_type(0))
        for feature_index in reversed(group):
            table = (
                reachable[feature_index, :, : bin_counts[feature_index], None]
                & table[:, None]
            )
            table = table.reshape(len(end_nodes), -1)
        tables.append(table)
    return ExitMasks(tables, levels[-1].ravel().astype(np.intp), n_exits)


def find_exit_indices(
    masks: ExitMasks, values: np.ndarray, path: np.ndarray
) -> np.ndarray:
    """Return each row's index into ``masks.ends``, given its :func:`joint_values` and its path."""
    path = path.astype(np.uint16)
    reachable = ~masks.tables[0].dtype.type(0)
    for table, group_keys in zip(masks.tables, values, strict=True):
        reachable &= pick(table.ravel(), path * table.shape[1] + group_keys)
    reachable ^= reachable - 1
    return path * masks.n_exits + (np.bitwise_count(reachable) - 1)


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds; ``wrap`` is NumPy's fastest ``take`` mode."""
    return values.take(places, mode="wrap")
