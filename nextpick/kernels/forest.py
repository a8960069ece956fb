"""Small random forest regressors, one per viewer.

MLlib fits one forest per Spark job, which doesn't scale to millions of viewers. This module trains
all trees of a forest together, level by level, following MLlib: bootstrap sampling, a third of the
features per node, splits that maximize variance reduction, and categories ordered by mean rating.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextpick.kernels.arrays import mix64
from nextpick.kernels.batches import (
    Batches,
    run_bounds,
    runs,
    concat_columns,
    to_matrix,
)

_MIN_GAIN = 1e-9
_MOVIES_PER_STEP = 4096


class _TreeLevel(NamedTuple):
    """The nodes of all trees at one depth. A node's children are ``child`` and ``child`` + 1."""

    value: np.ndarray
    child: np.ndarray
    dimension: np.ndarray
    threshold: np.ndarray
    category_means: np.ndarray


def predict_per_viewer(
    trees: int,
    depth: int,
    max_categories: int,
    movies: pa.RecordBatch,
    batches: Batches,
) -> Batches:
    """Train each shard (``lot``) of a viewer's trees and yield its partial prediction per movie."""
    movie_vectors = to_matrix(movies["vector"])
    chunks = np.array_split(
        movie_vectors, math.ceil(len(movie_vectors) / _MOVIES_PER_STEP)
    )
    movie_metadata = movies.drop_columns(["vector"])
    for _, shard_batches in runs(batches, "lot"):
        shard = pa.concat_batches(list(shard_batches))
        first_tree, num_shards, seed = (
            shard[name][0].as_py() for name in ("first_tree", "lots", "seed")
        )
        vectors = to_matrix(shard["vector"])
        ratings = np.asarray(shard["rating"])
        copies = np.asarray(shard["copies"])
        order = np.lexsort([*vectors.T, ratings, copies])
        examples = vectors[order], ratings[order], copies[order]
        forest = Forest(
            *examples, range(first_tree, trees, num_shards), depth, max_categories, seed
        )
        partial_preds = (
            np.concatenate([forest.predict(chunk) for chunk in chunks])
            * forest.trees
            / trees
        )
        viewer_ids = shard.select(["viewer_id"]).take(np.zeros(len(movie_vectors), int))
        yield concat_columns(viewer_ids, movie_metadata, prediction=partial_preds)


class Forest:
    """A random forest fitted to deduplicated examples, with ``copies`` as frequency weights.

    ``trees`` lists the ids of the trees to train. Each tree depends only on the examples, the seed
    and its id, not on which other trees are trained with it.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        ratings: np.ndarray,
        copies: np.ndarray,
        trees: Sequence[int],
        depth: int,
        max_categories: int,
        seed: int,
    ):
        self.trees = len(trees)
        self.max_categories = max_categories
        self.values = [np.unique(column) for column in vectors.T]
        self.is_categorical = np.array(
            [len(values) <= max_categories for values in self.values]
        )
        self.levels: list[_TreeLevel] = []

        seeds = mix64(mix64(np.array([seed])) + np.array(trees, np.uint64))
        num_samples = copies.sum()
        probs = copies / copies.sum()
        bootstrap_counts = np.array(
            [np.random.default_rng(s).multinomial(num_samples, probs) for s in seeds]
        )
        nodes, rows = np.nonzero(bootstrap_counts)
        weights = bootstrap_counts[nodes, rows].astype(float)
        features = self._encode(vectors)
        while len(rows):
            can_split = len(self.levels) < depth
            level = self._split(
                nodes, features[rows], ratings[rows], weights, can_split, seeds
            )
            self.levels.append(level)
            seeds = mix64(
                ~seeds[level.child >= 0, None] + np.arange(2, dtype=np.uint64)
            ).ravel()
            nodes, is_active = self._step(level, nodes, features, rows)
            rows = rows[is_active]
            weights = weights[is_active]

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        features = self._encode(vectors)
        nodes, rows = np.divmod(np.arange(self.trees * len(vectors)), len(vectors))
        totals = np.zeros(len(vectors))
        for level in self.levels:
            values = level.value[nodes]
            nodes, is_active = self._step(level, nodes, features, rows)
            totals += np.bincount(rows[~is_active], values[~is_active], len(vectors))
            rows = rows[is_active]
        return totals / self.trees

    def _encode(self, vectors: np.ndarray) -> np.ndarray:
        """Ordinal-encode categorical features, mapping unseen categories to ``max_categories``."""
        features = vectors.copy()
        for dimension in np.flatnonzero(self.is_categorical):
            matches = vectors[:, dimension, None] == self.values[dimension]
            codes = np.where(
                matches.any(axis=1), matches.argmax(axis=1), self.max_categories
            )
            features[:, dimension] = codes
        return features

    def _keys(
        self,
        values: np.ndarray,
        nodes: np.ndarray,
        dimensions: np.ndarray,
        means: np.ndarray,
    ) -> np.ndarray:
        """Return split keys: the feature value if continuous, else the category's per-node mean."""
        is_categorical = self.is_categorical[dimensions]
        values[is_categorical] = means[
            nodes[is_categorical], values[is_categorical].astype(int)
        ]
        return values

    def _step(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        features: np.ndarray,
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node for each row not yet at a leaf, and a mask of those rows."""
        is_active = level.child[nodes] >= 0
        nodes = nodes[is_active]
        dimensions = level.dimension[nodes]
        values = features[rows[is_active], dimensions]
        keys = self._keys(values, nodes, dimensions, level.category_means)
        return level.child[nodes] + (keys > level.threshold[nodes]), is_active

    def _split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        ratings: np.ndarray,
        weights: np.ndarray,
        can_split: bool,
        seeds: np.ndarray,
    ) -> _TreeLevel:
        """Compute the mean rating and best split, if any, for every node in a level."""
        node_sizes = np.bincount(nodes, weights)
        node_means = np.bincount(nodes, weights * ratings) / node_sizes
        residuals = weights * (ratings - node_means[nodes])
        num_nodes = len(node_sizes)
        num_features = features.shape[1]
        num_codes = self.max_categories + 1
        best_gain = np.full(num_nodes, _MIN_GAIN)
        level = _TreeLevel(
            node_means,
            child=np.full(num_nodes, -1),
            dimension=np.zeros(num_nodes, int),
            threshold=np.zeros(num_nodes),
            category_means=np.zeros((num_nodes, num_codes)),
        )
        max_features = math.ceil(num_features / 3) if can_split else 0
        feature_hashes = mix64(
            seeds + np.arange(num_features, dtype=np.uint64)[:, None]
        )
        for candidate_dims in feature_hashes.argsort(axis=0)[:max_features]:
            dimensions = candidate_dims[nodes]
            values = features[np.arange(len(nodes)), dimensions]
            bins = nodes * num_codes + np.where(
                self.is_categorical[dimensions], values, 0
            ).astype(int)
            sums, counts = (
                np.bincount(bins, x, num_nodes * num_codes)
                for x in (residuals, weights)
            )
            means = (sums / np.maximum(counts, 1)).reshape(num_nodes, num_codes)
            keys = self._keys(values, nodes, dimensions, means)
            gain, threshold = _find_best_splits(
                nodes, keys, weights, residuals, node_sizes
            )
            is_better = gain > best_gain
            best_gain[is_better] = gain[is_better]
            level.dimension[is_better] = candidate_dims[is_better]
            level.threshold[is_better] = threshold[is_better]
            level.category_means[is_better] = means[is_better]
        split_nodes = np.flatnonzero(best_gain > _MIN_GAIN)
        level.child[split_nodes] = 2 * np.arange(len(split_nodes))
        return level


def _find_best_splits(
    nodes: np.ndarray,
    keys: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    node_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared-error reduction and threshold of each node's best split on ``keys``."""
    order = np.lexsort((keys, nodes))
    nodes, keys = nodes[order], keys[order]
    n_left = np.cumsum(weights[order]) - (np.cumsum(node_sizes) - node_sizes)[nodes]
    n_right = node_sizes[nodes] - n_left
    next_keys = np.append(keys[1:], keys[-1])
    # Each node's residuals sum to zero, so the cumulative sum resets at node boundaries.
    gains = (
        np.cumsum(residuals[order]) ** 2
        * node_sizes[nodes]
        / (n_left * np.maximum(n_right, 1))
    )
    gains[(n_right == 0) | (next_keys == keys)] = 0
    # Round to float32 so floating-point error accumulated from earlier nodes doesn't break ties.
    gains = gains.astype(np.float32)
    starts = run_bounds(nodes)[:-1]
    best_gain = np.maximum.reduceat(gains, starts)
    split_idx = np.maximum.reduceat(
        np.where(gains == best_gain[nodes], np.arange(len(nodes)), 0), starts
    )
    midpoints = (keys[split_idx] + next_keys[split_idx]) / 2
    return best_gain, np.where(
        midpoints < next_keys[split_idx], midpoints, keys[split_idx]
    )
