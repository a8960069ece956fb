"""Training and inference for a classifier chain of sparse logistic regressions on word features."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sorted_unique,
)
from nextpick.kernels.batches import Batches, to_matrix, to_vectors
from nextpick.llm.kernels.words import (
    ALPHANUMERIC,
    hash_words,
    slice_bounds,
    slice_batches,
    split_words,
)

_SLICE_BYTES = 1024 * 1024
_STEM_BYTES = (4, 6)
_SWEEPS = 40
# Most weights stay zero, so zero weights are only revisited at this sweep interval.
_FULL_SWEEP_EVERY = 8
# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83
_RIDGE = 0.01


class CategoryClassifier(NamedTuple):
    """One category's model, with ``weights`` for ``features`` and ``earlier`` for chain inputs."""

    features: Sequence[int]
    weights: Sequence[float]
    earlier: Sequence[float]
    intercept: float

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, previous_probs: np.ndarray
    ):
        """Predict a probability for each row of ``previous_probs``, given (row, feature) pairs."""
        indices = pc.index_in(pa.array(features), pa.array(self.features, pa.int32()))
        weights = np.asarray(self.weights, float)[np.asarray(indices.drop_null())]
        scores = np.bincount(
            rows[np.asarray(indices.is_valid())], weights, len(previous_probs)
        )
        return _sigmoid(
            scores + previous_probs @ np.asarray(self.earlier, float) + self.intercept
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of each distinct word and word stem in each text.

    Three extra features encode the text's binned length, unique-word ratio and alphanumeric ratio.
    """
    words = split_words(texts, ALPHANUMERIC)
    rows, word_ids = np.divmod(
        sorted_unique(offsets_to_segment_ids(words.offsets) << 32 | words.ids), 1 << 32
    )
    stems = (pc.binary_slice(words.vocabulary, 0, length) for length in _STEM_BYTES)
    entries = [
        rows << 32 | (hash_words(forms) >> 32).view(np.int64)[word_ids]
        for forms in (words.vocabulary, *stems)
    ]
    n_words = np.diff(words.offsets) + 1
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    text_stats = (
        2 * np.log2(n_words),
        10 * np.bincount(rows, None, len(texts)) / n_words,
        20 * word_bytes / (np.asarray(pc.binary_length(texts).fill_null(0)) + 1),
    )
    for stat_index, stat in enumerate(text_stats):
        entries.append(
            np.arange(len(texts)) << 32 | stat_index << 8 | stat.astype(np.int64)
        )
    entries = sorted_unique(np.concatenate(entries))
    return (entries >> 32).astype(np.int32), entries.astype(np.int32)


def predict_chain_probabilities(
    classifiers: Sequence[CategoryClassifier], texts: pa.Array
) -> pa.Array:
    """Return each text's category probabilities in chain order."""
    results = [np.zeros((0, len(classifiers)))]
    for start, end in slice_bounds(texts, _SLICE_BYTES):
        entries = extract_text_features(texts[start:end])
        probs = np.zeros((end - start, 0))
        for classifier in classifiers:
            probs = np.column_stack([probs, classifier.probabilities(*entries, probs)])
        results.append(probs)
    return to_vectors(np.concatenate(results))


def fit_chain(
    folds: int, max_features: int, penalty: float, batches: Batches
) -> Batches:
    """Fit one ``CategoryClassifier`` per entry of ``labels`` (0, 1 or NaN) on all the task's rows.

    Each classifier is trained on out-of-fold probabilities from the previous ones, so its weights
    reflect how well those predictions generalize to unseen texts.
    """
    examples = [
        _extract_examples(batch) for batch in slice_batches(batches, _SLICE_BYTES)
    ]
    if not examples:
        return
    counts, features, labels = map(np.concatenate, zip(*examples))
    examples.clear()
    features = pa.array(features).dictionary_encode()
    rows = np.arange(len(labels), dtype=np.min_scalar_type(len(labels))).repeat(counts)
    columns = np.asarray(features.indices)
    fold_ids = np.arange(len(labels)) % folds

    previous_probs = np.zeros((len(labels), 0))
    for label_index, targets in enumerate(labels.T):
        classifier = _fit_category_classifier(
            rows, columns, previous_probs, targets, max_features, penalty
        )
        classifier = classifier._replace(
            features=np.asarray(features.dictionary)[classifier.features]
        )
        yield pa.RecordBatch.from_pylist([classifier._asdict()])
        if label_index + 1 < labels.shape[1]:
            out_of_fold = np.zeros(len(labels))
            for held_out in fold_ids == np.arange(folds)[:, None]:
                train_targets = np.where(held_out, np.nan, targets)
                fold_model = _fit_category_classifier(
                    rows, columns, previous_probs, train_targets, max_features, penalty
                )
                out_of_fold[held_out] = fold_model.probabilities(
                    rows, columns, previous_probs
                )[held_out]
            previous_probs = np.column_stack([previous_probs, out_of_fold])


def _extract_examples(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row feature counts, the flattened features and the label matrix."""
    rows, features = extract_text_features(batch["text"])
    return np.bincount(rows), features, to_matrix(batch["labels"]).copy()


def _fit_category_classifier(
    rows: np.ndarray,
    columns: np.ndarray,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    max_features: int,
    penalty: float,
) -> CategoryClassifier:
    """Fit a lasso logistic regression on the labelled rows using coordinate descent.

    A feature's penalty is inversely proportional to its absolute log odds ratio, so a rare slur is
    penalized less than a common word that merely co-occurs with one.
    """
    if not (targets == 1).any():
        return CategoryClassifier(
            np.zeros(0, int), np.zeros(0), np.zeros(previous_probs.shape[1]), -np.inf
        )
    selected, log_odds = _select_features(rows, columns, targets, max_features)
    has_label = ~np.isnan(targets)
    entries = np.flatnonzero(np.isin(columns, selected, kind="table") & has_label[rows])
    entries = entries[columns[entries].argsort(kind="stable")]
    bounds = np.append(columns[entries].searchsorted(selected), len(entries))
    train_rows = np.flatnonzero(has_label)
    terms = [
        (train_rows, 1.0, 0.0),
        *((train_rows, values[train_rows], penalty) for values in previous_probs.T),
    ]
    for (start, end), log_odds_ratio in zip(pairwise(bounds), log_odds):
        terms.append((rows[entries[start:end]], 1.0, penalty / abs(log_odds_ratio)))

    weights = np.zeros(len(terms))
    margins = np.zeros(len(targets))
    for sweep in range(_SWEEPS):
        for term in np.flatnonzero((weights != 0) | (sweep % _FULL_SWEEP_EVERY == 0)):
            term_rows, values, l1_penalty = terms[term]
            probs = _sigmoid(margins[term_rows])
            gradient = (values * (probs - targets[term_rows])).sum() + _RIDGE * weights[
                term
            ]
            hessian = (values**2 * probs * (1 - probs)).sum() + _RIDGE
            newton_weight = weights[term] - gradient / hessian
            thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - l1_penalty / hessian, 0
            )
            step = min(max(thresholded - weights[term], -1), 1)
            weights[term] += step
            margins[term_rows] += step * values
    intercept, chain_weights, feature_weights = np.split(
        weights, [1, 1 + previous_probs.shape[1]]
    )
    return CategoryClassifier(
        selected[feature_weights != 0],
        feature_weights[feature_weights != 0],
        chain_weights,
        intercept[0],
    )


def _select_features(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns most associated with the target by G-test, and their log odds ratios."""
    class_masks = [targets == label for label in (0, 1)]
    class_counts = np.zeros((2, columns.max() + 1), np.int64)
    for counts, class_mask in zip(class_counts, class_masks):
        np.add.at(counts, columns[class_mask[rows]], 1)
    candidates = np.flatnonzero(class_counts.sum(axis=0) > 1)
    class_counts = class_counts[:, candidates]
    observed = (
        np.array([class_counts, np.sum(class_masks, axis=1)[:, None] - class_counts])
        + 1e-9
    )
    expected = (
        observed.sum(axis=0) * observed.sum(axis=1)[:, None] / observed.sum(axis=(0, 1))
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    selected = np.sort((-g_statistic).argsort(kind="stable")[:max_features])
    selected = selected[g_statistic[selected] > _G_TEST_THRESHOLD]
    log_counts = np.log(observed[..., selected] + 0.5)
    return (
        candidates[selected],
        log_counts[0, 1] - log_counts[0, 0] - log_counts[1, 1] + log_counts[1, 0],
    )
