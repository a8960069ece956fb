"""Skip-gram with negative sampling (Mikolov et al., 2013), trained one corpus shard at a time.

Tokens are processed in shuffled mini-batches. Each token predicts its context words, weighted by
proximity, against negative samples shared across the batch. AdaGrad adapts the learning rate per
word, which keeps frequent words stable even though they get many updates per batch.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.kernels.arrays import mix64
from nextpick.kernels.batches import (
    Batches,
    runs,
    concat_columns,
    to_matrix,
    to_vectors,
)

_TOKENS_PER_STEP = 512
_NEGATIVES_PER_PAIR = 5
_NOISE_WORDS_PER_STEP = 64
_NOISE_POWER = 0.75
_LEARNING_RATE = 0.2


class TrainingSettings(NamedTuple):
    dimensions: int
    window: int
    passes: int
    seed: int


class _EmbeddingTable:
    """Word vectors and their accumulated squared gradients for AdaGrad."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.squares = np.ones(len(values))

    def ascend(self, word_ids: np.ndarray, gradients: np.ndarray) -> None:
        word_ids, inverse = np.unique(word_ids, return_inverse=True)
        grad_sums = np.column_stack(
            [np.bincount(inverse, column) for column in gradients.T]
        )
        self.squares[word_ids] += (grad_sums**2).mean(axis=1)
        self.values[word_ids] += (
            _LEARNING_RATE * grad_sums / np.sqrt(self.squares[word_ids, None])
        )


def train_shards(training: TrainingSettings, start, batches: Batches) -> Batches:
    """Train each ``shard`` and yield ``word``, ``occurrences``, ``embedding`` and ``context``.

    ``start`` is None or a broadcast batch of those columns to warm-start from. Words it does not
    cover are initialized from their hash.
    """
    for shard, shard_batches in runs(batches, "shard"):
        token_lists = pa.concat_batches(list(shard_batches))["tokens"]
        encoded = token_lists.flatten().dictionary_encode()
        tokens = np.asarray(encoded.indices)
        words = encoded.dictionary
        matrices = dict(zip(("embedding", "context"), _init_vectors(words, training)))
        if start is not None:
            prior_idx = np.asarray(
                pc.index_in(words, start.value["word"]).fill_null(-1)
            )
            for name, values in matrices.items():
                values[prior_idx >= 0] = to_matrix(start.value[name])[
                    prior_idx[prior_idx >= 0]
                ]
        doc_idx = np.asarray(token_lists.value_parent_indices())
        rng = np.random.default_rng([training.seed % 2**64, shard])
        _train(*map(_EmbeddingTable, matrices.values()), tokens, doc_idx, training, rng)
        vectors = {name: to_vectors(values) for name, values in matrices.items()}
        yield concat_columns(word=words, occurrences=np.bincount(tokens), **vectors)


def _init_vectors(words: pa.Array, training: TrainingSettings) -> np.ndarray:
    """Initialize near-zero embedding and context vectors from only the word and the seed."""
    salted = (f"{training.seed} {word}".encode() for word in words.to_pylist())
    hashes = np.frombuffer(
        b"".join(hashlib.sha256(word).digest()[:8] for word in salted), "<u8"
    )
    offsets = np.arange(2 * training.dimensions, dtype=np.uint64).reshape(2, 1, -1)
    return (mix64(hashes[:, None] + offsets) / 2**64 - 0.5) / training.dimensions


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _train(
    embeddings: _EmbeddingTable,
    contexts: _EmbeddingTable,
    tokens: np.ndarray,
    doc_idx: np.ndarray,
    training: TrainingSettings,
    rng: np.random.Generator,
) -> None:
    distances = np.arange(1, training.window + 1)
    offsets = np.append(distances, -distances)
    offset_weights = np.tile(distances[::-1] / training.window, 2)
    noise_cum_weights = (np.bincount(tokens) ** _NOISE_POWER).cumsum()
    for _ in range(training.passes):
        order = rng.permutation(len(tokens))
        for center_pos in np.split(
            order, range(_TOKENS_PER_STEP, len(order), _TOKENS_PER_STEP)
        ):
            context_pos = center_pos[:, None] + offsets
            clipped_pos = context_pos.clip(0, len(tokens) - 1)
            weights = (
                offset_weights
                * (context_pos == clipped_pos)
                * (doc_idx[clipped_pos] == doc_idx[center_pos, None])
            )
            draws = rng.uniform(0, noise_cum_weights[-1], _NOISE_WORDS_PER_STEP)
            context_ids = tokens[clipped_pos]
            noise_ids = noise_cum_weights.searchsorted(draws)

            center_vecs = embeddings.values[tokens[center_pos]]
            context_vecs = contexts.values.take(context_ids, axis=0)
            noise_vecs = contexts.values[noise_ids]
            context_error = weights * _sigmoid(
                -np.einsum("td,tnd->tn", center_vecs, context_vecs)
            )
            noise_error = _sigmoid(center_vecs @ noise_vecs.T) * weights.sum(
                axis=1, keepdims=True
            )
            noise_error *= _NEGATIVES_PER_PAIR / _NOISE_WORDS_PER_STEP
            embeddings.ascend(
                tokens[center_pos],
                np.einsum("tn,tnd->td", context_error, context_vecs)
                - noise_error @ noise_vecs,
            )
            pairs = np.nonzero(weights)
            gradients = np.vstack(
                [
                    context_error[pairs][:, None] * center_vecs[pairs[0]],
                    -noise_error.T @ center_vecs,
                ]
            )
            contexts.ascend(np.append(context_ids[pairs], noise_ids), gradients)
