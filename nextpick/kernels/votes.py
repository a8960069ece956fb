"""Aggregate a user's ratings, weighted by each rated game's similarity to a target game."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from nextpick.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_unique,
)
from nextpick.kernels.batches import Batches, run_bounds

VOTE_SCHEMA = "game string, n bigint, total double, weight double"

_PAIRS_PER_STEP = 1 << 18


def neighbor_votes(links: pa.RecordBatch, tiles: Batches) -> Batches:
    """For each ``asked`` game in a tile, sum the weighted ratings of its ``rated`` neighbors.

    ``links`` has one row per neighbor pair: its ``low`` and ``high`` keys and similarity ``score``.
    """
    low = np.asarray(links["low"])
    high = np.asarray(links["high"])
    keys = sorted_unique(np.append(sorted_unique(low), sorted_unique(high)))
    stride = len(keys) + 1

    def lookup_indices(game_keys: pa.Array) -> np.ndarray:
        """Return each key's index in ``keys``, or ``len(keys)`` for games without a link."""
        idx = keys.searchsorted(game_keys)
        return np.where(
            keys.take(idx, mode="clip") == np.asarray(game_keys), idx, len(keys)
        )

    link_keys = keys.searchsorted(low) * stride + keys.searchsorted(high)
    scores = np.asarray(links["score"])[np.argsort(link_keys)]
    link_keys.sort()
    for batch in filter(len, tiles):
        targets = batch["asked"].flatten()
        rated = batch["rated"].flatten()
        tile_idx = offsets_to_segment_ids(
            lengths_to_offsets(np.asarray(batch["asked"].value_lengths()))
        )
        sizes = np.asarray(batch["rated"].value_lengths())
        starts = lengths_to_offsets(sizes)[tile_idx]
        sizes = sizes[tile_idx]
        target_codes = lookup_indices(targets.field("game_key"))
        rated_codes = lookup_indices(rated.field("game_key"))
        counts = np.asarray(rated.field("n"))
        totals = np.asarray(rated.field("total"))
        for start, end in pairwise(run_bounds(np.cumsum(sizes) // _PAIRS_PER_STEP)):
            target_idx = np.repeat(np.arange(start, end), sizes[start:end])
            rated_idx = concat_ranges(starts[start:end], sizes[start:end])
            x = target_codes[target_idx]
            y = rated_codes[rated_idx]
            pair_keys = np.minimum(x, y) * stride + np.maximum(x, y)
            link_idx = link_keys.searchsorted(pair_keys)
            matched = np.flatnonzero(link_keys.take(link_idx, mode="clip") == pair_keys)
            if len(matched) == 0:
                continue
            target_idx = target_idx[matched]
            rated_idx = rated_idx[matched]
            score = scores[link_idx[matched]]
            group_starts = run_bounds(target_idx)[:-1]
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"].take(
                        tile_idx[target_idx[group_starts]]
                    ),
                    "game": targets.field("game").take(target_idx[group_starts]),
                    "n": np.add.reduceat(
                        counts[rated_idx], group_starts, dtype=np.int64
                    ),
                    "total": np.add.reduceat(score * totals[rated_idx], group_starts),
                    "weight": np.add.reduceat(score * counts[rated_idx], group_starts),
                }
            )
