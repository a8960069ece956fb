"""Binary fuse filters (Graf and Lemire, 2022): static set membership in about nine bits per key.

Each key hashes to one slot in each of three adjacent segments, and the bytes in those slots XOR to
its fingerprint. The false-positive rate is 1 in 256.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextpick.kernels.arrays import mix64, sorted_unique
from nextpick.kernels.batches import Batches

_MAX_SEGMENT_BITS = 18


class FuseFilter(NamedTuple):
    seed: int
    segment_bits: int
    fingerprints: bytes

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slots and the fingerprint of each key."""
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        first_segment = (hashes >> 32) * (
            (len(self.fingerprints) >> self.segment_bits) - 2
        ) >> 32
        segment_offsets = np.arange(3, dtype=np.uint64)
        slot_offsets = mix64(hashes)[:, None] >> segment_offsets * _MAX_SEGMENT_BITS
        slot_offsets &= (1 << self.segment_bits) - 1
        slots = (
            first_segment[:, None] + segment_offsets
        ) << self.segment_bits | slot_offsets
        return slots.view(np.int64), hashes.astype(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, key_fingerprints = self.locate(keys)
        slot_values = np.frombuffer(self.fingerprints, np.uint8)[slots]
        return np.bitwise_xor.reduce(slot_values, axis=1) == key_fingerprints


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter over 64-bit keys, sized using the formulas from the paper."""
    keys = sorted_unique(keys)
    num_keys = max(len(keys), 2)
    segment_bits = min(int(math.log(num_keys, 3.33) + 2.25), _MAX_SEGMENT_BITS)
    slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1_000_000, num_keys))
    num_slots = (
        max(3, math.ceil(num_keys * slots_per_key / (1 << segment_bits)))
        << segment_bits
    )
    for seed in itertools.count():
        slots, key_fingerprints = FuseFilter(
            seed, segment_bits, bytes(num_slots)
        ).locate(keys)
        layers = _peel(slots, num_slots)
        if sum(len(peeled) for peeled, _ in layers) == len(keys):
            break
    table = np.zeros(num_slots, np.uint8)
    for peeled, assigned_slots in reversed(layers):
        table[assigned_slots] = key_fingerprints[peeled] ^ np.bitwise_xor.reduce(
            table[slots[peeled]], axis=1
        )
    return FuseFilter(seed, segment_bits, table.tobytes())


def _peel(slots: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots; return each layer's key indices and slots."""
    key_counts = np.bincount(slots.ravel(), minlength=num_slots)
    # Once a slot has one key left, the sum of its key indices is that key's index.
    index_sums = np.zeros(num_slots, np.int64)
    np.add.at(index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled, singleton_slots[first_indices]))
        affected_slots = slots[peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, peeled.repeat(3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers


def filter_of_bucket(entries: pa.Table) -> pa.Table:
    """Build a filter over one bucket's digests and return it as a single row with ``bucket``."""
    fuse_filter = build_filter(np.asarray(entries["digest"]))
    return pa.Table.from_pylist(
        [{"bucket": entries["bucket"][0].as_py(), **fuse_filter._asdict()}]
    )


def screen(held: pa.RecordBatch, batches: Batches) -> Batches:
    """Yield the rows whose ``digest`` passes the single filter stored in ``held``."""
    fuse_filter = FuseFilter(**held.to_pylist()[0])
    for batch in batches:
        yield batch.filter(fuse_filter.may_hold(np.asarray(batch["digest"])))
