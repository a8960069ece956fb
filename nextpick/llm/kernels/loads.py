"""Greedy assignment of groups to the least-loaded shard, in runs of equal-size groups."""

import heapq
from itertools import accumulate

import pyarrow as pa

from nextpick.kernels.batches import Batches, prefetch_batches, concat_columns

Heap = list[tuple[int, int]]


def assign_equal_size_groups(heap: Heap, group_size: int, num_groups: int) -> list[int]:
    """Assign equal-size groups, updating the (load, shard) heap; return the group count per shard.

    Long runs first bulk-fill the shards to a load that one-at-a-time assignment would also reach,
    so the number of steps doesn't grow with the number of groups.
    """
    shard_counts = [0] * len(heap)
    if num_groups > 2 * len(heap):
        heap.sort()
        bulk_load = (num_groups - len(heap)) * group_size
        cumulative_loads = accumulate(load for load, _ in heap)
        target_load = min(
            (bulk_load + total) // num_shards
            for num_shards, total in enumerate(cumulative_loads, 1)
        )
        for load, shard in heap:
            shard_counts[shard] = max(
                0, (target_load - load + group_size - 1) // group_size
            )
        heap[:] = sorted(
            (load + shard_counts[shard] * group_size, shard) for load, shard in heap
        )
    for _ in range(num_groups - sum(shard_counts)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        shard_counts[shard] += 1
    return shard_counts


def plan_runs(shards: int, batches: Batches) -> Batches:
    """For each ``group_size``, largest first, yield its shards (``takers``) and their end ranks."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in prefetch_batches(batches):
        assigned_shards, end_ranks = [], []
        for group_size, num_groups in zip(
            batch["group_size"].to_pylist(), batch["count"].to_pylist()
        ):
            shard_counts = assign_equal_size_groups(heap, group_size, num_groups)
            assigned_shards.append(
                [shard for shard, count in enumerate(shard_counts) if count]
            )
            end_ranks.append(list(accumulate(filter(None, shard_counts))))
        yield concat_columns(
            batch.select(["group_size"]),
            takers=pa.array(assigned_shards, pa.list_(pa.int32())),
            stops=pa.array(end_ranks, pa.list_(pa.int64())),
        )
