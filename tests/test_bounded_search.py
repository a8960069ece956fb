"""Test that top-k search over a large catalog prunes most items and still returns exact results."""

import numpy as np
import pyarrow as pa
import pytest

from nextpick.kernels import scores
from nextpick.kernels.batches import to_vectors


def table(id_column, vectors, **columns):
    columns |= {id_column: np.arange(len(vectors)), "vector": to_vectors(vectors)}
    return pa.record_batch(columns)


@pytest.mark.parametrize("decimals", [None, 6])
@pytest.mark.parametrize("dimensions", [3, 40])
def test_bounding_box_search_matches_full_sort(decimals, dimensions):
    rng = np.random.default_rng(0)
    # Integer values produce many exact ties, and a zero query vector ties all items.
    items = (
        rng.integers(-3, 4, (6000, dimensions)) * rng.integers(0, 4, (6000, 1)) * 1.0
    )
    queries = (
        rng.integers(-3, 4, (400, dimensions)) * (np.arange(400)[:, None] > 9) * 1.0
    )
    depths = np.append(rng.integers(1, 60, 398), [700, 9000])
    query_batch = table("query", queries, depth=depths)
    result = scores.best_of_held_items(
        "depth", decimals, table("item", items), [query_batch]
    )
    result = pa.Table.from_batches(result)
    rankings = np.argsort(-(queries @ items.T), axis=1, kind="stable")
    expected = [ranking[:depth] for ranking, depth in zip(rankings, depths)]
    assert result["item"].to_pylist() == np.concatenate(expected).tolist()
    assert result["rank"].to_pylist() == [
        n + 1 for ranking in expected for n in range(len(ranking))
    ]


def test_prunes_long_tail_of_low_scoring_items(monkeypatch):
    rng = np.random.default_rng(0)
    items = (
        rng.normal(size=(20_000, 20))
        * np.where(np.arange(20_000) % 40, 0.01, 1)[:, None]
    )
    block_sizes = []
    original_contenders = scores._contenders

    def contenders_spy(block, *args):
        block_sizes.append(block.size)
        return original_contenders(block, *args)

    monkeypatch.setattr(scores, "_contenders", contenders_spy)
    queries = table("query", rng.normal(size=(500, 20)))
    batches = scores.best_of_held_items(10, None, table("item", items), [queries])
    assert sum(map(len, batches)) == 5000 and sum(block_sizes) < 500 * 1000


def test_in_memory_queries_emit_results_once_in_bounded_batches():
    rng = np.random.default_rng(0)
    queries = table("query", rng.random((30_000, 2)))
    items = table("item", rng.random((90, 2)))
    batches = scores.best_for_held_queries(30, None, queries, [items[:45], items[45:]])
    sizes = list(map(len, batches))
    assert sum(sizes) == 30 * 30_000 and max(sizes) < 300_000
