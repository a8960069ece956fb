"""Tests that exact vector search matches a brute-force sort."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick.kernels.scores import best_of_held_items
from nextpick.operators import vector_search
from nextpick.runtime import BROADCAST_BYTES, session_settings
from tests.support import collect_sorted_rows

# The last two values tie at the six-decimal precision used to compare scores.
VECTORS = st.lists(
    st.sampled_from([-1.0, 0.0, 1.0, 1 + 2**-24]), min_size=2, max_size=2
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    queries=st.lists(st.tuples(VECTORS, st.integers(1, 5)), min_size=1, max_size=4),
    items=st.lists(VECTORS, min_size=1, max_size=12),
    copies=st.integers(1, 9),
    decimals=st.sampled_from([None, 6]),
)
def test_top_k_items_match_full_sort(queries, items, copies, decimals):
    item_vectors = {f"{n:03d}"[::-1]: vector for n, vector in enumerate(items * copies)}
    expected = []
    for query_id, (vector, k) in enumerate(queries):
        scores = {
            name: float(np.dot(vector, item)) for name, item in item_vectors.items()
        }
        ranked_names = sorted(
            item_vectors, key=lambda name: (-round(scores[name], decimals or 99), name)
        )
        expected += [
            (query_id, name, rank) for rank, name in enumerate(ranked_names[:k], 1)
        ]

    vectors, k_values = map(list, zip(*queries))
    query_batch = pa.record_batch(
        {"query": np.arange(len(queries)), "depth": k_values, "vector": vectors}
    )
    item_batch = pa.record_batch(
        {"name": list(item_vectors), "vector": list(item_vectors.values())}
    )
    (result_batch,) = best_of_held_items(
        "depth", decimals, item_batch, iter([query_batch])
    )
    assert [
        (row["query"], row["name"], row["rank"]) for row in result_batch.to_pylist()
    ] == expected


def test_only_unresolved_queries_fall_back_to_full_search(spark, monkeypatch):
    rng = np.random.default_rng(0)
    # Only the lowest-norm items have negative components, so they best match the negative queries.
    high_norm = rng.uniform(0, 1, (100, 4))
    medium_norm = rng.uniform(0.05, 0.1, (200, 4))
    items = np.vstack([high_norm, medium_norm, rng.normal(0, 0.01, (2800, 4))])
    queries = np.vstack(
        [rng.uniform(0, 1, (1000, 4)), -np.ones((3, 4)), np.zeros((2, 4))]
    )
    search_sizes = []
    original_search = vector_search._search

    def spy_on_search(queries, query_bytes, items, *args):
        search_sizes.append((queries.count(), items.count()))
        return original_search(queries, query_bytes, items, *args)

    def make_vector_df(id_col, matrix):
        columns = {id_col: np.arange(len(matrix)), "vector": matrix.tolist()}
        return spark.createDataFrame(pa.table(columns))

    monkeypatch.setattr(vector_search, "_search", spy_on_search)
    with session_settings(spark, {BROADCAST_BYTES.setting: 20_000}):
        result_df = vector_search.find_top_k(
            make_vector_df("query", queries), make_vector_df("item", items), 5
        )
    expected = np.argsort(-queries @ items.T, axis=1, kind="stable")[:, :5]
    assert [
        row[2] for row in collect_sorted_rows(result_df.select("query", "rank", "item"))
    ] == list(expected.flat)
    assert search_sizes[0][1] < 300 and search_sizes[1] == (5, 3100)
