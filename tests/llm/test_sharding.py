"""Test shard assignment against a greedy reference that assigns one group at a time."""

import heapq
import random
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick import cli
from nextpick.llm.__main__ import JOBS
from nextpick.llm.kernels.loads import assign_equal_size_groups
from nextpick.llm.queries import balanced_shards
from nextpick.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, texts_by_id
from tests.support import make_df, collect_sorted_rows


def reference_shard_loads(sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    runs=st.dictionaries(st.integers(1, 300), st.integers(1, 90)),
    shards=st.integers(1, 7),
)
def test_batched_assignment_matches_greedy_reference(runs, shards):
    heap = [(0, shard) for shard in range(shards)]
    loads = Counter()
    for size in sorted(runs, reverse=True):
        group_counts = assign_equal_size_groups(heap, size, runs[size])
        loads += {shard: count * size for shard, count in enumerate(group_counts)}
    assert loads == reference_shard_loads(Counter(runs).elements(), shards)


def test_colocates_duplicates_in_balanced_shards_with_contiguous_slots(
    spark, tight_limits
):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(rng.choice("abé") * rng.randint(1, 90) for _ in range(900)),
    ]
    texts = texts_by_id(rows)
    assignments = (
        assign_shards(documents(spark, rows), 5).toPandas().sort_values("doc_id")
    )
    encoded = [text.encode() for text in texts.values()]
    assert list(assignments.doc_id) == list(texts)
    assert list(assignments["size"]) == [len(data) + 1 for data in encoded]
    assert list(assignments.text_crc32) == list(map(zlib.crc32, encoded))

    groups = assignments.groupby(assignments.doc_id.map(texts))
    assert groups.shard.nunique().max() == 1
    loads = assignments.groupby("shard")["size"].sum().to_dict()
    assert loads == reference_shard_loads(groups["size"].sum(), 5)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_writes_shards_grouped_by_custom_column(spark, tmp_path):
    rows = [(1, "a", "x"), (2, "b", None), (3, "ccc", "x"), (4, "d", None)]
    docs = make_df(spark, "doc_id long, text string, site string", rows)
    write_shards(docs, assign_shards(docs, 3, together="site"), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").select(
        "shard", "slot", "doc_id", "text"
    )
    assert collect_sorted_rows(written) == [
        (0, 0, 1, "a"),
        (0, 1, 3, "ccc"),
        (1, 0, 2, "b"),
        (1, 1, 4, "d"),
    ]


def test_sample_is_balanced_across_sixteen_shards(spark, sample):
    loads = balanced_shards(spark, sample).toPandas().groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(16)) and loads.max() < 1.001 * loads.min()


def test_cli_option_sets_shard_count(spark, sample):
    command = ["balanced_shards", "--input", str(sample), "--shards", "3"]
    assignments = cli.run(spark, cli.build_parser(JOBS).parse_args(command))
    assert collect_sorted_rows(assignments.select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
