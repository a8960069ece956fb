"""Tests of the FM-index and contamination report against brute force. Test items are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick.llm.decontamination import (
    ContaminationRule,
    find_contamination,
    remove_spans,
)
from nextpick.llm.kernels.fm_index import FmIndex, suffix_array
from nextpick.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import make_df, run_sql_to_pandas, collect_sorted_rows

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=6)


def benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_scan(rows, items, ngram_size):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_items - {None})
        ), contaminated


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(unit=SYMBOLS, repeats=st.integers(0, 60), rest=SYMBOLS, phrase=SYMBOLS)
def test_fm_index_locates_every_occurrence(unit, repeats, rest, phrase):
    text = [*unit * repeats, *rest, 3, 0]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FmIndex(np.array(text))
    (range_start,), (range_end,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start for start in range(len(text)) if text[start:][: len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(range_start, range_end))) == expected


def test_matches_reference_scan_across_shards_and_blocks(spark, any_limits):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice("abcdeFÉ7") + rng.choice(" _\n.") for _ in range(n_words)
        )

    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(make_random_text(rng.randint(1, 70)) for _ in range(200)),
    ]
    items = [(i % 17, make_random_text(rng.randint(3, 9))) for i in range(20)]
    items += [
        (None, "a b"),
        (30, None),
        (31, "..."),
        (32, "W7919"),
        (33, "É"),
        (33, "É"),
    ]
    rule = ContaminationRule(window=4, shard_bytes=2000)
    report = find_contamination(documents(spark, rows), benchmark(spark, items), rule)
    assert collect_sorted_rows(report.drop("spans")) == list(
        reference_contamination_scan(rows, items, 4)
    )


def test_spans_are_merged_and_removed_by_code_point_offset(spark, any_limits):
    docs = documents(
        spark, [(1, "é🙂: One, two three; four five. Keep one two!"), (2, "two")]
    )
    items = benchmark(spark, [(1, "one two"), (2, "two three"), (3, "four five")])
    report = find_contamination(docs, items)
    assert collect_sorted_rows(report.select("doc_id", "spans")) == [
        (1, [(4, 29, 5), (36, 43, 2)]),
        (2, []),
    ]
    assert collect_sorted_rows(remove_spans(docs, report)) == [
        (1, "é🙂: . Keep !"),
        (2, "two"),
    ]


def test_flags_five_percent_overlap_and_ignores_cross_document_matches(spark):
    docs = documents(
        spark, enumerate(["x " * 19 + "hit", "x " * 20 + "hit", "left", "right"])
    )
    report = find_contamination(
        docs.coalesce(1), benchmark(spark, [(1, "hit"), (2, "left right")])
    )
    assert [row[-1] for row in collect_sorted_rows(report)] == [
        True,
        False,
        False,
        False,
    ]


def test_sample_matches_reference_scan(spark, sample):
    rows = run_sql_to_pandas(sample, "SELECT doc_id, text FROM documents").values
    items = run_sql_to_pandas(sample, "FROM benchmark").values
    expected = [
        (
            *counts,
            len(matched_items),
            hashlib.sha256(",".join(matched_items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, matched_items, contaminated in reference_contamination_scan(
            rows, items, 13
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(benchmark_contamination(spark, sample).drop("spans"))
        == expected
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "x")])
    ).isEmpty()
    report = find_contamination(documents(spark, [(1, "x y")]), benchmark(spark, []))
    assert collect_sorted_rows(report) == [(1, 2, 0, [], [], False)]
