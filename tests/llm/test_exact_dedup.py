"""Tests for fuse filters, snapshots, and exact deduplication against a group-by reference."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextpick.llm import exact_dedup, queries, queries_sql
from nextpick.llm.exact_dedup import Snapshot, exact_duplicates, ingest, take_snapshot
from nextpick.llm.kernels.fuse import build_filter
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, texts_by_id
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def copies():
    rng = random.Random(0)
    texts = ["".join(rng.choices("abA  \n", k=rng.randint(1, 5))) for _ in range(400)]
    return [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, *["hot copy"] * 200, LONG_TEXT.replace(" ", "\t")]),
    ]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text).encode()].append(
            (-len(text), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            hashlib.sha256(normalized_text).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for _, doc_id in members
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 11, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, count + 200_000)
    fuse_filter = build_filter(np.tile(keys[:count], 2))
    assert fuse_filter.may_hold(keys[:count]).all()
    assert fuse_filter.may_hold(keys[count:]).mean() == pytest.approx(1 / 256, rel=0.2)
    assert 8 * len(fuse_filter.fingerprints) < 9.5 * count + 3000


@pytest.mark.parametrize("batches", [1, 3])
def test_matches_reference_for_any_batch_count(spark, tight_limits, batches):
    result = exact_duplicates(documents(spark, copies()), batches)
    assert collect_sorted_rows(result) == reference_exact_dedup(copies())


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda sha256: F.xxhash64(sha256) % 5)
    assert collect_sorted_rows(
        exact_duplicates(documents(spark, copies()))
    ) == reference_exact_dedup(copies())


def test_deduplicates_new_batch_against_saved_snapshot(spark, tmp_path):
    first_batch = documents(spark, [(5, "old text"), (6, "old  text"), (7, "other")])
    take_snapshot(first_batch, ingest(first_batch)).write(f"{tmp_path}/first")
    snapshot = Snapshot.read(spark, f"{tmp_path}/first")
    assert collect_sorted_rows(snapshot.texts) == [(5, "old text"), (7, "other")]
    assert snapshot.positives(spark.range(20_000).toDF("digest")).count() < 100

    second_batch = documents(
        spark, [(1, "oldtext"), (2, "new"), (3, " new"), (7, "other")]
    )
    ingested = ingest(second_batch, [snapshot]).select("doc_id", "group_id", "is_new")
    assert collect_sorted_rows(ingested) == [
        (1, 5, False),
        (2, 2, True),
        (3, 2, False),
        (7, 7, False),
    ]


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.exact_dedup(spark, sample), run_sql(sample, queries_sql.EXACT_DEDUP)
    )


def test_empty_input_returns_empty_result(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
