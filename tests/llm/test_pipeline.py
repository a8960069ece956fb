"""Test the pipeline stages end to end on the sample, synthetic cases and edge-case rows."""

import os
import random

import pytest

import corpus_pipeline
from nextpick.runtime import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words
from tests.support import run_sql_to_pandas

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)


def test_each_stage_drops_only_expected_documents(spark, sample):
    rng = random.Random(0)
    clean, duplicate, near_duplicate = (
        " ".join(random_words(rng, 200)) for _ in range(3)
    )
    benchmark_text = run_sql_to_pandas(sample, "FROM benchmark").text[0]
    # Synthetic insults, built from words that the sample's labels mark as toxic.
    toxic = "stupid worthless idiot, pathetic loser, disgusting trash"
    texts = [
        clean,
        toxic,
        duplicate,
        f"{duplicate}\n",
        near_duplicate,
        f"{near_duplicate} t1",
        f"t1 t2 {benchmark_text}",
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    dropped = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, columns = set(docs.collect()), docs.columns
        docs = materialize(stage(spark, docs, str(sample)))
        after = set(docs.collect())
        assert docs.columns == columns and after <= before
        dropped.append({row.doc_id for row in before} - {row.doc_id for row in after})
    assert dropped == [{1}, {None, -5, -4, 2}, {5}, {6}]
    tokens = corpus_pipeline.encode_tokens(spark, docs, str(sample)).toPandas()
    assert sorted(tokens.doc_id) == [-3, -2, -1, 0, 3, 4, 2**63 - 1]
    assert (
        tokens.n_tokens == tokens.token_ids.map(len)
    ).all() and tokens.n_tokens.min() > 0


def test_each_stage_returns_no_rows_for_empty_input(spark, sample):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), str(sample)).isEmpty()


def test_pipeline_retains_most_documents_without_duplicates(spark, sample):
    tokens = corpus_pipeline.run(spark, str(sample)).toPandas()
    assert tokens.doc_id.is_unique and tokens.decoded_sha256.is_unique
    assert 0.65 < len(tokens) / len(run_sql_to_pandas(sample, "FROM documents")) < 0.9
