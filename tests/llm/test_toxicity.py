"""Test toxicity classifier chains on held-out documents. The insults used here are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from nextpick.llm.queries import toxicity_scores
from nextpick.llm.sampling import sample_rows, downsample_to_bytes
from nextpick.llm.toxicity import (
    ChainSettings,
    drop_toxic,
    fit_classifier_chain,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, run_sql_to_pandas, collect_sorted_rows, write_tables

CATEGORIES = ["insult", "toxic"]
INSULTS = [f"zq{i}x" for i in range(12)]


def fit(spark, texts, labels, **settings):
    labels = with_conflicting_columns(
        make_df(spark, "doc_id long, insult int, toxic int", labels)
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    return fit_classifier_chain(docs, labels, CATEGORIES, ChainSettings(**settings))


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a chain with insult labels for all texts but no toxic labels for the last six insults."""
    rng = random.Random(0)
    texts = []
    labels = [(None, 1, 1), (-5, 0, 0), (-1, 0, None), (-1, 0, 0), (10**6, 1, 1)]
    for doc_id in range(1200):
        insults = [rng.choice(INSULTS)] if doc_id % 3 == 0 else []
        texts.append(" ".join(random_words(rng, rng.randint(2, 60)) + insults))
        labels.append(
            (
                doc_id,
                len(insults),
                None if set(insults) & set(INSULTS[6:]) else len(insults),
            )
        )
    return fit(spark, texts, labels)


def test_downstream_classifier_uses_upstream_predictions(spark, chain):
    docs = documents(spark, [(1, f"t1 t2 {INSULTS[-1].upper()}!"), (2, "t1 t2 t3")])
    toxic, clean = score_toxicity(docs, chain).collect()
    assert toxic.p_insult > 0.9 and toxic.rejected
    assert clean.p_toxic < 0.1 and not clean.rejected


def test_downstream_classifier_ignores_overfit_upstream_predictions(spark):
    # Each pair of rare positives shares a unique word, which gives no out-of-fold signal.
    texts = [f"p{n // 2 if n < 40 else n:03x} n{n:03x}" for n in range(2000)]
    labels = [(doc_id, int(doc_id < 40), int(doc_id < 40)) for doc_id in range(2000)]
    upstream, downstream = fit(spark, texts, labels).links
    assert len(upstream.features) >= 20
    assert downstream.earlier[0] == pytest.approx(0, abs=0.5)


def test_retains_edge_case_rows_and_scores_full_text(spark, chain):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, "t1 " * 400_000 + " ".join(INSULTS))]
    )
    scores = score_toxicity(docs, chain).collect()
    assert [row.doc_id for row in scores[:-1]] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [row.p_toxic for row in scores[:3]] == [0, 0, 0]
    assert [row.rejected for row in scores] == [False] * len(EDGE_CASE_ROWS) + [True]
    assert drop_toxic(docs, chain).collect() == docs.collect()[:-1]
    assert score_toxicity(documents(spark, []), chain).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0, 0), (1, 0, 0)], [(0, 1, None)]])
def test_rejects_nothing_without_toxic_training_examples(spark, labels):
    chain = fit(spark, ["t1", "t2"], labels)
    assert not score_toxicity(documents(spark, [(1, "t1")]), chain).first().rejected


def test_held_out_recall_and_false_positive_rate(spark, large_sample, tmp_path):
    docs, labels = run_sql_to_pandas(large_sample, "FROM documents"), run_sql_to_pandas(
        large_sample, "FROM labels"
    )
    held_out = labels.doc_id % 4 == 0
    write_tables(tmp_path, documents=docs, labels=labels[~held_out])
    predictions = toxicity_scores(spark, tmp_path).toPandas().set_index("doc_id").toxic
    positive_rates = (
        labels[held_out].doc_id.map(predictions).groupby(labels.toxic).mean()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "text", F.concat(F.lit("x" * 96), F.lpad("id", 4, "0"))
    )
    sample = sample_rows(df, "id", 100)
    assert sample.count() == 100
    assert collect_sorted_rows(
        sample_rows(df.repartition(3), "id", 100)
    ) == collect_sorted_rows(sample)
    assert downsample_to_bytes(sample, "text", 2550).count() == 25
