"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2011).

Categories are predicted in order. Each has a linear model over the text's words and the
probabilities of the preceding categories, using out-of-fold probabilities during training. The
chain is fitted on a bounded sample of labelled documents, then scores full texts without a shuffle.

Scoring uses only ``text``, so null and duplicate ids pass through. A null or blank text has
probability 0 in every category. In training, a null label is ignored for its category, and
duplicate texts are merged into one example, which is positive if any duplicate is. For a duplicate
id, the label applies to the text that sorts last. A category without positive examples scores 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.llm.documents import (
    filter_by_ids,
    limit_text_batch_size,
    text_or_empty,
    select_texts,
)
from nextpick.llm.kernels.chains import (
    CategoryClassifier,
    predict_chain_probabilities,
    fit_chain,
)
from nextpick.llm.sampling import sample_rows, downsample_to_bytes
from nextpick.runtime import materialize

# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
TOXICITY_THRESHOLD = 0.25

_CLASSIFIER_SCHEMA = "features array<int>, weights array<double>, earlier array<double>, intercept double"


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. The sample is capped at ``max_examples`` texts and ``max_bytes`` of text.

    Each classifier keeps at most ``max_features`` features and uses an L1 (lasso) ``penalty``.
    """

    max_examples: int = 20_000
    max_bytes: int = 32 * 1024 * 1024
    folds: int = 3
    max_features: int = 1000
    penalty: float = 0.3

    def __post_init__(self) -> None:
        if (
            self.folds < 2
            or min(self.max_examples, self.max_bytes, self.max_features) < 1
        ):
            raise ValueError("folds must be 2 or more, and the bounds positive")


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def probabilities(self) -> Column:
        """Return an array column of per-category probabilities for each row's ``text``."""
        zeros = F.array_repeat(F.lit(0.0), len(self.categories))
        if not (classifiers := self.links):
            return zeros
        score_udf = F.arrow_udf(
            lambda texts: predict_chain_probabilities(classifiers, texts),
            "array<double>",
        )
        return F.when(
            text_or_empty().rlike(r"\S"), score_udf(text_or_empty())
        ).otherwise(zeros)


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category."""
    if not categories:
        raise ValueError("a chain needs at least one category")
    texts = select_texts(docs)
    label_cols = [f"label_{i}" for i in range(len(categories))]
    flags = (
        (F.col(category).cast("double") > 0).cast("double") for category in categories
    )
    doc_labels = (
        labels.select("doc_id", *flags)
        .toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in label_cols)
    )
    doc_labels = materialize(
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        sample_rows(doc_labels, "doc_id", settings.max_examples)
    )

    merged_labels = F.array(
        *(F.coalesce(F.max(name), F.lit(float("nan"))) for name in label_cols)
    )
    deduped_docs = (
        filter_by_ids(texts, sampled_labels)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    labelled = deduped_docs.join(sampled_labels, "doc_id")
    examples = materialize(labelled.groupBy("text").agg(merged_labels.alias("labels")))
    fit = partial(fit_chain, settings.folds, settings.max_features, settings.penalty)
    classifiers = (
        downsample_to_bytes(examples, "text", settings.max_bytes)
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(fit, _CLASSIFIER_SCHEMA)
    )
    with limit_text_batch_size(docs.sparkSession):
        return ClassifierChain(
            tuple(categories),
            tuple(CategoryClassifier(*row) for row in classifiers.collect()),
        )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` probability per category, and a ``rejected`` flag.

    A document is rejected if the last category, which is conditioned on all the others, scores
    above ``threshold``.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("all"))
    prob_cols = (
        F.get("all", i).alias(f"p_{name}") for i, name in enumerate(chain.categories)
    )
    return scored.select(
        "doc_id", *prob_cols, (F.element_at("all", -1) > threshold).alias("rejected")
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` would reject."""
    return docs.filter(F.element_at(chain.probabilities(), -1) <= threshold)
