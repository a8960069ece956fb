"""Paragraph-level license detection.

A multinomial logistic regression on binary unigram and bigram features predicts each paragraph's
license family, or ``unknown``. Positive examples are template notices augmented with word dropout.
Negative examples are a bounded sample of the corpus plus hard negatives built from template words.
A temperature and a bias for ``unknown`` are then calibrated on held-out examples. A prediction is
``confirmed`` only if the paragraph also contains most bigrams of a template in that family.

Scoring joins n-grams to a weights table, so it runs entirely in the JVM. Each paragraph is assigned
one family, with ties broken alphabetically. Null or empty texts have no paragraphs. Null and
duplicate ids are handled as in ``documents.deduplicate_by_id``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket, hash_fraction
from nextpick.llm.documents import deduplicate_by_id, filter_by_ids, select_texts
from nextpick.llm.expressions import let, literal_table
from nextpick.llm.license_notices import NOTICES
from nextpick.llm.sampling import sample_rows
from nextpick.operators.blocks import lookup_join
from nextpick.runtime import materialize

UNKNOWN = "unknown"

_COPIES_PER_TEMPLATE = 60
# Probability of keeping each template word in a positive example and in a hard negative.
_DAMAGED, _SCATTERED = 0.88, 0.25
_CALIBRATION_FOLDS = 4
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_UNKNOWN_BIASES = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class ScanSettings:
    """Settings for training the license model and scanning documents.

    Paragraphs are split on the ``separator`` regex; use two newlines for hard-wrapped text.
    Training samples at most ``max_background`` paragraphs from the corpus. A paragraph is reported
    if its probability is at least ``min_probability``, and confirmed if it contains at least a
    ``min_overlap`` fraction of a template's bigrams.
    """

    separator: str = r"\n"
    max_background: int = 4000
    regularization: float = 1e-4
    min_probability: float = 0.5
    min_overlap: float = 0.6


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated per-``gram`` ``weights`` and ``intercepts``, both in ``families`` order."""

    families: tuple[str, ...]
    weights: DataFrame
    intercepts: tuple[float, ...]
    templates: DataFrame
    settings: ScanSettings


def fit_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> LicenseModel:
    """Train a classifier for the families in ``notices``, using ``docs`` for negative examples."""
    if UNKNOWN in notices or not notices or not all(notices.values()):
        raise ValueError(
            f"every family needs a notice, and none may be called {UNKNOWN}"
        )
    spark = docs.sparkSession
    families = (UNKNOWN, *sorted(notices))
    templates = _build_templates(spark, families, notices)
    ngrams = templates.select(
        F.explode(_unigrams_and_bigrams(F.col("words")))
    ).distinct()
    vocabulary = sorted(ngram for (ngram,) in ngrams.collect())
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )

    examples = _generate_template_examples(templates).union(
        _sample_negative_examples(select_texts(docs), templates, settings)
    )
    examples = materialize(
        vectorizer.transform(
            examples.withColumn("grams", _unigrams_and_bigrams(F.col("words")))
        )
        .select("label", "features", "draw")
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    is_holdout = hash_bucket(_CALIBRATION_FOLDS, "draw") == 0
    classifier = LogisticRegression(
        family="multinomial",
        regParam=settings.regularization,
        standardization=False,
        maxIter=60,
    ).fit(examples.filter(~is_holdout))
    temperature, bias = _calibrate(classifier, examples.filter(is_holdout))

    coefs = (classifier.coefficientMatrix.toArray().T / temperature).tolist()
    weights = literal_table(
        spark, "gram string, weights array<double>", zip(vocabulary, coefs)
    )
    unknown_intercept, *family_intercepts = (
        classifier.interceptVector.toArray() / temperature
    ).tolist()
    intercepts = (unknown_intercept + bias, *family_intercepts)
    return LicenseModel(families, materialize(weights), intercepts, templates, settings)


def find_license_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row for each paragraph classified as a known license family.

    Columns: ``doc_id``, ``paragraph_no``, ``family``, ``probability``, ``overlap``, ``confirmed``.
    """
    return _detect_licenses(deduplicate_by_id(select_texts(docs)), model)


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, ``license``, all confirmed ``families`` and per-paragraph ``findings``.

    ``license`` is the family of the best confirmed paragraph, or ``unknown`` if there is none.
    """
    texts = deduplicate_by_id(select_texts(docs))
    findings = _detect_licenses(texts, model)
    confirmed = F.col("confirmed")
    best = F.min(
        F.when(confirmed, F.struct(-F.col("overlap"), -F.col("probability"), "family"))
    )
    doc_licenses = findings.groupBy("doc_id").agg(
        best["family"].alias("license"),
        F.sort_array(F.collect_set(F.when(confirmed, F.col("family")))).alias(
            "families"
        ),
        F.sort_array(F.collect_list(F.struct(*findings.drop("doc_id").columns))).alias(
            "findings"
        ),
    )
    return (
        texts.select("doc_id")
        .join(doc_licenses, "doc_id", "left")
        .fillna(UNKNOWN, "license")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("families", "findings")}
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
    )


def _unigrams_and_bigrams(words: Column) -> Column:
    return F.concat(words, _bigrams(words))


def _split_paragraphs(texts: DataFrame, separator: str) -> DataFrame:
    exploded = F.posexplode(F.split("text", separator)).alias(
        "paragraph_no", "paragraph"
    )
    return texts.select("doc_id", exploded)


def _template_overlap(bigrams: Column, template_bigrams: Column) -> Column:
    return F.size(F.array_intersect(template_bigrams, bigrams)) / F.size(
        template_bigrams
    )


def _build_templates(
    spark: SparkSession, families: Sequence[str], notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = (
        (families.index(name), text)
        for name, texts in notices.items()
        for text in texts
    )
    templates = materialize(
        literal_table(spark, "label int, text string", rows)
        .select("label", _tokenize(F.col("text")).alias("words"))
        .withColumn("template_pairs", F.array_distinct(_bigrams(F.col("words"))))
    )
    if templates.filter(F.size("words") < 2).count():
        raise ValueError("a notice needs at least two words")
    return templates


def _generate_template_examples(templates: DataFrame) -> DataFrame:
    """Generate positive examples by word dropout, plus hard negatives labeled ``unknown``.

    A hard negative keeps a few of the template's words in reverse order to mimic unrelated prose.
    """
    copies = templates.withColumn(
        "copy", F.explode(F.lit(list(range(_COPIES_PER_TEMPLATE))))
    )
    copies = copies.withColumn("draw", F.xxhash64("words", "copy"))

    def sample_words(keep_prob: float) -> Column:
        return F.filter("words", lambda _, i: hash_fraction(0, "draw", i) < keep_prob)

    positives = copies.select("label", sample_words(_DAMAGED).alias("words"), "draw")
    return positives.union(
        copies.select(F.lit(0), F.reverse(sample_words(_SCATTERED)), "draw")
    )


def _sample_negative_examples(
    texts: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Sample paragraphs as ``unknown`` examples, excluding those that match a template."""
    doc_ids = materialize(
        sample_rows(texts.select("doc_id"), "doc_id", settings.max_background)
    )
    paragraphs = _split_paragraphs(
        filter_by_ids(texts, doc_ids), settings.separator
    ).select("paragraph")
    sample = (
        paragraphs.distinct()
        .withColumn("draw", F.xxhash64("paragraph"))
        .orderBy("draw")
        .limit(settings.max_background)
        .select(
            F.lit(0).alias("label"),
            _tokenize(F.col("paragraph")).alias("words"),
            "draw",
        )
    )
    sample = materialize(sample)
    bigrams = sample.select(
        "draw", F.explode(F.array_distinct(_bigrams(F.col("words")))).alias("pair")
    )
    template_bigrams = templates.select(
        "template_pairs", F.explode("template_pairs").alias("pair")
    )
    template_matches = (
        bigrams.join(template_bigrams, "pair")
        .groupBy("draw", "template_pairs")
        .count()
        .filter(F.col("count") >= settings.min_overlap * F.size("template_pairs"))
    )
    return sample.join(template_matches, "draw", "left_anti").select(*sample.columns)


def _log_sum_exp(margins: Column) -> Column:
    def with_shift(shift: Column) -> Column:
        return shift + F.log(
            F.aggregate(margins, F.lit(0.0), lambda acc, x: acc + F.exp(x - shift))
        )

    return let(F.array_max(margins), with_shift)


def _calibrate(
    classifier: LogisticRegressionModel, holdout: DataFrame
) -> tuple[float, float]:
    """Grid search for the temperature and ``unknown`` bias that minimize log loss."""
    margins = F.transform(
        "raw",
        lambda raw, label: raw / F.col("temperature")
        + (label == 0).cast("int") * F.col("bias"),
    )
    loss = _log_sum_exp(F.col("margins")) - F.get("margins", F.col("label"))
    best_params = (
        classifier.transform(holdout)
        .select("label", vector_to_array("rawPrediction").alias("raw"))
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("bias", F.explode(F.lit(_UNKNOWN_BIASES)))
        .withColumn("margins", margins)
        .groupBy("temperature", "bias")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "temperature", "bias")
        .first()
    )
    return best_params.temperature, best_params.bias


def _detect_licenses(texts: DataFrame, model: LicenseModel) -> DataFrame:
    settings = model.settings
    predictions = materialize(
        _classify(_split_paragraphs(texts, settings.separator), model)
    )
    templates = model.templates.groupBy("label").agg(
        F.collect_list("template_pairs").alias("all")
    )
    overlap = let(
        let(_tokenize(F.col("paragraph")), _bigrams),
        lambda bigrams: F.array_max(
            F.transform("all", lambda template: _template_overlap(bigrams, template))
        ),
    )
    return (
        _split_paragraphs(filter_by_ids(texts, predictions), settings.separator)
        .join(predictions, ["doc_id", "paragraph_no"])
        .join(F.broadcast(templates), "label")
        .withColumn("family", F.get(F.lit(list(model.families)), F.col("label")))
        .select(
            "doc_id", "paragraph_no", "family", "probability", overlap.alias("overlap")
        )
        .withColumn("confirmed", F.col("overlap") >= settings.min_overlap)
    )


def _classify(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the ``label`` and ``probability`` of paragraphs predicted to be license notices."""
    key_cols = ["doc_id", "paragraph_no"]
    ngram = F.explode(
        F.array_distinct(let(_tokenize(F.col("paragraph")), _unigrams_and_bigrams))
    ).alias("gram")
    margins = (
        F.sum(F.get("weights", label)) + intercept
        for label, intercept in enumerate(model.intercepts)
    )
    max_margin = F.array_max("margins")
    return (
        lookup_join(paragraphs.select(*key_cols, ngram), model.weights, "gram")
        .groupBy(*key_cols)
        .agg(F.array(*margins).alias("margins"))
        .select(
            *key_cols,
            (F.array_position("margins", max_margin) - 1).cast("int").alias("label"),
            F.exp(max_margin - _log_sum_exp(F.col("margins"))).alias("probability"),
        )
        .filter(
            (F.col("label") > 0)
            & (F.col("probability") >= model.settings.min_probability)
        )
    )
