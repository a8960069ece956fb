"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions, and slot ``i`` of every filter is stored in a single bitmask, so ANDing an n-gram's masks
gives every language that contains it. Hits are counted per language and corrected for each filter's
expected false positives. The language with the highest hit rate is predicted.

Prediction uses only the full text. Each input row produces one output row; null and duplicate ids
pass through. The result is ``und`` with score 0 if the text is null or has no letters, or if the
model has no languages. Ties between languages are broken alphabetically.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextpick.llm.documents import text_or_empty, select_texts
from nextpick.llm.kernels import language_masks
from nextpick.operators.skew import skew_join
from nextpick.runtime import BROADCAST_BYTES, materialize


@dataclass(frozen=True)
class FilterSettings:
    """Bloom filter settings: n-gram ``orders``, ``2 ** slot_bits`` slots and number of ``hashes``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``,
    which bounds the filter's load, and at least ``min_dominance`` times its highest frequency in
    any language. Without these thresholds, quotations and mislabeled documents would saturate every
    filter as the corpus grows.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    slot_bits: int = 21
    hashes: int = 3
    min_rate: float = 2e-6
    min_dominance: float = 0.5

    def __post_init__(self) -> None:
        if min(self.orders, default=0) not in (1, 2, 3):
            raise ValueError(
                "the lowest order must be 1, 2 or 3, so that every word has an n-gram"
            )
        if self.slot_bits < 3 or self.hashes < 1 or self.min_rate <= 0:
            raise ValueError(
                "slot_bits must be 3 or more, and hashes and min_rate positive"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A DataFrame of packed Bloom filter ``bits`` per ``lang``, with the settings used to fit it."""

    filters: DataFrame
    settings: FilterSettings


def fit_language_model(
    docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageModel:
    """Count n-grams in each ``text`` with a ``lang`` label and build one filter per language."""
    labeled_docs = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    count_ngrams = partial(language_masks.count_grams, settings.orders)
    ngram_counts = materialize(
        labeled_docs.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    lang_totals = ngram_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    build_filter = partial(
        language_masks.filter_of_language, settings.hashes, settings.slot_bits
    )
    filters = (
        skew_join(ngram_counts, lang_totals, "lang")
        .withColumn("rate", F.col("count") / F.col("total"))
        .filter(F.col("rate") >= settings.min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= settings.min_dominance * F.col("top_rate"))
        .select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(lambda ngrams: build_filter(ngrams), "lang string, bits binary")
    )
    return LanguageModel(materialize(filters), settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the estimated fraction of its n-grams that are characteristic of that language.
    """
    spark = docs.sparkSession
    settings = model.settings
    if (model.filters.count() + 7) // 8 << settings.slot_bits > BROADCAST_BYTES.of(
        spark
    ):
        raise ValueError(
            f"the filters are larger than {BROADCAST_BYTES.setting}; lower slot_bits"
        )
    filters = dict(sorted(model.filters.collect()))
    sliced = language_masks.bit_slice_filters(
        [*filters.values()], settings.hashes, settings.slot_bits
    )
    filters_bc = spark.sparkContext.broadcast((list(filters), *sliced))
    kernel = partial(
        language_masks.identify_batches, filters_bc, settings.orders, settings.hashes
    )
    return select_texts(docs).mapInArrow(
        kernel, "doc_id long, lang_pred string, score double"
    )
