"""Test language identification on held-out documents and synthetic languages."""

import random
import zlib

import pytest

from nextpick.llm.language import FilterSettings, fit_language_model, identify_languages
from nextpick.llm.queries import language_id
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import make_df, run_sql_to_pandas, collect_sorted_rows, write_tables


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "lang string, text string", rows))


def random_text(rng, letters, n_words):
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def test_identifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs = run_sql_to_pandas(sample, "FROM documents ORDER BY doc_id")
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2)
    write_tables(
        tmp_path, documents=docs.assign(lang=docs.lang.mask(held_out, "leaked"))
    )
    predictions = language_id(spark, tmp_path).orderBy("doc_id").toPandas()
    assert list(predictions.held_out) == list(held_out)
    assert (predictions.lang_pred == docs.lang)[held_out].mean() > 0.97
    assert (
        "leaked" not in set(predictions.lang_pred)
        and predictions.score.between(0, 1).all()
    )


def test_supports_multi_byte_language_bitmask(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n:02d}": [chr(0x430 + 2 * n + k) for k in range(4)] for n in range(11)
    }
    rows = [
        (lang, random_text(rng, letters, 2000)) for lang, letters in alphabets.items()
    ]
    texts = [random_text(rng, letters, 30).upper() for letters in alphabets.values()]
    model = fit_language_model(make_labelled_df(spark, rows))
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    assert [lang for _, lang, _ in collect_sorted_rows(predictions)] == list(alphabets)


def test_scores_correct_for_bloom_filter_false_positives(spark):
    rng = random.Random(0)
    rows = [
        ("poor", random_text(rng, "xy", 3000)),
        ("rich", random_text(rng, "abcdefgh", 3000)),
    ]
    model = fit_language_model(
        make_labelled_df(spark, rows), FilterSettings(slot_bits=12, hashes=1)
    )
    text = f"{random_text(rng, 'xy', 400)} {random_text(rng, 'klmnopqrstu', 600)}"
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, [(1, text)]), model)
    )
    assert predictions == [(1, "poor", pytest.approx(0.4, abs=0.05))]


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        ("b", "same words"),
        ("a", "same words"),
        (None, "same"),
        ("c", None),
        ("d", "123"),
    ]
    docs = [*EDGE_CASE_ROWS, (1, "same words"), (2, "12 + 3 ²"), (3, "日")]
    predictions = identify_languages(
        documents(spark, docs), fit_language_model(make_labelled_df(spark, rows))
    )
    for (doc_id, text), row in zip(docs, predictions.collect(), strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.doc_id, row.lang_pred) == (doc_id, "a" if has_letter else "und")
        assert 0 <= row.score <= has_letter


def test_handles_empty_tables(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()
