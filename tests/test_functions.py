import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from nextpick.functions.delimited import has_broken_quotes, split_fields
from nextpick.functions.numbers import finite_number, whole_number
from nextpick.functions.text import fingerprint, concat_text, split_tokens
from nextpick.functions.vectors import dot, is_vector, one_hot_vector, unit_vector
from tests.support import make_df


def evaluate(spark, data_type, column_fn, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_finite_number_accepts_only_plain_decimals(spark):
    valid = {
        "12": 12.0,
        " 4.5 ": 4.5,
        "-0.31": -0.31,
        "1.2E3": 1200.0,
        "+.5": 0.5,
        "7.": 7.0,
    }
    invalid = [None, "", ".", "4,5", "3.0 h", "NaN", "Infinity", "1e999"]
    invalid += ["1d", "0x1p3", "1\n", "1 2"]
    assert evaluate(spark, "string", finite_number, valid) == list(valid.values())
    assert set(evaluate(spark, "string", finite_number, invalid)) == {None}


def test_whole_number_accepts_only_64_bit_integers(spark):
    valid = {"007": 7, " -3 ": -3, "+4": 4, str(2**63 - 1): 2**63 - 1}
    invalid = ["1.5", "1.0", "1e3", str(2**63), "", "-", "\t1", "x"]
    assert evaluate(spark, "string", whole_number, valid) == list(valid.values())
    assert set(evaluate(spark, "string", whole_number, invalid)) == {None}


def test_delimited_fields_round_trip(spark):
    def serialize_field(text):
        needs_quotes = "," in text or text.startswith('"')
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    rng = random.Random(1)
    texts = ["".join(rng.choices('a,"\\ é', k=rng.randint(0, 6))) for _ in range(900)]
    texts = [text.rstrip("\\") for text in texts]
    lines = [",".join(map(serialize_field, texts[n : n + 3])) for n in range(0, 900, 3)]
    fields = evaluate(spark, "string", lambda x: split_fields(x, ","), lines)
    assert sum(fields, []) == texts
    assert not any(
        evaluate(spark, "string", lambda x: has_broken_quotes(x, ","), lines)
    )


def test_detects_malformed_quotes(spark):
    # Synthetic lines with deliberately malformed quoting.
    lines = ['1,"open,2', '1,"closed"early,2', '1,"escaped\\",2', '"a""b"', '"']
    assert all(evaluate(spark, "string", lambda x: has_broken_quotes(x, ","), lines))


def test_split_tokens_matches_mllib_tokenizer(spark):
    texts = [
        "The  Red Fox, runs",
        " a\tB  ",
        "",
        "  ",
        "a b ",
        "É\x0b\fx\r\n",
        "ΟΔΟΣ İ",
    ]
    df = make_df(spark, "x string", [(text,) for text in texts])
    expected = [
        row.y for row in Tokenizer(inputCol="x", outputCol="y").transform(df).collect()
    ]
    assert expected[:4] == [
        ["the", "", "red", "fox,", "runs"],
        ["", "a", "b"],
        [""],
        [],
    ]
    assert evaluate(spark, "string", split_tokens, texts) == expected


def test_concat_text_propagates_nulls(spark):
    df = make_df(spark, "a string, b string", [("x", ""), ("x", None)])
    assert [row[0] for row in df.select(concat_text(["a", "b"])).collect()] == [
        "x ",
        None,
    ]


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        (None, None),
    ]
    df = make_df(spark, "a string, b string", pairs * 2)
    assert df.select(fingerprint(["a", "b"])).distinct().count() == len(pairs)


def test_is_vector(spark):
    arrays = [[1.0, 0.0], [1.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0], None]
    actual = evaluate(spark, "array<float>", lambda x: is_vector(x, 2), arrays)
    assert list(map(bool, actual)) == [True] + [False] * 5


@pytest.mark.parametrize("size", [8, 100])
def test_dot_uses_double_precision(spark, size):
    vector = np.random.default_rng(0).normal(size=size).astype(np.float32).tolist()
    actual = evaluate(
        spark, "array<float>", lambda _: dot("x", "x", size), [vector, None]
    )
    assert actual == [pytest.approx(np.dot(vector, vector), rel=1e-14), None]


def test_unit_vector(spark):
    actual = evaluate(spark, "array<double>", unit_vector, [[3.0, -4.0], [0.0, -0.0]])
    assert actual == [[0.6, -0.8], None]


def test_one_hot_vector(spark):
    actual = evaluate(spark, "int", lambda x: one_hot_vector(F.lit(3), x), [2, None])
    assert actual == [SparseVector(3, {2: 1.0}), SparseVector(3, {})]
