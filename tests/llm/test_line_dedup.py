"""Test the similarity join and bounded edit distance against a dynamic programming reference."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from nextpick.llm import line_dedup
from nextpick.llm.edit_distance import bounded_edit_distance
from nextpick.llm.line_dedup import (
    LineMatchSettings,
    dedup_lines,
    find_duplicate_lines,
    find_similar_lines,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    texts_by_id,
)
from tests.support import make_df, collect_sorted_rows

LETTERS = "ab é🙂"


@cache
def distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


def are_near_duplicates(first, second, settings):
    min_len, max_len = sorted(map(len, (first, second)))
    comparable = (
        min_len >= settings.min_chars and max_len - min_len <= settings.max_edits
    )
    return comparable and distance(first, second) <= settings.max_edits


def make_near_duplicate_docs(seed):
    rng = random.Random(seed)
    bases = [rng.choices(LETTERS, k=rng.randint(2, 24)) for _ in range(14)]
    lines = [
        "".join(apply_random_edits(rng, base, rng.randint(0, 3), LETTERS))
        for base in bases * 14
    ]
    return [(doc_id, "\n".join(rng.choices([*lines, ""], k=7))) for doc_id in range(40)]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_is_exact_up_to_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 4, 9, 90])))
        for _ in range(400)
    ]
    pairs = [
        (x, "".join(apply_random_edits(rng, x, rng.randint(0, max_edits + 3), LETTERS)))
        for x in originals
    ]
    result = make_df(spark, "x string, y string", pairs).select(
        bounded_edit_distance(F.col("x"), F.col("y"), max_edits)
    )
    expected = [
        distance(*pair) if distance(*pair) <= max_edits else None for pair in pairs
    ]
    assert [edits for (edits,) in result.collect()] == expected


@pytest.mark.parametrize("match", [LineMatchSettings(1, 2), LineMatchSettings(3, 4)])
def test_similarity_join_finds_all_near_duplicate_pairs(spark, match):
    rows = make_near_duplicate_docs(match.max_edits)
    lines = [
        *dict.fromkeys(x for _, text in rows for x in text.split("\n") if x.strip())
    ]
    expected = [
        (line, earlier_line, distance(line, earlier_line))
        for line_no, line in enumerate(lines)
        for earlier_line in lines[:line_no]
        if are_near_duplicates(line, earlier_line, match)
    ]
    result = find_similar_lines(documents(spark, rows), match).select(
        "line", "earlier_line", "edits"
    )
    assert len(expected) > 30 and collect_sorted_rows(result) == sorted(expected)


def test_drops_only_lines_matching_an_earlier_line(spark, any_limits, assert_native):
    rows = [*make_near_duplicate_docs(0), *EDGE_CASE_ROWS]
    seen, expected = set(), []
    for doc_id, text in texts_by_id(rows).items():
        lines, dropped = text.split("\n") if text else [], []
        for line_no, line in enumerate(lines):
            if line.strip(" \t\r\x0b\x0c"):
                if line in seen or any(
                    are_near_duplicates(line, other, LineMatchSettings())
                    for other in seen
                ):
                    dropped.append(line_no)
                seen.add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        expected.append((doc_id, len(lines), dropped, deduped_text))
    result = dedup_lines(documents(spark, rows))
    assert collect_sorted_rows(result.drop("near_links")) == expected
    assert_native(result)


def test_matches_long_lines_with_edits_at_both_ends(spark):
    line = LONG_TEXT[:100_000]
    docs = documents(spark, [(1, line), (2, f"x{line[:-1]}"), (3, f"xyz{line[3:]}")])
    actual = collect_sorted_rows(
        dedup_lines(docs).select("doc_id", "dropped_lines", "near_links")
    )
    assert actual == [(1, [], []), (2, [0], [(0, 1, 0, 2)]), (3, [], [])]


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=14)) for _ in range(1500)
    ]
    lines = [
        f"This page was last changed by {name} and may be out of date."
        for name in names
    ]
    outputs = {}

    def capture_output(name):
        original = getattr(line_dedup, name)
        monkeypatch.setattr(
            line_dedup, name, lambda *args: outputs.setdefault(name, original(*args))
        )

    capture_output("product_join")
    capture_output("_candidates")
    texts = [*lines, lines[7].replace("page", "paged"), *lines[:1] * 900]
    assert find_duplicate_lines(documents(spark, enumerate(texts))).count() == 901
    # Without bucket splitting, every pair of lines would collide on both the first and last segment.
    assert outputs["product_join"].count() < 0.1 * 2 * len(lines) ** 2
    assert outputs["_candidates"].count() < 10


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
