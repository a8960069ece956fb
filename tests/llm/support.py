"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

LONG_TEXT = " ".join(f"w{i * 7919 % 50_021}" for i in range(150_000))

EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "Ünïcode 日本語 🙂 \x00 İ"),
    (-1, "a repeated row of some words"),
    (-1, "a repeated row of some words"),
    (-1, "the same id"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, LONG_TEXT),
]

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = "row count size key group body digest rank shard root line place all label a.b".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(*(F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS), "*")


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the longest text for each non-null document ID, sorted by ID."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(
                texts.get(doc_id, ""), text or "", key=lambda x: (len(x), x)
            )
    return dict(sorted(texts.items()))


def random_words(rng: random.Random, n_words: int, vocab_size: int = 400) -> list[str]:
    return [f"t{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, items: Iterable[str], n_edits: int, pool: Iterable[str]
) -> list[str]:
    """Return a copy of ``items`` with random deletions, insertions and substitutions from ``pool``."""
    items, pool = list(items), list(pool)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randint(0, len(items)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[position : position + n_deleted] = rng.choices(pool, k=n_inserted)
    return items
