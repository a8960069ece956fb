"""Text tokenization and fingerprinting."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Matches MLlib's ``Tokenizer``: punctuation stays attached, leading and interior empty tokens
    are kept, trailing empty tokens are dropped, and an empty string yields one empty token.
    """
    trimmed = F.rtrim(text, F.lit(string.whitespace))
    is_whitespace_only = (trimmed == "") & (text != "")
    return F.when(is_whitespace_only, F.array()).otherwise(
        F.split(F.lower(trimmed), r"\s")
    )


def concat_text(columns: Sequence[str]) -> Column:
    """Concatenate columns with spaces. Unlike ``concat_ws``, return null if any input is null."""
    parts = [part for name in columns for part in (F.lit(" "), F.col(name))]
    return F.concat(*parts[1:])


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash text columns into a SHA-256 key to avoid shuffling the full text."""
    lengths_sql = ", ".join(f"octet_length(`{name}`)" for name in columns)
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    return F.expr(
        f"unhex(sha2(concat_ws('', string(array({lengths_sql})), {columns_sql}), 256))"
    )
