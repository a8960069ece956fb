"""Column expressions for parsing delimited lines.

A field that starts with a double quote extends to the closing quote, and a backslash escapes a
quote inside it. Any other quote or backslash is literal. ``from_csv`` is not used because it cannot
report a line's field count or detect unterminated quotes.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"\\]++|\\"?)*+'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and strip their enclosing quotes."""
    sep_re = re.escape(separator)
    field_re = rf'\G("{_QUOTED_TEXT}"|[^{sep_re}]*+){sep_re}'
    fields = F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(field_re), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, sep_re)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('\\"'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def has_broken_quotes(line: Column, separator: str) -> Column:
    """Return true if a quoted field is unterminated or has text after its closing quote."""
    sep_re = re.escape(separator)
    field_re = rf'(?:"{_QUOTED_TEXT}"|(?!")[^{sep_re}]*+)'
    return line.contains('"') & ~line.rlike(rf"\A{field_re}(?:{sep_re}{field_re})*+\z")


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")
