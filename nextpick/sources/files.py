"""Layouts of raw text files, and parsers that convert their lines to typed rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from nextpick.functions.delimited import has_broken_quotes, is_blank, split_fields
from nextpick.functions.numbers import finite_number, whole_number

Reader = DataFrameReader | DataStreamReader

# The fields of a catalog line, in order.
CATALOG_COLUMNS = (
    "row_index",
    *(f"cast_{n}" for n in range(1, 7)),
    "description",
    *(f"director_{n}" for n in range(1, 4)),
    "genre",
    "rating",
    "release_date",
    "runtime",
    "studio",
    "title",
    *(f"writer_{n}" for n in range(1, 5)),
    "release_year",
)

# U+FFFF is a Unicode noncharacter, so it should never appear in the input.
_NO_SEPARATOR = chr(0xFFFF)
_NUMBER_PARSERS = {"bigint": whole_number, "double": finite_number}


@dataclass(frozen=True)
class Layout:
    """The declared schema of a file type: field names and types, in positional order."""

    kind: str
    fields: Mapping[str, str]
    separator: str = ","
    has_header: bool = False


LOG_LAYOUT = Layout(
    "log",
    {
        "user_id": "bigint",
        "game": "string",
        "behavior": "string",
        "hours": "double",
        "zeros": "string",
    },
)
CATALOG_LAYOUT = Layout(
    "catalog", dict.fromkeys(CATALOG_COLUMNS, "string"), "\t", has_header=True
)
RATINGS_LAYOUT = Layout("ratings", {"title": "string", "rating": "double"})


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a ``malformed`` flag, dropping blank lines.

    Bad records never fail the job. Empty, missing and unparseable fields become null and extra
    fields are ignored. A line is malformed if it has the wrong number of fields, invalid quoting,
    or a non-numeric value in a numeric field. Also supports streaming DataFrames.
    """
    line = F.col("line_text")
    raw_columns = {
        name: F.expr(f"nullif(get(fields, {i}), '')")
        for i, name in enumerate(layout.fields)
    }
    numeric_columns = {
        name: _NUMBER_PARSERS[data_type](F.col(name))
        for name, data_type in layout.fields.items()
        if data_type != "string"
    }
    malformed = (F.size("fields") != len(layout.fields)) | has_broken_quotes(
        line, layout.separator
    )
    for name, parsed_value in numeric_columns.items():
        malformed |= F.col(name).isNotNull() & parsed_value.isNull()
    return (
        lines.filter(~is_blank(line))
        .withColumn("fields", split_fields(line, layout.separator))
        .withColumns(raw_columns)
        .withColumn("malformed", malformed)
        .withColumns(numeric_columns)
        .drop("fields")
    )


def filter_inbox_lines(inbox: DataFrame, layout: Layout) -> DataFrame:
    """Return the inbox lines for the given layout, excluding header lines."""
    lines = inbox.filter(F.col("kind") == layout.kind)
    return lines.filter(F.col("line_no") != 1) if layout.has_header else lines


def read_lines(reader: Reader, path: str, layout: Layout) -> DataFrame:
    """Read a file or folder as ``file_name`` and ``line_text`` columns, skipping header lines."""
    if layout.has_header:
        # Only the CSV reader skips a header per file. These options keep it from splitting lines.
        lines = reader.csv(
            path, "line_text string", sep=_NO_SEPARATOR, quote="", header=True
        )
    else:
        lines = reader.text(path).withColumnRenamed("value", "line_text")
    return lines.select(F.col("_metadata.file_name").alias("file_name"), "line_text")


def read_files(reader: Reader, path: str, layout: Layout) -> DataFrame:
    """Read a file or folder into typed columns, in batch or as a stream."""
    return parse_lines(read_lines(reader, path, layout), layout).select(*layout.fields)
