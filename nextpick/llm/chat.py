"""Build chat training examples: one per assistant reply, with all earlier turns as context.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
In the text, ``<|`` is escaped as ``<\\|``; if backslashes already separate the two characters, one
more is added. This prevents marker injection, leaves ordinary text unchanged and is reversible.
Roles are URL-encoded.

Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are
dropped. Nothing is truncated, so each conversation must fit in a single row, as must its last
example.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.llm.documents import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A conversation's examples are distributed across tasks in chunks of this size.
_EXAMPLES_PER_CHUNK = 16


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_target_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per ``target_role`` reply.

    Returns ``conv_id``, ``example_no``, ``text``, ``loss_start``, ``loss_end`` and ``is_last``.
    The loss mask covers only the final reply: the zero-based code point range
    ``[loss_start, loss_end)`` of ``text``. With ``keep_unanswered``, a conversation that doesn't
    end in a reply gets an extra example with all its turns and an empty loss mask, so that no
    turn is dropped.
    """
    chunks = _chunk_examples(_group_conversations(turns, target_role), keep_unanswered)
    examples = chunks.select("*", F.posexplode("ends").alias("place", "end")).select(
        "conv_id",
        "n_examples",
        (F.col("first_example") + F.col("place")).alias("example_no"),
        F.array_join(F.slice("turns.written", 1, F.col("end")), "").alias("text"),
        F.coalesce(F.get("turns", F.col("end") - 1)["reply_chars"], F.lit(0)).alias(
            "reply_chars"
        ),
    )
    loss_end = F.length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "example_no",
        "text",
        (loss_end - F.col("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        (F.col("example_no") == F.col("n_examples") - 1).alias("is_last"),
    )


def _group_conversations(turns: DataFrame, target_role: str) -> DataFrame:
    """Collect each conversation's sorted ``turns``, with their formatted text and reply length."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    sort_key = F.struct(
        F.col("turn").isNull(), "turn", role, text_or_empty().alias("text")
    )

    def format_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        body = escape(turn["text"])
        return F.struct(
            F.concat(header, body, F.lit(TURN_END)).alias("written"),
            F.when(turn["role"] == target_role, F.length(body)).alias("reply_chars"),
        )

    sorted_turns = F.transform(F.sort_array(F.collect_list(sort_key)), format_turn)
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )


def _chunk_examples(conversations: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Split examples into chunks holding their end positions (``ends``) and the turns they need.

    Output size is quadratic in conversation length, so all chunks after the first are
    repartitioned across tasks before their example text is built.
    """

    def get_example_end(turn: Column, idx: Column) -> Column:
        keep_last_turn = F.lit(keep_unanswered) & (idx + 1 == F.size("turns"))
        return F.when(turn["reply_chars"].isNotNull() | keep_last_turn, idx + 1)

    ends = F.array_compact(F.transform("turns", get_example_end))
    chunk_starts = F.sequence(F.lit(0), F.size("ends") - 1, F.lit(_EXAMPLES_PER_CHUNK))
    ends_in_chunk = F.slice("ends", F.col("first_example") + 1, _EXAMPLES_PER_CHUNK)
    chunks = (
        conversations.withColumn("ends", ends)
        .withColumn(
            "first_example", F.explode(F.when(F.size("ends") > 0, chunk_starts))
        )
        .select(
            "conv_id",
            "first_example",
            F.size("ends").alias("n_examples"),
            ends_in_chunk.alias("ends"),
            F.slice("turns", 1, F.array_max(ends_in_chunk)).alias("turns"),
        )
    )
    remaining_chunks = chunks.filter("first_example > 0").repartition(
        "conv_id", "first_example"
    )
    return chunks.filter("first_example = 0").union(remaining_chunks)


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    length = F.col("loss_end") - F.col("loss_start")
    return unescape(F.substr("text", F.col("loss_start") + 1, length))


def parse_turns(text: Column) -> Column:
    """Parse formatted chat text into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )
