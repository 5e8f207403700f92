"""Chat template for serializing conversations to text and parsing them back.

A turn is ``<turn><role>user</role>Hello</turn>`` followed by a newline. If a role or message contains one
of the four tags, a backslash is inserted after its ``<``, even if backslashes are already there. This
prevents messages from injecting turns, leaves all other text unchanged and keeps the escaping reversible.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>"
TURN_END = "</turn>\n"

_TAG_SUFFIX_PATTERN = r"(?=\\*/?(?:turn|role)>)"


def escape_tags(text: Column) -> Column:
    """Escape all template tags in the text. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), "<" + _TAG_SUFFIX_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_tags``."""
    return regexp_replace(text, r"<\\" + _TAG_SUFFIX_PATTERN, "<")


def turn_prefix(role: Column) -> Column:
    """Return the opening tags and role that precede a turn's text."""
    return concat(lit(_OPEN), escape_tags(role), lit(_AFTER_ROLE))


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN) + 1)), _AFTER_ROLE)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted_text, TURN_END), ""), parse_turn)


def extract_loss_mask_texts(formatted_text: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    # Spark's substring counts code points from the start for every span, which is too slow for long conversations.
    @arrow_udf("array<string>")
    def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), masks.to_pylist())
        span_texts = [
            [text[span["start"] : span["end"]] for span in mask or []]
            for text, mask in pairs
        ]
        return pa.array(span_texts, pa.list_(pa.string()))

    return transform(extract_spans(formatted_text, loss_mask), unescape)
