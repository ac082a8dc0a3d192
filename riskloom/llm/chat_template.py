"""The chat template, ``<turn>role<say>text</turn>``, and its reversible escaping.

Within a role or text, backslashes are doubled and a backslash is inserted after each marker's
``<``. Any unescaped marker in formatted text is therefore a template delimiter.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
)

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"


def escape_markers(text: Column) -> Column:
    """Escape backslashes and template markers in ``text``."""
    text = replace(text, lit("\\"), lit("\\\\"))
    for marker in (OPEN, SAY, CLOSE):
        text = replace(text, lit(marker), lit(f"<\\{marker[1:]}"))
    return text


def unescape_markers(text: Column) -> Column:
    """Reverse :func:`escape_markers`. Also works on concatenated escaped strings."""
    return regexp_replace(text, r"\\(.)", "$1")


def turn_parts(turn: Column) -> Column:
    """Format a struct of ``role`` and ``text`` as an array of header, escaped text and footer."""
    header = concat(lit(OPEN), escape_markers(turn["role"]), lit(SAY))
    return array(header, escape_markers(turn["text"]), lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(body: Column) -> Column:
        role, text = (
            unescape_markers(substring_index(body, SAY, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){OPEN}(.*?){CLOSE}"), 1), parse_turn
    )
