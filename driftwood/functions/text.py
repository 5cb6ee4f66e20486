"""Text decoding and word tokens, as built-in column expressions.

A token is a maximal run of ASCII letters, ASCII digits and underscores in the
lower-cased text. Everything else separates tokens, so accented letters and CJK split
words (``Café`` gives ``caf``). Lower-casing follows Unicode rules, and the tokens are
found on the JVM inside whole-stage code generation. They are looked for themselves, as
splitting at everything else takes several times as long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a word consists of: ASCII letters, digits and underscore.
WORD = "[A-Za-z0-9_]+"


def decoded(value: Column | str) -> Column:
    """Binary message value as text; invalid UTF-8 bytes become U+FFFD, NULL stays NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def tokens(text: Column | str, *, word: str = WORD) -> Column:
    """Array of the parts of ``text`` that match ``word``, lower-cased, in order. NULL gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(word), F.lit(0))
