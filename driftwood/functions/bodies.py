"""Message bodies that are meant to be one JSON object.

A body is well-formed when it is valid UTF-8 and, apart from surrounding white space,
exactly one JSON object. NULL, empty and blank values carry no message. Everything else
(cut-short text, plain text, arrays, ``null``, invalid UTF-8, trailing text) is
malformed.

The body is parsed once, as ``[body]``: the parse must succeed and yield exactly one
element, and the trimmed text must start with ``{`` and end with ``}``. Wrapping in an array
makes concatenated objects (``{} {}``) and trailing junk fail, which a plain parse would
silently ignore. The one input that still slips through, an object followed by ``]`` and more
text, cannot survive a second wrapping as ``{"k": body}``; that second parse runs only for
bodies containing ``]``.

Fields have exact, case-sensitive names: a string gives its text, a number its JSON text as
written (``1.50``, ``2e3``), a missing field or JSON null gives NULL. If a name repeats, its
last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"


def _text(value: Column) -> Column:
    return value.cast("string")


# What the JSON standard forbids and Spark's parser takes by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number that the parser may write differently: with a fraction, an exponent or a signed zero.
_REWRITTEN_NUMBER = r"[:,\[]\s*(?:-0|-?[0-9]+[.eE])"
# Everything up to the next number outside of strings, and the number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_once(value: Column, fields: list[str]) -> Column:
    """Generator of one row per message: ``_body``, with the text and what it parses to.

    Used as ``select(..., F.inline(parse_once(col, names)))``. The parse then runs once per
    message: Catalyst would otherwise inline a parsed column into every filter and
    projection that reads it, parsing the same body several times.
    """
    text = _text(value)
    rows = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_declared(fields)), STRICT)
    return F.array(F.struct(F.struct(text.alias("text"), rows.alias("rows")).alias("_body")))


def _declared(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in fields])


def status_of(body: Column) -> Column:
    """``ok``, ``empty`` or ``malformed`` from the ``_body`` that :func:`parse_once` generates."""
    text = body["text"]
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    # Few bodies have white space around them, so only those without a brace at both ends are trimmed.
    in_braces = F.when(text.startswith("{") & text.endswith("}"), F.lit(True)).otherwise(trimmed.startswith("{") & trimmed.endswith("}"))
    # A top-level "]" after the object ends the array wrapper early; an object wrapper
    # rejects exactly that case.
    wrapped = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "k struct<k: string>", STRICT)
    is_object = (
        F.is_valid_utf8(text)
        & (F.size(body["rows"]) == 1)
        & in_braces
        & F.when(text.contains("]"), wrapped["k"].isNotNull()).otherwise(F.lit(True))
    )
    return (
        F.when(F.coalesce(is_object, F.lit(False)), F.lit(STATUS_OK))
        .when(text.isNull() | (F.length(trimmed) == 0), F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_MALFORMED))
    )


def field(body: Column, name: str, data_type: T.DataType = T.StringType()) -> Column:
    """Top-level field ``name`` of a parsed object as ``data_type``.

    As a string: a string value as is, a number as its JSON text. Other types are cast
    from that text; a value that does not fit gives NULL.
    """
    plain = F.get(body["rows"], 0)[name]
    # What the parser makes of a number that it writes differently. Only then is the body's text searched for one,
    # in a branch of its own: Spark may evaluate both sides of an "and" beforehand.
    rewritten = (plain == "0") | plain.contains(".") | plain.contains("E") | plain.contains("Infinity")
    quoted = F.regexp_replace(body["text"], _NEXT_NUMBER, '$1"$2"')
    exact = F.from_json(quoted, _declared([name]), STRICT)
    # Numbers inside an object or array are quoted too, so its plain text is the right one.
    as_written = F.when(~plain.rlike(r"^[\[{]") & body["text"].rlike(_REWRITTEN_NUMBER), exact[name]).otherwise(plain)
    text = F.when(rewritten, as_written).otherwise(plain)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(text, data_type)
    return text.try_cast(data_type)


def typed_fields(text: Column) -> Column:
    """The top-level fields of an object's text as ``key`` and VARIANT ``value``, each name once."""
    parsed = F.from_json(text, T.MapType(T.StringType(), T.VariantType()), STRICT)

    def last_of_each(fields: Column) -> Column:
        names = F.map_keys(fields)
        return F.filter(F.map_entries(fields), lambda entry, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), entry["key"]))

    # As the only element of an array, the text is parsed once and not again for every field.
    return F.flatten(F.transform(F.array(parsed), last_of_each))
