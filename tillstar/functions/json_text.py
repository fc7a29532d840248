"""Strict parsing of a single JSON object with ``from_json``.

On its own ``from_json`` is too lenient for ingestion: it ignores trailing content after the first
value, and it parses decimals as doubles, so ``1.50`` becomes ``1.5`` and
``2.67499999999999999`` becomes ``2.675``. These expressions fix both problems inside the JVM.
"""

from collections.abc import Iterable
from secrets import token_hex
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    map_values,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
)

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_UP_TO_NEXT_NUMBER = rf'\G((?>[^"\d-]+|{_STRING})*+)({_NUMBER})(?=\s*[,}}\]])'
# Literals a double may alter: 5+ decimals, a trailing zero, under 0.001, 8+ integer digits, or -0.
_LOSSY_NUMBER = r"\.(?:\d{5}|\d+0(?!\d)|000|(?<=\d{8}\.))|-0(?![\d.])"
_EXPONENT = r"[eE][+-]?\d+\s*[,}\]]"
# Fast path for most of a message. Java matches an explicit class faster than a negated one.
_WORDS = f'[{ascii_letters} _":,@]+'
# Anchored, so the input is scanned in a single pass instead of being searched from every position.
_NO_LOSSY_NUMBERS = rf"\A(?:{_WORDS}+|\d++(?!{_EXPONENT})|(?!{_LOSSY_NUMBER})\D)*+\z"

# Reserved field names, unused by producers, that wrap the payload during parsing.
_FRAME = "_tillstar_frame"
END_SENTINEL_FIELD = "_tillstar_frame_end"
# Randomized per process, so a producer cannot forge the sentinel and close the wrapper early.
_END_SENTINEL_VALUE = token_hex(12)

# Inserted after every quote: kept inside a string, ignored as whitespace after a closing quote.
_STRING_MARKER = "\r\t\r"


def preserve_number_literals(json: Column) -> Column:
    """Quote all numbers in the JSON text if parsing might reformat or round any of them."""
    quoted = regexp_replace(json, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return when(json.rlike(_NO_LOSSY_NUMBERS), json).otherwise(quoted)


def parse_single_object(json: Column, fields: Iterable[str]) -> Column:
    """Parse exactly one JSON object into an array containing a single struct.

    The struct holds ``fields`` as strings, an unused ``END_SENTINEL_FIELD`` and a ``decoded`` flag.
    The payload is wrapped in a JSON array and followed by a sentinel, which is parsed as the
    second element only if the payload is exactly one value.
    """
    fields_ddl = ", ".join(
        f"{field}: string" for field in (*fields, END_SENTINEL_FIELD)
    )
    undecoded = from_json(
        lit('{"decoded": false}'), f"struct<{fields_ddl}, decoded: boolean>"
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_FRAME]
        is_single_object = (
            parsed["malformed"].isNull()
            & (size(items) == 2)
            & get(items, 0).isNotNull()
            & get(items, 1)[END_SENTINEL_FIELD].eqNullSafe(_END_SENTINEL_VALUE)
        )
        decoded = get(items, 0).withField("decoded", lit(True))
        return when(is_single_object, decoded).otherwise(undecoded)

    prefix = f'{{"{_FRAME}":['
    suffix = f',{{"{END_SENTINEL_FIELD}":"{_END_SENTINEL_VALUE}"}}]}}'
    wrapped = concat(lit(prefix), json, lit(suffix))
    schema = f"{_FRAME} array<struct<{fields_ddl}>>, malformed string"
    return transform(
        array(
            from_json(wrapped, schema, _STRICT_JSON_OPTIONS | _UNLIMITED_PARSER_OPTIONS)
        ),
        unwrap,
    )


def members(json: Column | str) -> Column:
    """Parse a valid JSON object into a string-to-string map."""
    return from_json(json, "map<string,string>", _UNLIMITED_PARSER_OPTIONS)


def count_null_values(map_col: Column | str) -> Column:
    """Count the null values in a map."""
    return size(map_col) - size(array_compact(map_values(map_col)))


def parse_tagged_members(json: Column | str) -> Column:
    """Parse like ``members``, but prefix keys and strings with a marker. Duplicate keys are kept.

    The marker distinguishes the string ``"true"`` from the boolean ``true``; see ``json_type``.
    """
    tagged_json = replace(json, lit('"'), lit('"' + _STRING_MARKER))
    options = {"allowUnquotedControlChars": "true"} | _UNLIMITED_PARSER_OPTIONS
    return from_json(tagged_json, "map<string,string>", options)


def unmarked(key: Column) -> Column:
    """Restore the original key by removing the markers added by ``parse_tagged_members``."""
    without_prefix = substr(key, lit(len(_STRING_MARKER) + 1))
    return replace(without_prefix, lit('"' + _STRING_MARKER), lit('"'))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value from ``parse_tagged_members``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("float")
    )
