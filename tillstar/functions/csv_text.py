"""Parse the CSV dialect of the sales files and build event ids for published records.

Cells are separated by commas and records by LF or CRLF. A cell that starts with a double quote can
contain commas, line breaks and doubled quotes. Quotes elsewhere are literal, as are backslashes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    ifnull,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Cell values that are treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so input of any length is matched without backtracking.
_QUOTED_CONTENT = r'(?>[^"]+|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_RECORD_PART = rf'(?>[^"\n]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|{_LITERAL_QUOTE})'
_RECORD = rf"(?!\r(?:\n|\z)){_RECORD_PART}++"
_RECORD_CONTINUATION = rf'\A{_QUOTED_CONTENT}(?:"{_RECORD_PART}*+)?'
_ALL_QUOTES_CLOSED = (
    rf'(?>[^"]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|{_LITERAL_QUOTE})*+\z'
)
_CELL = rf'\G((?:"{_QUOTED_CONTENT}")?+[^,]*),'
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"'
_INTEGER = r"\A0*([0-9]+)(?:\.0)?\z"


def split_records(content: Column) -> Column:
    """Split a whole file into records, header first, dropping the BOM and empty lines."""
    has_bom = content.startswith("\N{BYTE ORDER MARK}")
    return extract_records(when(has_bom, substr(content, lit(2))).otherwise(content))


def extract_records(lines: Column) -> Column:
    """Extract the records from a block of lines that starts outside a quoted cell."""
    return regexp_extract_all(lines, lit(_RECORD), 0)


def extract_record_continuation(lines: Column) -> Column:
    """Extract the rest of the current record from a block that starts inside a quoted cell."""
    return regexp_extract(lines, _RECORD_CONTINUATION, 0)


def has_extra_cells(record: Column, width: Column) -> Column:
    """Check for more than ``width`` cells. Only records with too many commas are parsed."""

    def count_commas(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(",")))

    outside_quotes = regexp_replace(record, rf'"(?<![^,]"){_QUOTED_CONTENT}"', "")
    return (count_commas(record) >= width) & (
        transform(array(outside_quotes), count_commas)[0] >= width
    )


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a quoted cell is still open at the end of the text."""
    prefix = rf'\A{_QUOTED_CONTENT}"' if starts_in_quotes else r"\A"
    return when(text.contains('"'), ~text.rlike(prefix + _ALL_QUOTES_CLOSED)).otherwise(
        starts_in_quotes
    )


def unclosed_quote_error(source_file: Column | str) -> Column:
    """Return an expression that fails the job with an unclosed quote error naming the file."""
    return raise_error(format_string("%s: a quote is never closed", source_file))


def split_cells(record: Column) -> Column:
    """Split a record into cells, unquoting them but preserving whitespace."""
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_cells = regexp_extract_all(concat(text, lit(",")), lit(_CELL), 1)
    unquoted_cells = transform(raw_cells, _unquote)
    return when(record.contains('"'), unquoted_cells).otherwise(split(text, ","))


def null_if_missing(cell: Column) -> Column:
    """Return the cell, or null if it matches one of ``NULL_TOKENS``."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def event_id(source_file: Column | str, row_id: Column | str) -> Column:
    """Build ``file:id``, normalizing ``007`` and ``7.0`` to ``7`` and a null id to ``None``."""
    normalized_id = regexp_replace(row_id, _INTEGER, "$1")
    return concat(source_file, lit(":"), ifnull(normalized_id, lit("None")))


def _unquote(cell: Column) -> Column:
    content = replace(regexp_replace(cell, _QUOTED_PART, "$1"), lit('""'), lit('"'))
    return when(cell.startswith('"'), content).otherwise(cell)
