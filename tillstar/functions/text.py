"""Text normalization and hash key generation."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    ifnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    translate,
    when,
)

# Unicode whitespace, including no-break spaces and the separators U+001C to U+001F. The
# zero-width space U+200B is excluded; U+3000 is the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
KEY_SEPARATOR = "|"


def stripped(text: Column | str, white_space: Column | str = WHITESPACE) -> Column:
    """Trim leading and trailing whitespace; null becomes an empty string."""
    return btrim(ifnull(text, lit("")), lit(white_space))


def get_whitespace_chars(fields: Iterable[str]) -> Column:
    """Return the whitespace set for a row. ASCII rows get a smaller set that trims much faster."""
    text = concat_ws("", *fields)
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, "".join(filter(str.isascii, WHITESPACE))).otherwise(
        WHITESPACE
    )


def normalize_contact(column: str) -> Column:
    """Trim and ASCII-lowercase an email or phone number; return null if the result is empty."""
    text = col(column)
    # translate() is slow, and most values have no uppercase letters.
    lowercased = when(
        text.rlike("[A-Z]"), translate(text, ascii_uppercase, ascii_lowercase)
    )
    return nullif(stripped(lowercased.otherwise(text)), lit(""))


def natural_key_parts(fields: Iterable[Column | str]) -> Column:
    """Return the natural key of a dimension member as an array of trimmed fields."""
    return array(*map(stripped, fields))


def concat_key(
    fields: Iterable[Column | str], white_space: Column | str = WHITESPACE
) -> Column:
    """Concatenate the trimmed fields with ``|``. A ``|`` inside a field is not escaped."""
    return concat_ws(KEY_SEPARATOR, *(stripped(field, white_space) for field in fields))


def hash_key(
    fields: Iterable[Column | str], white_space: Column | str = WHITESPACE
) -> Column:
    """Compute the MD5 hex digest used as the natural key of a dimension member without an id."""
    return md5(concat_key(fields, white_space))


def product_hash(article_key_col: str, supplier_col: str) -> Column:
    """Hash an article's ``concat_key`` with its supplier; return null if the supplier is null."""
    return md5(
        concat(article_key_col, lit(KEY_SEPARATOR), col(supplier_col).cast("string"))
    )
