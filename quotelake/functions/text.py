"""String helpers for ticker symbols, object keys and column names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName, as_column
from quotelake.functions.dates import DAY_PATTERN

# The vendor requires symbols to have the exchange suffix and a minimum length.
EXCHANGE_SUFFIX = ".SA"
MIN_SYMBOL_LENGTH = 6

# The raw layer's path prefix and the file name within each date partition.
RAW_PREFIX = "raw"
DAY_FILE_NAME = "quotes.parquet"

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD_START = re.compile(r"(?<=.)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])")
_SEPARATORS = re.compile(r"[\s._-]+")


def clean_symbol(symbol: ColumnOrName) -> Column:
    """Normalize a user-entered symbol by trimming whitespace and converting it to uppercase."""
    stripped = F.regexp_replace(symbol, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}+\z", "")
    # Translate "i" explicitly; a Turkish locale would uppercase it to a dotted capital I.
    return F.upper(F.translate(stripped, "i", "I"))


def is_valid_symbol(symbol: ColumnOrName, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Return whether a normalized symbol meets the vendor's format requirements."""
    symbol = as_column(symbol)
    return (
        symbol.endswith(suffix)
        & ~symbol.contains("?")
        & (F.length(symbol) >= MIN_SYMBOL_LENGTH)
    )


def url_decode(text: ColumnOrName) -> Column:
    """Decode a URL-encoded key once: ``+`` becomes a space and malformed escapes are preserved."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java replaces an encoded surrogate with a single U+FFFD; Unicode recommends one per byte.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%EF%BF%BD"))


def day_file_pattern(
    prefix: str = RAW_PREFIX, nested: bool = False, file_name: str = DAY_FILE_NAME
) -> str:
    """Build a regex that matches a full ``PREFIX/dt=DAY/FILE_NAME`` key and captures the date.

    Only the date format is checked. ``nested`` allows subdirectories after the prefix. In the file
    name, ``*`` is a wildcard and ``|`` separates alternatives: ``quotes.parquet|part-*``.
    """
    subdirs = "(?s:.*/)?" if nested else ""
    name_pattern = re.escape(file_name).replace(r"\*", "[^/]*").replace(r"\|", "|")
    return rf"\A{re.escape(prefix.strip('/'))}/{subdirs}dt=({DAY_PATTERN})/(?:{name_pattern})\z"


def extract_day_from_key(key: ColumnOrName, pattern: str) -> Column:
    """Extract the date string from a key matching a ``day_file_pattern``; null for other keys."""
    return F.get(F.regexp_extract_all(key, F.lit(pattern)), 0)


def snake_case(name: str) -> str:
    """Convert a column name to snake_case."""
    return _SEPARATORS.sub("_", _WORD_START.sub("_", name.strip())).lower()
