"""Column expressions that use only built-in functions and never fail on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape text as a SQL string literal, for clauses that do not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
