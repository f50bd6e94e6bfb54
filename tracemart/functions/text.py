"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a value: space and no-break space.
TRIM_CHARS = " \N{NO-BREAK SPACE}"


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing padding, preserving tabs and inner spaces."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))
