"""Compact binary encoding of string columns to reduce shuffle size.

IDs are often 32-character hex digests, which Spark's shuffle codec cannot shrink because it only compresses repeats.
Packing decodes such a digest to 16 bytes. Other strings keep their bytes, prefixed with a space if there are 16 or
more. The encoding is lossless and preserves nulls, so packed columns group, join and count like the original strings.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import quote_identifier

_PACK_SQL = """CASE WHEN octet_length({0}) = 32 AND lower(hex(unhex({0}))) = {0} THEN unhex({0})
    WHEN octet_length({0}) < 16 THEN binary({0}) ELSE binary(' ' || {0}) END"""

_UNPACK_SQL = """CASE WHEN length({0}) = 16 THEN lower(hex({0}))
    WHEN length({0}) < 16 THEN string({0}) ELSE string(substring({0}, 2)) END"""


def find_packable_columns(columns: Iterable[str], *dfs: DataFrame) -> list[str]:
    """Return the columns that are uncollated strings, with matching name case, in every DataFrame that has them."""
    fields = {field for df in dfs for field in df.dtypes}
    return [
        name
        for name in columns
        if {field for field in fields if field[0].lower() == name.lower()}
        == {(name, "string")}
    ]


def _apply_sql_template(
    df: DataFrame, columns: Iterable[str], template: str
) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(template.format(quote_identifier(name)))
            for name in columns
            if name in df.columns
        }
    )


def pack_string_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Encode columns from :func:`find_packable_columns` as compact binary, skipping any missing from ``df``."""
    return _apply_sql_template(df, columns, _PACK_SQL)


def unpack_string_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode packed columns to their original strings, skipping any missing from ``df``."""
    return _apply_sql_template(df, columns, _UNPACK_SQL)
