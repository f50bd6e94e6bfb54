"""Read and write UTF-8 CSV with a header, quotes escaped by doubling, and multiline fields.

A path is a single file or a directory of files with the same header. See ``csv_rows`` for the row parsing rules.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from tracemart.functions.text import column, quote_identifier
from tracemart.operators.cleaning import normalize_name
from tracemart.sources.csv_rows import read_rows

# Null markers written by spreadsheets and statistics tools. Empty fields are also read as null.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = {"integer": LongType(), "float": DoubleType(), "text": StringType()}

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Some tools write integers as decimals (e.g. "42.0") when the column contains nulls.
_INTEGRAL_DECIMAL_PATTERN = r"\A *([+-]?[0-9]+)\.0* *\z"


def read_fields(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read all columns as strings, keeping the original header names and converting missing values to null.

    Short rows are padded with nulls. The read fails if a row has too many fields or a file has a different header.
    If there are no multiline fields, set ``line_breaks=False`` to save one scan of the files.
    """
    header, rows_df = read_rows(spark, path, line_breaks)
    names = next(csv.reader([header]))
    error_expr = f"raise_error('a row has more than {len(names)} fields: ' || left(array_join(fields, ','), 200))"
    null_markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    field_exprs = (
        f"if(get(fields, {i}) IN ({null_markers}), NULL, get(fields, {i}))"
        for i in range(len(names))
    )
    checked_df = rows_df.selectExpr(
        f"if(size(fields) > {len(names)}, {error_expr}, fields) AS fields"
    )
    return checked_df.selectExpr(
        *(
            f"{expr} AS {quote_identifier(name)}"
            for expr, name in zip(field_exprs, names)
        )
    )


def _inferred_type_index(text: Column) -> Column:
    """Aggregate to the ``INFERRED_TYPES`` index of the narrowest type that fits all values, defaulting to text."""
    integer_index, float_index, text_index = range(len(INFERRED_TYPES))
    is_integer = text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    type_index = (
        F.when(~text.rlike(_DECIMAL_PATTERN), text_index)
        .when(is_integer, integer_index)
        .when(text.isNotNull(), float_index)
    )
    return F.coalesce(F.max(type_index), F.lit(text_index))


def infer_types(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``position``, ``inferred_type`` and ``missing_count`` for each string column.

    All rows are scanned, so a single value can widen the type. All-null columns are inferred as text.
    """
    columns = list(map(column, df.columns))
    stats_df = df.agg(
        F.count("*").alias("rows"),
        F.array(*map(_inferred_type_index, columns)).alias("types"),
        F.array(*map(F.count, columns)).alias("filled"),
    )
    index = F.col("index")
    return stats_df.select(
        "*", F.posexplode(F.lit(df.columns)).alias("index", "column_name")
    ).select(
        "column_name",
        (index + 1).cast("bigint").alias("position"),
        F.lit(list(INFERRED_TYPES))[F.col("types")[index]].alias("inferred_type"),
        (F.col("rows") - F.col("filled")[index]).alias("missing_count"),
    )


def _strict_cast(name: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``. Invalid values fail the read instead of becoming null."""
    text = column(name)
    if isinstance(data_type, StringType):
        return text
    error_message = F.concat(
        F.lit(f"column {name!r} must be {data_type.simpleString()} but holds "), text
    )
    candidates = (
        [text, F.regexp_extract(text, _INTEGRAL_DECIMAL_PATTERN, 1)]
        if isinstance(data_type, IntegralType)
        else [text]
    )
    value = F.coalesce(
        *(candidate.try_cast(data_type) for candidate in candidates),
        F.raise_error(error_message),
    )
    return F.when(text.isNotNull(), value).alias(name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV data with the given schema, or infer types in an initial scan if no schema is provided.

    Schema fields are matched to the header by normalised name, in any order. Columns that are
    not in the schema are kept as strings.
    """
    df = read_fields(spark, path, line_breaks)
    if schema is None:
        types = {
            row.column_name: INFERRED_TYPES[row.inferred_type]
            for row in infer_types(df).collect()
        }
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        declared_types = {
            normalize_name(field.name): field.dataType for field in declared_schema
        }
        types = {
            name: declared_types.get(normalize_name(name), StringType())
            for name in df.columns
        }
    return df.select(*(_strict_cast(name, types[name]) for name in df.columns))


def write_csv(df: DataFrame, output_dir: str, **options: str) -> None:
    """Write one CSV file with a header per partition to a new directory, keeping leading and trailing whitespace."""
    df.write.options(**options).csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
