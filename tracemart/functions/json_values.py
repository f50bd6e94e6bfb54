"""Strict parsing of untrusted JSON using Spark's variant type.

Parsing directly into a struct is too permissive: it ignores trailing content and coerces numbers to
strings when the schema expects a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variants are capped at 128 MiB and built recursively, and number parsing is quadratic in the digit count.
# These limits are set as high as is safe; input that exceeds them is treated as invalid JSON.
PARSER_LIMITS = {"maxStringLen": 2**27, "maxNestingDepth": 2_500, "maxNumLen": 100_000}


def to_single_line(json_text: Column) -> Column:
    """Replace line breaks with spaces. In valid JSON they only occur as whitespace, so values are unchanged."""
    return F.replace(
        F.replace(json_text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )


def parse_object(json_text: Column) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one JSON object.

    The parser ignores anything after the first value. To detect trailing content, the input is wrapped in
    an array with its hash appended as a sentinel, which is the second element only if nothing else follows.
    """
    sentinel = F.xxhash64(json_text)
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    options = _STRICT_JSON_OPTIONS | PARSER_LIMITS
    elements = F.when(
        json_text.rlike(_OBJECT_START_PATTERN),
        F.from_json(wrapped_json, "array<variant>", options),
    )

    def extract_single_object(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1).try_cast("bigint") == sentinel, parsed[0])

    # Transform a single-element array so the JSON is parsed once even though the result is referenced twice.
    return F.transform(F.array(elements), extract_single_object)[0]


def _with_binary_for_strings(data_type: DataType) -> str | None:
    """Return the type's DDL with string replaced by binary, or None if any leaf type is not a string."""
    if isinstance(data_type, StringType):
        return "binary"
    if isinstance(data_type, ArrayType):
        element_type = _with_binary_for_strings(data_type.elementType)
        return f"array<{element_type}>" if element_type else None
    if isinstance(data_type, StructType):
        field_types = {
            field.name: _with_binary_for_strings(field.dataType) for field in data_type
        }
        if all(field_types.values()):
            return f"struct<{', '.join(map(' '.join, field_types.items()))}>"
    return None


def cast_variant(value: Column, data_type: DataType, path: str = "$") -> Column:
    """Cast the variant value at ``path`` to ``data_type``. Missing values and JSON type mismatches become null.

    Supports bigint, boolean, strings nested to any depth in structs and arrays, and structs of these types.
    """
    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    if binary_type := _with_binary_for_strings(data_type):
        return F.try_variant_get(value, path, binary_type).cast(
            data_type.simpleString()
        )
    if isinstance(data_type, StructType):
        fields = (
            cast_variant(value, field.dataType, f"{path}.{field.name}").alias(
                field.name
            )
            for field in data_type
        )
        return F.struct(*fields)
    expected_type = data_type.simpleString()
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(
        actual_type == expected_type.upper(),
        F.try_variant_get(value, path, expected_type),
    )
