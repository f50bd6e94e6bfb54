"""Clean exports into raw tables: normalize column names, replace NaN, deduplicate and parse timestamps."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.ordering import nulls_last_key
from tracemart.functions.text import column
from tracemart.functions.times import parse_time

# A column is treated as a time column if its name contains one of these substrings.
TIME_NAME_MARKERS = ("date", "timestamp")

# Number of 64-bit slots in the duplicate-row Bloom filter. Caps the broadcast size regardless of table size.
_FILTER_SLOTS = 2**19


def normalize_name(name: str) -> str:
    """Convert a header to a column name, e.g. ``' ORDER ID '`` to ``'order_id'``."""
    return "_".join(name.strip().lower().split(" "))


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Normalize all column names."""
    return rows.toDF(*map(normalize_name, rows.columns))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass a filter such as ``price > 0``.

    Adding 0 also normalizes -0.0 to 0.0, so equal numbers have the same representation.
    """
    cleaned_cols = {
        name: F.nanvl(column(name) + F.lit(0).cast(dtype), F.lit(None).cast(dtype))
        for name, dtype in rows.dtypes
        if dtype in ("double", "float")
    }
    return rows.withColumns(cleaned_cols)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, converting NaN to null and treating nulls as equal."""
    return nan_to_null(rows).distinct()


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate as in :func:`deduplicate_rows` and add each row's occurrence count as column ``name``."""
    return (
        nan_to_null(rows)
        .groupBy(*map(column, rows.columns))
        .agg(F.count("*").alias(name))
    )


def count_copies_with_bloom_filter(rows: DataFrame, name: str) -> DataFrame:
    """Count occurrences as in :func:`count_copies`, shuffling full rows only for candidate duplicates.

    The input is scanned three times and must return the same rows each time.

    Duplicate hashes are added to a Bloom filter. Rows that do not match it are unique and skip the shuffle.
    The rest are compared on all columns, so collisions or a saturated filter add shuffle data but never drop rows.
    """
    rows = nan_to_null(rows)
    # Equal maps, and strings that are equal under a collation, may hash differently.
    hash_cols = [
        column(field)
        for field, dtype in rows.dtypes
        if "map<" not in dtype and "collate" not in dtype
    ]
    hashed_df = rows.withColumn("_row_hash", F.xxhash64(F.lit(0), *hash_cols))
    slot = F.expr(f"_row_hash & {_FILTER_SLOTS - 1}").alias("_filter_slot")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_row_hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    duplicate_hashes_df = hashed_df.groupBy("_row_hash").count().where("count > 1")
    bloom_filter_df = duplicate_hashes_df.groupBy(slot).agg(
        F.bit_or(mask).alias("_filter_bits")
    )
    probed_df = hashed_df.select("*", slot).join(
        F.broadcast(bloom_filter_df), "_filter_slot", "left"
    )
    is_candidate = F.coalesce("_filter_bits", F.lit(0)).bitwiseAND(mask) == mask
    cols = list(map(column, rows.columns))
    unique_df = probed_df.where(~is_candidate).select(
        *cols, F.lit(1).cast("bigint").alias(name)
    )
    return unique_df.union(
        count_copies(probed_df.where(is_candidate).select(*cols), name)
    )


def unparsed_time_columns(
    rows: DataFrame, columns: Iterable[str] | None = None
) -> list[str]:
    """Return the given columns that are still strings. Defaults to columns matching ``TIME_NAME_MARKERS``."""
    dtypes = dict(rows.dtypes)
    if columns is None:
        columns = [
            name
            for name in dtypes
            if any(marker in name for marker in TIME_NAME_MARKERS)
        ]
    return [name for name in columns if dtypes[name] == "string"]


def parse_time_columns(
    rows: DataFrame, columns: Iterable[str] | None = None, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the given time columns, by default those matching ``TIME_NAME_MARKERS``. Invalid values become null.

    Non-string columns are left unchanged, so parsing is idempotent.
    """
    return rows.withColumns(
        {
            name: parse_time(column(name), formats)
            for name in unparsed_time_columns(rows, columns)
        }
    )


def build_raw_table(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, then parse time columns. Rows that differ only in time format are all kept."""
    return parse_time_columns(deduplicate_rows(rows))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down to a Parquet scan."""
    for name in columns:
        rows = rows.where(column(name).isNotNull())
    return rows


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` ascending with nulls last.

    Uses an aggregate rather than a window, so each task emits at most one row per key.
    """
    non_key_struct = F.struct(
        *(column(name) for name in rows.columns if name not in keys)
    )
    first_row = F.min_by(non_key_struct, nulls_last_key(*map(column, order_by)))
    return rows.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")
