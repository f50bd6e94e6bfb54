"""Word bigrams (two-word shingles) and sliding windows over them, using only built-in Spark functions.

Spark's subexpression elimination does not apply inside lambda functions, so each array gets a separate projection.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def with_word_pairs(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``pairs``, an ordered array of word bigram hashes. Case and punctuation are ignored."""
    other_columns = df.drop("text").columns
    tokenized = df.select(
        *other_columns,
        F.array_remove(F.split(F.lower("text"), _WORD_SEPARATOR_PATTERN), "").alias(
            "words"
        ),
    )
    pairs_expr = "transform(slice(words, 2, size(words)), (word, before) -> xxhash64(words[before], word))"
    return tokenized.selectExpr(*other_columns, f"{pairs_expr} AS pairs")


def with_windows(df: DataFrame) -> DataFrame:
    """Explode to one row per full ``window`` of ``size`` pairs, with a zero-based ``start`` every ``stride`` pairs."""
    start_expr = "explode(if(size(pairs) >= size, sequence(0, size(pairs) - size, stride), NULL)) AS start"
    return df.selectExpr("*", start_expr).selectExpr(
        "*", "slice(pairs, start + 1, size) AS window"
    )


def with_strided_windows(df: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Apply :func:`with_windows` for each entry of ``strides``, which maps window size to stride."""
    structs_sql = ", ".join(
        f"named_struct('size', {size}, 'stride', {stride})"
        for size, stride in strides.items()
    )
    window_configs = F.expr(f"array({structs_sql})").cast(
        "array<struct<size: int, stride: int>>"
    )
    return with_windows(df.select("*", F.inline(window_configs)))


def with_window_size(df: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Add each query text's ``length`` in pairs and the window ``size`` to search with.

    This is the largest size for which every occurrence of the text contains a full stride-aligned window.
    """
    candidate_sizes = (
        F.when(F.size("pairs") >= size + stride - 1, size)
        for size, stride in strides.items()
    )
    return df.withColumns(
        {"length": F.size("pairs"), "size": F.greatest(*candidate_sizes)}
    )


def slice_with_margin(margin: Column) -> Column:
    """Slice ``length`` elements of ``pairs`` from ``start``, plus ``margin`` on each side, clamped to the array."""
    slice_start = F.greatest(F.col("start") - margin, F.lit(0))
    return F.slice(
        "pairs",
        slice_start + 1,
        F.col("start") + F.col("length") + margin - slice_start,
    )
