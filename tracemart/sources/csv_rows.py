"""Parse CSV rows in parallel, with the same rules regardless of file size or the other files being read.

LF or CRLF outside quotes ends a row. Quoted text is never changed. Blank lines outside quotes are skipped. A quote
opens quoted text only at the start of a field.

Spark divides a file into input *splits* at line boundaries. Most files have one row per line and need no extra
handling. For the others, a first pass computes each split's final quote state for both possible start states
(outside or inside quotes). Chaining these summaries gives each split's actual start state, so all splits can
assemble their lines into rows in parallel. Only the few rows that cross a split boundary are shuffled.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_UNFINISHED_ROW = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
_ENDS_IN_QUOTES = rf"\A{_UNFINISHED_ROW}\z"

# With this control character as the separator, Spark's CSV reader returns whole lines and validates the header.
_UNUSED_SEPARATOR = "\x1f"

# Spark's CSV reader would misparse a line containing any of these.
_SPECIAL_CHARACTERS = ("\r", "\0", _UNUSED_SEPARATOR)

_VISIBLE_CHARACTER = r"[^\x00-\x20]"
_MAX_HEADER_LENGTH = 2**20

# Maps (file, split) to whether the split starts inside quotes.
_SplitStartStates = Mapping[tuple[str, int], bool]
_Batches = Iterator[pa.RecordBatch]

# SQL expressions over ``line``. The last two test whether it ends inside quotes when it starts outside or inside them.
_IS_NON_BLANK = f"(ascii(line) > 32 OR line RLIKE r'{_VISIBLE_CHARACTER}')"
_STRIP_TRAILING_CR = "if(endswith(line, chr(13)), left(line, length(line) - 1), line)"
_ENDS_QUOTED_FROM_OUTSIDE = (
    f"""(contains(line, '"') AND line RLIKE r'{_ENDS_IN_QUOTES}')"""
)
_ENDS_QUOTED_FROM_INSIDE = (
    f"""(NOT contains(line, '"') OR '"' || line RLIKE r'{_ENDS_IN_QUOTES}')"""
)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def _with_quote_transitions(lines_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return lines_df.selectExpr(
        "*",
        f"{_ENDS_QUOTED_FROM_OUTSIDE} AS from_outside",
        f"{_ENDS_QUOTED_FROM_INSIDE} AS from_inside",
        *extra_exprs,
    )


def _validate_header(line: str | None, path: str) -> str:
    if (
        line is None
        or "\r" in line
        or len(line) == _MAX_HEADER_LENGTH
        or re.fullmatch(_UNFINISHED_ROW, line)
    ):
        raise ValueError(
            f"{path} has no header on a line of its own that ends in LF or CRLF"
        )
    return line


def _collect_split_summaries(lines_df: DataFrame) -> list[Row]:
    """Collect one summary per split, in order. The result is no larger than the list of splits Spark already tracks."""
    has_special_chars = " OR ".join(
        f"contains(bare, chr({ord(character)}))" for character in _SPECIAL_CHARACTERS
    )
    transitions = "collect_list(if(from_outside OR NOT from_inside, struct(place, from_outside, from_inside), NULL))"
    end_state = f"aggregate(sort_array({transitions}), start, (open, next) -> if(open, next.from_inside, next.from_outside))"
    agg_exprs = {
        "is_awkward": f"bool_or(from_outside OR {has_special_chars})",
        "opening": f"min_by(if(split = 0, left(bare, {_MAX_HEADER_LENGTH}), ''), if({_IS_NON_BLANK}, place, NULL))",
        "ends_in_quotes": f"transform(array(false, true), start -> {end_state})",
    }
    indexed_df = _with_quote_transitions(
        lines_df,
        f"{_STRIP_TRAILING_CR} AS bare",
        "monotonically_increasing_id() AS place",
    )
    return sorted(
        indexed_df.groupBy("file", "split")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
        .collect()
    )


def _get_common_header(
    summaries_by_file: Mapping[str, Sequence[Row]], path: str
) -> str:
    """Return the header shared by all files, ignoring case. Files with only blank lines need no header."""
    first_splits = [
        summaries[0]
        for summaries in summaries_by_file.values()
        if any(summary.opening is not None for summary in summaries)
    ]
    header = _validate_header(first_splits[0].opening if first_splits else None, path)
    for summary in first_splits:
        if _validate_header(summary.opening, summary.file).lower() != header.lower():
            raise ValueError(
                f"{summary.file} has another header than the files beside it"
            )
    return header


def _resolve_split_start_states(summaries: Sequence[Row]) -> _SplitStartStates:
    """Chain one file's split summaries to determine whether each split starts inside quotes."""
    *start_states, ends_in_quotes = accumulate(
        summaries,
        lambda in_quotes, summary: summary.ends_in_quotes[in_quotes],
        initial=False,
    )
    if ends_in_quotes:
        raise ValueError(f"{summaries[0].file} ends within quotes")
    return {
        (summary.file, summary.split): in_quotes
        for summary, in_quotes in zip(summaries, start_states)
    }


def _make_line_joiner(
    start_states: _SplitStartStates,
) -> Callable[[_Batches], _Batches]:
    """Build a ``mapInArrow`` function that joins each split's lines into rows, or row fragments at split boundaries.

    Window functions could do this only by shuffling and sorting whole files. The helpers are nested so that
    they are serialized by value.
    """

    def slice_by_split(batches: _Batches) -> _Batches:
        for batch in batches:
            changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            )
            boundaries = np.flatnonzero(pc.or_(*changes)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def compute_quote_states(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
        """Return whether each line ends inside quotes.

        A line keeps, toggles or sets the state, so the result is the last value set plus the toggles since, modulo 2.
        """
        from_outside = np.asarray(lines["from_outside"])
        from_inside = np.asarray(lines["from_inside"])
        toggles = np.cumsum(from_outside & ~from_inside)
        last_set_index = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(lines)), -1)
        )
        return (
            np.where(
                last_set_index < 0, in_quotes, (from_outside + toggles)[last_set_index]
            )
            + toggles
        ) % 2 == 1

    def join_split_lines(file: str, split: int, chunks: _Batches) -> _Batches:
        def build_row_batch(
            lines: pa.Array, end_offsets: Sequence[int], ends_row: bool
        ) -> pa.RecordBatch:
            row_texts = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, end_offsets), lines), "\n"
            )
            starts_row = np.arange(len(end_offsets)) >= continues_row
            constant_columns = (
                pa.repeat(value, len(end_offsets)) for value in (file, split, ends_row)
            )
            return pa.record_batch(
                [*constant_columns, starts_row, row_texts],
                ["file", "split", "ends_row", "starts_row", "row"],
            )

        if (file, split) not in start_states:
            raise RuntimeError(f"{file} was split anew while it was being read")
        in_quotes = start_states[file, split]
        header_pending = split == 0
        continues_row, buffer = in_quotes, pa.array([], pa.string())
        for chunk in chunks:
            if header_pending:
                header_index = pc.index(
                    pc.match_substring_regex(chunk["line"], _VISIBLE_CHARACTER), True
                ).as_py()
                header_pending = header_index < 0
                chunk = chunk[header_index + 1 :]
            if not len(chunk):
                continue
            quote_states = compute_quote_states(chunk, in_quotes)
            end_offsets, in_quotes = (
                len(buffer) + np.flatnonzero(~quote_states) + 1,
                quote_states[-1],
            )
            buffer = pa.concat_arrays([buffer, chunk["line"].cast(pa.string())])
            if len(end_offsets):
                yield build_row_batch(buffer, end_offsets, True)
                continues_row, buffer = False, buffer[end_offsets[-1] :]
        if len(buffer):
            yield build_row_batch(buffer, [len(buffer)], False)

    def join_lines(batches: _Batches) -> _Batches:
        for split_key, chunks in groupby(
            slice_by_split(batches), lambda chunk: (chunk["file"][0], chunk["split"][0])
        ):
            yield from join_split_lines(*(value.as_py() for value in split_key), chunks)

    return join_lines


def _assemble_multiline_rows(
    lines_df: DataFrame, start_states: _SplitStartStates
) -> DataFrame:
    """Assemble rows that may span multiple lines or splits."""

    def build_fragments(df: DataFrame) -> DataFrame:
        schema = (
            "file string, split long, ends_row boolean, starts_row boolean, row string"
        )
        return _with_quote_transitions(df).mapInArrow(
            _make_line_joiner(start_states), schema
        )

    rows_df = build_fragments(lines_df).where("starts_row AND ends_row").select("row")
    if boundary_splits := {
        split
        for pair in pairwise(start_states)
        if start_states[pair[1]]
        for _, split in pair
    }:
        # The filter also matches other files' splits at the same offsets, but those contain only complete rows.
        fragments_df = build_fragments(
            lines_df.where(F.col("split").isin(boundary_splits))
        ).where("NOT (starts_row AND ends_row)")
        row_number = F.count_if("starts_row").over(
            Window.partitionBy("file").orderBy("split", "starts_row")
        )
        row_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("split", "row")))["row"], "\n"
        )
        reassembled_df = (
            fragments_df.withColumn("number", row_number)
            .groupBy("file", "number")
            .agg(row_text.alias("row"))
        )
        rows_df = rows_df.union(reassembled_df.select("row"))
    return (
        rows_df.toDF("line")
        .where(_IS_NON_BLANK)
        .selectExpr(f"{_STRIP_TRAILING_CR} AS line")
    )


def _read_single_line_rows(spark: SparkSession, path: str, header: str) -> DataFrame:
    options = {
        "sep": _UNUSED_SEPARATOR,
        "quote": "",
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, StructType().add(header, StringType()), **options)


def _split_fields(rows_df: DataFrame) -> DataFrame:
    quoted_text, suffix = (
        rf"""regexp_extract(field, r'(?s)\A"({_QUOTED_TEXT})"(.*)', {group})"""
        for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted_text}, '""', '"') || {suffix}, field)"""
    quote_aware_split = rf"transform(regexp_extract_all(line || ',', r'\G({_FIELD}),', 1), field -> {unquoted})"
    return rows_df.toDF("line").selectExpr(
        f"""if(contains(line, '"'), {quote_aware_split}, split(line, ',')) AS fields"""
    )


def read_rows(
    spark: SparkSession, path: str, multiline: bool = True
) -> tuple[str, DataFrame]:
    """Return the header and a DataFrame of each data row's unquoted ``fields``. Mismatched headers fail the read.

    Set ``multiline`` to False to skip the first pass if no field contains a line break. The read fails if one does.
    """
    lines_df = _read_lines(spark, path)
    if not multiline:
        first_split_df = lines_df.where(f"split = 0 AND {_IS_NON_BLANK}").selectExpr(
            f"left({_STRIP_TRAILING_CR}, {_MAX_HEADER_LENGTH})"
        )
        header = _validate_header((first_split_df.first() or [None])[0], path)
        error_expr = "raise_error('a field has a line break, but its file was declared to have none')"
        rows_df = _read_single_line_rows(spark, path, header).toDF("line")
        return header, _split_fields(
            rows_df.selectExpr(f"if({_ENDS_QUOTED_FROM_OUTSIDE}, {error_expr}, line)")
        )

    summaries_by_file = {
        file: list(summaries)
        for file, summaries in groupby(
            _collect_split_summaries(lines_df), lambda summary: summary.file
        )
    }
    header = _get_common_header(summaries_by_file, path)
    complex_files = [
        file
        for file, summaries in summaries_by_file.items()
        if any(summary.is_awkward for summary in summaries)
    ]
    if not complex_files:
        return header, _split_fields(_read_single_line_rows(spark, path, header))
    start_states = {
        split_key: in_quotes
        for file in complex_files
        for split_key, in_quotes in _resolve_split_start_states(
            summaries_by_file[file]
        ).items()
    }
    if len(complex_files) == len(summaries_by_file):
        return header, _split_fields(_assemble_multiline_rows(lines_df, start_states))
    single_line_df = _read_single_line_rows(spark, path, header).where(
        ~F.col("_metadata.file_path").isin(complex_files)
    )
    return header, _split_fields(
        _assemble_multiline_rows(
            lines_df.where(F.col("file").isin(complex_files)), start_states
        ).union(single_line_df)
    )
