"""Tests for reading and writing CSV. The malformed files are synthetic test data."""

import csv
import gzip
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests.comparison import sort_rows, collect_sorted_rows
from tracemart.sources.csv_files import (
    MISSING_MARKERS,
    infer_types,
    read_csv,
    read_fields,
    write_csv,
)

ONE_LINE_TEXTS = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "#1",
    "na",
    " NA",
    "é\N{ROCKET}",
]
TEXTS = [*ONE_LINE_TEXTS, "a\nb", "a\r\nb", "a\rb", "\n", 'x"\n"y', "long " * 6000]


def write_csv_file(path, rows, line_end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    schema = "n bigint, text string"
    folder = str(tmp_path / "out")
    write_csv(spark.createDataFrame(rows, schema), folder)
    assert collect_sorted_rows(read_csv(spark, folder, schema)) == rows


@pytest.mark.parametrize(
    ("line_end", "encoding"),
    [("\n", "utf-8"), ("\r\n", "utf-8"), ("\r\n", "utf-8-sig")],
)
def test_reads_csv_from_external_writers(spark, tmp_path, line_end, encoding):
    path = write_csv_file(
        tmp_path / "in.csv", [("n", "text"), *enumerate(TEXTS)], line_end, encoding
    )
    df = read_csv(spark, path)
    assert df.dtypes == [("n", "bigint"), ("text", "string")]
    assert collect_sorted_rows(df) == list(enumerate(TEXTS))


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b"a,b\n1,x\n"))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "in.csv.gz"))) == [
        (1, "x")
    ]


def test_missing_markers_are_null_whether_quoted_or_not(spark, tmp_path):
    lines = [f'{marker},"{marker}"' for marker in ("", *MISSING_MARKERS)]
    (tmp_path / "in.csv").write_text("\n".join(["n,text", *lines]))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "n double, text string")
    ) == [(None, None)] * len(lines)


def test_large_file_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    large_file_rows = [(str(i), text) for i, text in enumerate(ONE_LINE_TEXTS * 100)]
    small_file_rows = [("small", "two\nlines")]
    write_csv_file(tmp_path / "large.csv", [("n", "text"), *large_file_rows], "\r\n")
    write_csv_file(tmp_path / "small.csv", [("n", "text"), *small_file_rows], "\r\n")
    df = read_fields(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(df) == sort_rows(large_file_rows + small_file_rows)


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\r"])
def test_large_file_is_not_split_inside_multiline_field(
    spark, configure, tmp_path, line_break
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [
        (str(i), text)
        for i, text in enumerate([*ONE_LINE_TEXTS * 100, f"1,row{line_break}" * 900])
    ]
    rows.append(("only a break", f"a{line_break}b"))
    path = str(tmp_path / "large")
    write_csv(spark.createDataFrame(rows, "n string, text string").coalesce(1), path)
    assert collect_sorted_rows(read_fields(spark, path)) == sort_rows(rows)


@pytest.mark.parametrize("split_bytes", ["128m", "5"])
@pytest.mark.parametrize(
    ("files", "rows"),
    [
        (["a,b\n1,NA\r\n2,x\r\n"], [("1", None), ("2", "x")]),
        (["a,b\r\n1,x\n  \n\r\n2"], [("1", "x"), ("2", None)]),
        (["a\nx\n  \ny\na\n"], [("a",), ("x",), ("y",)]),
        (
            [
                'a,b\n1,"x\r\n\n \ny"\r\na,b\n',
                'A,B\r\n2,"x\ny"\r\n\r\n3,5" disk\r\n',
                "a,b\r\n4\r\n",
            ],
            [
                ("1", "x\r\n\n \ny"),
                ("2", "x\ny"),
                ("3", '5" disk'),
                ("4", None),
                ("a", "b"),
            ],
        ),
    ],
)
def test_parsing_is_independent_of_line_endings_splits_and_other_files(
    spark, configure, tmp_path, files, rows, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    for i, text in enumerate(files):
        (tmp_path / f"part {i}.csv").write_bytes(text.encode())
    assert collect_sorted_rows(read_fields(spark, str(tmp_path))) == rows


@pytest.mark.usefixtures("spread_out")
def test_file_with_quotes_and_line_breaks_is_split_across_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    rng = random.Random(1)
    fields = [
        "x",
        "",
        'stray"quote',
        '"a,b"',
        '""""',
        '"x"y"',
        '"\n"',
        '"\r\n,"',
        '",\n""\n\n"',
        '"x""\r"',
        "\0\x1f",
    ]
    text = "".join(
        f"{n},{','.join(rng.choices(fields, k=3))}" + rng.choice(["\n", "\r\n"])
        for n in range(1500)
    )
    (tmp_path / "in.csv").write_bytes(f"n,a,b,c\n{text}".encode())
    df = read_fields(spark, str(tmp_path))
    assert collect_sorted_rows(df) == sort_rows(
        [value or None for value in row] for row in csv.reader(io.StringIO(text, ""))
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_no_line_breaks_option_is_enforced(spark, tmp_path):
    single_line_path = write_csv_file(
        tmp_path / "plain.csv", [("n", "text"), *enumerate(ONE_LINE_TEXTS)], "\r\n"
    )
    assert collect_sorted_rows(
        read_csv(spark, single_line_path, line_breaks=False)
    ) == list(enumerate(ONE_LINE_TEXTS))
    with pytest.raises(PySparkException, match="declared to have none"):
        read_fields(
            spark,
            write_csv_file(tmp_path / "broken.csv", [("text",), ("a\nb",)]),
            line_breaks=False,
        ).collect()


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (['a\n"x\n'], "ends within quotes"),
        (["a\rx\ry\r"], "no header"),
        (['a\n"\n"\n', 'b\n"\n"\n'], "another header"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, files, complaint):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match=complaint):
        read_fields(spark, str(tmp_path))


def test_bigint_accepts_whole_numbers_with_decimal_point(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "in.csv", [["n"], ["1.0"], [" -9007199254740993.00"], ["2"]]
    )
    assert collect_sorted_rows(read_csv(spark, path, "n bigint")) == [
        (-9007199254740993,),
        (1,),
        (2,),
    ]


def test_single_value_can_widen_inferred_type(spark, tmp_path):
    last_row = {
        "whole": " +007 ",
        "huge": "9223372036854775808",
        "real": "1e3",
        "word": "1x",
        "spaced": "1 2",
    }
    rows = [
        [*last_row, "absent"],
        *[["1"] * len(last_row) + ["NA"]] * 2000,
        [*last_row.values(), ""],
    ]
    inferred_df = infer_types(
        read_fields(spark, write_csv_file(tmp_path / "in.csv", rows))
    )
    expected_types = ["integer", "float", "float", "text", "text", "text"]
    assert collect_sorted_rows(inferred_df, "position", "inferred_type") == list(
        enumerate(expected_types, start=1)
    )
    assert inferred_df.where("column_name = 'absent'").first().missing_count == 2001


def test_schema_is_matched_by_name_and_extra_columns_remain_strings(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "in.csv", [("extra", " Unit Price "), ("01", "2.5")]
    )
    assert collect_sorted_rows(read_csv(spark, path, "unit_price double")) == [
        ("01", 2.5)
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("a,b\n1,2,3\n", "more than 2 fields"),
        ("a,b\nx,2\n", "must be bigint"),
        ("a,b\n1.5,2\n", "must be bigint"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text, complaint):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        read_csv(spark, str(tmp_path), "a bigint, b bigint").collect()


def test_write_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "letter.txt").exists()
