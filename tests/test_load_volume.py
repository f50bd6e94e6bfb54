"""Tests for the shuffle volume and output size of a load. The IDs are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tracemart.operators import cleaning
from tracemart.plans.ingest import write_raw_table


def test_full_rows_are_shuffled_only_for_duplicate_candidates(
    spark, warehouse, monkeypatch
):
    original_count_copies = cleaning.count_copies
    grouped_row_counts = []

    def count_copies_spy(df, name):
        grouped_row_counts.append(df.count())
        return original_count_copies(df, name)

    monkeypatch.setattr(cleaning, "count_copies", count_copies_spy)
    df = spark.range(0, 5100, numPartitions=3).selectExpr(
        "md5(string(id % 5000)) AS key"
    )
    assert write_raw_table(warehouse, "keys", df) == {
        "row_count": 5000,
        "column_count": 1,
        "duplicates_removed": 100,
    }
    assert grouped_row_counts == [200]


@pytest.mark.parametrize("slots", [1, 2**19])
def test_hash_collisions_and_bloom_filter_saturation_do_not_affect_counts(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(cleaning, "_FILTER_SLOTS", slots)
    edge_cases = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        (None, None, float("nan")),
        (None, None, None),
    ]
    regular_rows = [(str(index % 200), "b", 1.0) for index in range(300)]
    df = spark.createDataFrame(
        edge_cases + regular_rows, "`a.b` string, count string, amount double"
    )
    assert collect_sorted_rows(
        cleaning.count_copies_with_bloom_filter(df, "n").toDF(*"abcn")
    ) == collect_sorted_rows(cleaning.count_copies(df, "n").toDF(*"abcn"))


def test_distinct_ids_compress_well_below_raw_size(spark, warehouse):
    warehouse.replace(
        "keys",
        spark.range(0, 5000, numPartitions=1).selectExpr("md5(string(id)) AS key"),
    )
    (file,) = Path(warehouse.folder("keys")).rglob("*.parquet")
    assert pq.read_metadata(file).num_rows == 5000
    assert file.stat().st_size < 5000 * 32 * 0.7
