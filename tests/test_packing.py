"""Test that packing IDs reduces shuffle size without changing results. The IDs are synthetic."""

import pytest

from tests.comparison import collect_sorted_rows
from tracemart.models.fact import order_fact
from tracemart.operators.packing import (
    pack_string_columns,
    find_packable_columns,
    unpack_string_columns,
)
from tracemart.operators.reshaping import count_differences

DIGEST = "61" * 15 + "6f"
DECODED_DIGEST = bytes.fromhex(DIGEST).decode()
DIGEST_EDGE_CASES = [
    DIGEST,
    DIGEST.upper(),
    DIGEST[1:],
    f"0{DIGEST}",
    DECODED_DIGEST,
    f" {DECODED_DIGEST}",
    "g" * 32,
    "é" * 16,
    "",
    None,
]

ROWS = 20_000


def measure_shuffle_bytes(spark, df):
    def get_total_shuffle_write():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    df.write.format("noop").mode("append").save()
    return get_total_shuffle_write() - bytes_before


def table(spark, ids, *extra_exprs):
    digest_exprs = (f"md5('{name}' || id) AS {name}_id" for name in ids.split())
    return spark.range(0, ROWS, numPartitions=2).selectExpr(*digest_exprs, *extra_exprs)


def test_packing_round_trips_without_collisions(spark):
    df = spark.createDataFrame(
        [(text,) for text in DIGEST_EDGE_CASES], "`a.{b}` string"
    )
    packed_df = pack_string_columns(df, df.columns)
    assert packed_df.distinct().count() == len(DIGEST_EDGE_CASES)
    assert collect_sorted_rows(
        unpack_string_columns(packed_df, df.columns).toDF("text")
    ) == collect_sorted_rows(df.toDF("text"))


def test_mixed_type_and_collated_columns_are_not_packable(spark):
    left_df = spark.sql(
        "SELECT 'a' AS plain, 'a' COLLATE UTF8_LCASE AS collated, '1' AS mixed, 'a' AS cased"
    )
    right_df = spark.sql("SELECT 'a' AS plain, 1 AS mixed, 'a' AS CASED")
    assert find_packable_columns([*left_df.columns, "absent"], left_df, right_df) == [
        "plain"
    ]


def test_count_differences_shuffles_less_than_raw_id_size(spark):
    df = table(spark, "order customer")
    counts_df = count_differences(df, df)
    assert collect_sorted_rows(counts_df) == [(ROWS, ROWS, 0, 0)]
    assert 0 < measure_shuffle_bytes(spark, counts_df) < 0.8 * 4 * 32 * ROWS


@pytest.mark.usefixtures("spread_out")
def test_order_fact_shuffles_less_than_raw_id_size(spark):
    fact_df = order_fact(
        table(
            spark,
            "order customer",
            "1 AS delivered_customer_at",
            "2 AS estimated_delivery_at",
        ),
        table(spark, "customer", "'a' AS city", "'A' AS state"),
        table(
            spark,
            "order product seller",
            "1d AS price",
            "1d AS freight",
            "2d AS line_total",
        ),
        table(
            spark,
            "order",
            "1 AS payment_sequential",
            "'a' AS payment_type",
            "1 AS installments",
            "2d AS amount",
        ),
    )
    assert 0 < measure_shuffle_bytes(spark, fact_df) < 0.9 * 9 * 32 * ROWS
